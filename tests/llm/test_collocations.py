"""Collocations against plain counting, on made-up texts."""

import random
import re
from collections import Counter, defaultdict

from shoplens.llm import collocations

SCHEMA = "doc_id long, text string, lang string, a string, phrase string"


def _documents():
    rng = random.Random(6)
    words = ["tea", "of", "the", "TEA", "É", "été", "x y", "it's", "a", " ", "(b)", "ſ", "0"]
    texts = [" ".join(rng.choices(words, k=rng.randrange(0, 60))) for _ in range(200)]
    texts = [re.sub(" ", lambda _: rng.choice([" ", " ", "  ", "\t", ", ", ".\n", "\r", "\v", " ; "]), t) for t in texts]
    texts += [None, "", " ", ".,", "tea"] + ["Copied passage of some rare words. And more of it"] * 40 + ["same " * 3000, "many words " * 700]
    return [(i, t, rng.choice(["en", "fr", None, ""]), "x", "x") for i, t in enumerate(texts)]


def _counts(rows, longest):
    counts = defaultdict(Counter)
    for _, text, lang, *_ in rows:
        folded = re.sub("[A-Z]", lambda m: m[0].lower(), text or "")
        for piece in re.split(r"[.,;:!?\x0A-\x0D]", folded):
            words = re.findall(r"[^\x20\x09]+", piece)
            for size in range(1, longest + 1):
                counts["und" if lang is None else lang].update(tuple(words[i : i + size]) for i in range(len(words) - size + 1))
    return counts


def _expected(counts, longest, least, kept, covered):
    out = []
    for lang, seen in counts.items():
        n = sum(a for p, a in seen.items() if len(p) == 1)
        frequent = {p: a for p, a in seen.items() if len(p) > 1 and a >= least}
        inside = {p[i:j] for p, a in frequent.items() for i in range(len(p)) for j in range(i + 2, len(p) + 1) if j - i < len(p) and 100 * a >= covered * seen[p[i:j]]}
        ranked = []
        for p, a in frequent.items():
            if p not in inside:
                score, k = min((1_000_000 * a * a // (seen[p[:k]] * seen[p[k:]]), k) for k in range(1, len(p)))
                ranked.append((-score, -a, " ".join(p).encode(), seen[p[:k]], seen[p[k:]]))
        out += [(lang, i + 1, p.decode(), -a, l, r, n, -score) for i, (score, a, p, l, r) in enumerate(sorted(ranked)[:kept])]
    return sorted(out)


def test_equals_plain_counting(spark):
    rows = _documents()
    table = spark.createDataFrame(rows, SCHEMA).repartition(3)
    for longest, least, kept, covered in ((3, 10, 2000, 50), (4, 3, 25, 80), (2, 1, 2000, 50)):
        found = collocations.collocations(table, longest, least, kept, covered)
        assert sorted(map(tuple, found.collect())) == _expected(_counts(rows, longest), longest, least, kept, covered)


def test_no_texts(spark):
    table = spark.createDataFrame([(1, None, None, "x", "x"), (2, " . ", "en", "x", "x")], SCHEMA)
    assert collocations.collocations(table).count() == collocations.collocations(table.where("doc_id = 0")).count() == 0


def test_scores_stay_exact_beyond_64_bits(spark, monkeypatch):
    a, first, rest = 3_000_000_000_001, 3_000_000_000_007, 3_100_000_000_003
    counts = spark.createDataFrame([("en", "x y", a), ("en", "x", first), ("en", "y", rest), ("en", "", first + rest)], "lang string, phrase string, a long")
    monkeypatch.setattr(collocations, "phrase_counts", lambda *_: counts)
    assert tuple(collocations.collocations(None).first()) == ("en", 1, "x y", a, first, rest, first + rest, 1_000_000 * a * a // (first * rest))
