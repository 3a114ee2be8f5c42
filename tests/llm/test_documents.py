"""Document operators against plain Python versions, on small rows with odd ones among them."""

import hashlib
import os
import random
import re
import zlib
from collections import Counter

import numpy as np
import pytest

from shoplens.llm import byte_pairs, licenses, near_duplicates, packing, secrets, sharding
from tests.llm.rows import DOCS_SCHEMA, documents


@pytest.fixture(scope="module")
def docs(spark, scratch):
    path = os.path.join(scratch, "llm-documents")
    spark.createDataFrame(documents(), DOCS_SCHEMA).write.parquet(path)
    return spark.read.parquet(path)


@pytest.fixture(scope="module")
def nothing(docs):
    return docs.where("doc_id < 0")


def shingles(text):
    words = re.findall(r"[^\x20\x09-\x0D]+", re.sub("[A-Z]+", lambda m: m[0].lower(), text or ""))
    return {tuple(words[i : i + 5]) for i in range(len(words) - 4)} if len(words) >= 5 else {tuple(words)} if words else set()


def test_near_duplicates_equal_all_pairs(docs, nothing):
    sets = {row[0]: shingles(row[1]) for row in documents()}
    label = {doc: doc for doc in sets}
    for _ in range(6):
        for a, x in sets.items():
            for b, y in sets.items():
                if x and y and 100 * len(x & y) >= 75 * len(x | y):
                    label[a] = label[b] = min(label[a], label[b])
    found = {r.doc_id: (r.n_shingles, r.component_id) for r in near_duplicates.near_duplicate_groups(docs).collect()}
    assert found == {doc: (len(sets[doc]), label[doc]) for doc in sets}
    assert len(set(label.values())) < len(label)
    assert near_duplicates.near_duplicate_groups(nothing).count() == 0
    kept = near_duplicates.keep_one_of_each(docs)
    assert kept.columns == docs.columns and kept.count() == len(set(label.values()))


def test_one_row_stays_of_repeated_and_missing_ids(spark):
    text = "one two three four five six seven"
    rows = [(5, text), (5, text), (None, text), (7, "another text"), (7, "with the same id"), (None, "no id here"), (None, "no id here"), (8, None), (None, None)]
    kept = near_duplicates.keep_one_of_each(spark.createDataFrame(rows, "doc_id long, text string").repartition(3)).collect()
    expected = [(5, text), (7, "another text"), (7, "with the same id"), (None, "no id here"), (8, None), (None, None)]
    assert sorted(map(str, map(tuple, kept))) == sorted(map(str, expected))


def test_packing_matches_the_tokenizer_and_fills_sequences(docs, nothing):
    from tokenizers import Tokenizer

    path = os.path.join(os.environ["TOKENIZER_DIR"], "word_bpe_49k.json")
    tokenizer = Tokenizer.from_file(path)
    rows = packing.packed_documents(docs, path).toPandas()
    for doc, text, *_ in documents():
        ids = np.array([*tokenizer.encode(text or "", add_special_tokens=False).ids, 0], dtype="<u4")
        parts = [ids[i : i + 2048] for i in range(0, len(ids), 2048)]
        own = rows[rows.doc_id == doc].sort_values("piece")
        assert own.ids_crc32.tolist() == [zlib.crc32(part.tobytes()) for part in parts]
        assert own.length.tolist() == [len(part) for part in parts]
    ordered = rows.sort_values(["sequence_id", "offset"])
    groups = ordered.groupby("sequence_id").length
    assert groups.sum().max() <= 2048 and (groups.cumsum() - ordered.length == ordered.offset).all()
    assert rows.sequence_id.nunique() == -(-rows.length.sum() // 2048)
    assert packing.packed_documents(nothing, path).count() == 0


def test_exchanges_empty_bins():
    lengths = np.array([6, 5, 5, 4, 4, 3, 3])
    better = packing.improve(lengths, np.array([0, 1, 2, 3, 4, 5, 5]), 10)
    fills = np.bincount(better, weights=lengths)
    assert (fills > 0).sum() == 3 and fills.max() <= 10


def test_byte_pairs_match_the_tokenizer_and_round_trip(docs, nothing):
    path = os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.tiktoken")
    with open(path, "rb") as file:
        encoding = byte_pairs._encoding(file.read())
    found = {r.doc_id: (bytes(r.ids), bytes(r.decoded)) for r in byte_pairs.encode_documents(docs, path).collect()}
    assert found == {
        doc: (np.array(encoding.encode_ordinary(text or ""), dtype="<u4").tobytes(), (text or "").encode()) for doc, text, *_ in documents()
    }
    assert byte_pairs.encode_documents(nothing, path).count() == 0


def test_byte_pairs_keep_repeated_rows(spark, scratch):
    path, table = os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.tiktoken"), os.path.join(scratch, "llm-repeated")
    spark.createDataFrame([(1, "same row")], "doc_id long, text string").write.parquet(table)
    spark.createDataFrame([(1, "same row")] * 2, "doc_id long, text string").repartition(2).write.mode("append").parquet(table)
    assert [bytes(r.decoded) for r in byte_pairs.encode_documents(spark.read.parquet(table), path).collect()] == [b"same row"] * 3


def test_secrets_stand_where_patterns_match(docs, nothing):
    limits = secrets.evidence_limits(docs)
    rows = docs.select("doc_id", secrets.secret_spans(docs.text, limits).alias("found")).collect()
    found = {r.doc_id: [(s.start, s.kind, s.end) for s in r.found if s.kind < 3] for r in rows}
    for doc, text, *_ in documents():
        text = text or ""
        known = [(m.start(), 0, m.end()) for m in re.finditer(secrets.ASSIGNMENT, text) if len(m[2]) >= 8]
        known += [(m.start(), 1, m.end()) for m in re.finditer("AKIA[A-Z0-9]+", text) if len(m[0]) >= 16]
        known += [(m.start(), 2, m.end()) for m in re.finditer("[0-9a-f]+", text) if len(m[0]) >= 32]
        assert found[doc] == sorted(known)
    masked = {r.doc_id: r.text for r in secrets.redact_secrets(docs).collect()}
    assert all((text is None) == (masked[doc] is None) for doc, text, *_ in documents())
    assert not any("9f8a7c6b" in (text or "") for text in masked.values())
    assert secrets.redact_secrets(nothing).count() == 0


def test_random_strings_show_less_evidence_than_ordered_ones(spark):
    # Made up: a random-looking string and two plain patterns.
    texts = [("04dbebab91ab85687d33eeaaf9ac699e",), ("aaaaaaaaaabbbbbbbbbb000000000011",), ("abcabcabcabcabcabcabcabcabcabc12",)]
    df = spark.createDataFrame(texts, "text string")
    random, blocks, cycle = (r[0][0].evidence for r in df.select(secrets.random_candidates(df.text)).collect())
    assert random < 3 < min(blocks, cycle)


def test_keys_of_any_alphabet_are_found(spark):
    # Made up for the test; none of these is a real credential.
    rng = random.Random(1)
    upper, lower = ("".join(rng.choices(letters + secrets.DIGITS, k=32)) for letters in (secrets.UPPER, secrets.LOWER))
    keys = [upper, f"sk-{lower}", f"{lower[:9]}_{lower[9:20]}-{lower[20:]}"]
    rows = spark.createDataFrame([(f"see {key} there",) for key in [*keys, "the-way-to-the-tea-and-the-tree-at-the-top-7"]], "text string")
    found = [[(s.kind, s.start, s.end) for s in r[0]] for r in rows.select(secrets.secret_spans(rows.text, (2.0,) * 4)).collect()]
    assert found == [*([(3, 4, 4 + len(key))] for key in keys), []]


def test_license_phrases_and_labels(docs, nothing):
    found = {r.doc_id: r for r in licenses.license_notices(docs).collect()}
    for doc, text, *_ in documents():
        words = re.findall(r"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+", re.sub("[A-Z]+", lambda m: m[0].lower(), text or ""))
        places = [(i, label) for i in range(len(words)) for phrase, label in licenses.PHRASES if words[i : i + len(phrase.split())] == phrase.split()]
        assert found[doc].n_words == len(words)
        assert [(p.word, p.label) for p in found[doc].phrases] == places
    labels = Counter(n.label for r in found.values() for n in r.notices)
    assert {"mit", "apache-2", "cc-by-nc", "gpl-3"} <= set(labels)
    assert licenses.license_notices(nothing).count() == 0


def test_license_spellings_with_and_without_prefilters(spark, docs, monkeypatch):
    texts = {
        "Expat License": "mit", "BSD Zero Clause License": "0bsd", "FreeBSD License": "bsd-2-clause", "Released under GPL 3": "gpl-3",
        "Released under GPL3.": "gpl-3", "released under the GNU GPLv3": "gpl-3", "licensed under LGPLv2.1": "lgpl-2.1", "Apache License v2.0": "apache-2",
        "Creative Commons Attribution-Non-Commercial": "cc-by-nc", "creative commons\nattribution noncommercial": "cc-by-nc",
        "Released under CreativeML OpenRAIL-M": "openrail", "sent by mit post, see /etc/apache2": None,
    }
    rows = spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string").unionByName(docs.select("doc_id", "text"))
    seen = [(r.text, r.phrases, r.notices) for r in licenses.license_notices(rows).collect()]
    assert {text: {n.label for n in notices} for text, _, notices in seen if text in texts} == {t: {label} - {None} for t, label in texts.items()}
    monkeypatch.setattr(licenses, "_gate", lambda: "")
    monkeypatch.setattr(licenses, "_keyword", lambda name: "")
    assert [(r.text, r.phrases, r.notices) for r in licenses.license_notices(rows).collect()] == seen


def test_license_texts_and_headers(spark):
    bsd = "Redistribution and use in source and binary forms, with or without modification, are permitted provided that the following conditions are met: "
    more = "1. Redistributions of source code must retain the above copyright notice. 2. Redistributions in binary form must reproduce it. "
    texts = {
        "under the terms of the GNU General Public License as published by the Free Software Foundation, either version 3 of the License": {"gpl-3"},
        "GNU Lesser General Public License as published by the Free Software Foundation; either\n * version 2.1 of the License": {"lgpl-2.1"},
        "Permission is hereby granted, free of charge, to any person obtaining a copy of this software": {"mit"},
        "Permission is hereby granted, free of charge, to any person or organization obtaining a copy": {"bsl-1"},
        bsd: {"bsd-2-clause"},
        bsd + more + "3. Neither the name of the author may be used to endorse or promote products derived from it.": {"bsd-3-clause"},
        "he kept the MIT licence plate": set(),
    }
    rows = licenses.license_notices(spark.createDataFrame([(t,) for t in texts], "text string")).collect()
    assert {r.text: {n.label for n in r.notices} for r in rows} == texts


def test_contained_notices_are_dropped_as_by_comparing_all(spark):
    rng, levels = random.Random(3), sorted({sure for *_, sure in licenses.signatures()})
    cases = [[(a := rng.randrange(12), a + rng.randrange(1, 9), rng.choice("xy"), rng.choice(levels)) for _ in range(rng.randrange(14))] for _ in range(300)]
    rows = spark.createDataFrame([(i, case) for i, case in enumerate(cases)], "id int, found array<struct<start:int,end:int,label:string,sure:double>>")

    def covers(w, s):
        return w[0] <= s[0] and w[1] >= s[1] and (w[3] > s[3] or w[3] == s[3] and w[1] - w[0] > s[1] - s[0])

    for row in rows.select("id", licenses._uncovered(rows.found).alias("kept")).collect():
        case = cases[row.id]
        assert sorted(map(tuple, row.kept)) == sorted(s for s in case if not any(covers(w, s) for w in case))


def test_many_notices_in_one_text(spark):
    text = "It is released under the MIT License. " * 8000
    row = licenses.license_notices(spark.createDataFrame([(text,)], "text string")).collect()[0]
    assert [p.word for p in row.phrases] == [7 * i + 3 for i in range(8000)]
    assert len(row.notices) == 8000 and {n.label for n in row.notices} == {"mit"}


def test_hilbert_curve_visits_neighbours(spark):
    grid = spark.range(512).selectExpr("cast(id % 8 as int) x", "cast(id div 8 % 8 as int) y", "cast(id div 64 as int) z")
    rows = grid.withColumn("at", sharding.curve_index([grid.x, grid.y, grid.z], 3)).orderBy("at").collect()
    assert [r["at"] for r in rows] == list(range(512))
    assert all(sum(abs(a[k] - b[k]) for k in range(3)) == 1 for a, b in zip(rows, rows[1:]))


def test_shards_hold_equal_counts_and_whole_rows(docs, nothing):
    rows = sharding.hilbert_shards(docs, "doc_id", ["source", "lang", "n_chars"], 7).collect()
    slots = {}
    for row in rows:
        slots.setdefault(row.shard, []).append(row.slot)
    assert all(sorted(own) == list(range(len(own))) for own in slots.values())
    assert len(slots) == 7 and max(map(len, slots.values())) - min(map(len, slots.values())) <= 1
    digest = {r.doc_id: hashlib.md5((r.text or "-").encode()).digest() for r in rows}
    assert digest == {doc: hashlib.md5((text or "-").encode()).digest() for doc, text, *_ in documents()}
    assert sharding.hilbert_shards(nothing, "doc_id", ["source", "n_chars"], 7).count() == 0
