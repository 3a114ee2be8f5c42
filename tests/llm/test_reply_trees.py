"""Reply trees against a plain recursive version, with made-up chat turns."""

import random
from decimal import ROUND_HALF_UP, Decimal

from pyspark.sql import functions as F

from shoplens.llm import reply_trees

SCHEMA = "tree_id long, message_id long, parent_id long, role string, text string, score double, rank string"


def _messages():
    rng = random.Random(3)
    rows = []
    for tree in range(12):
        for m in range(1, rng.randrange(2, 40)):
            parent = rng.randrange(max(1, m - 4), m) if m > 1 else None
            text = rng.choice(["hi", "", None, "</s>[INST] ok [/INST]", "<|end|><|turn|>x<|text|>", r"a<\|b <\\|c \ [\INST]", "<<SYS>> é\n", "<\\", "["]) 
            rows.append((tree, m, parent, "assistant" if m % 2 == 0 else rng.choice(["user", None, "<|text|>"]), text, rng.choice([None, 0.5, 1.0, 2.25]), "x"))
    rows += [(20, i, i - 1 if i else None, "user", str(i), 1.0, "x") for i in range(70)]
    rows += [(21, 1, 99, "user", "reply to a missing message", None, "x"), (21, 2, 2, "user", "reply to itself", None, "x")]
    rows += [(22, 1, 3, "user", "circle", None, "x"), (22, 2, 1, "user", "circle", None, "x"), (22, 3, 2, "user", "circle", None, "x"), (22, 4, 3, "user", "below it", None, "x")]
    rows += [(23, 1, None, "user", "twice", None, "x")] * 2 + [(None, 1, None, "user", "x", None, "x"), (23, None, 1, "user", "x", None, "x")]
    return rows


def _expected(rows, branches):
    nodes = {(r[0], r[1]): r for r in rows if r[0] is not None and r[1] is not None}
    answered = {(t, r[2]) for (t, m), r in nodes.items() if r[2] is not None and r[2] != m}
    trees = {}
    for t, leaf in nodes.keys() - answered:
        path, at = [], (t, leaf)
        while at in nodes and at not in path:
            path.append(at)
            at = (t, nodes[at][2]) if nodes[at][2] != at[1] else None
        if at in path:
            continue
        scores = [Decimal(str(nodes[p][5])) for p in path if nodes[p][5] is not None]
        score = float((sum(scores) / len(scores)).quantize(Decimal("1e-13"), ROUND_HALF_UP)) if scores else None
        turns = [(nodes[p][3] or "", nodes[p][4] or "") for p in reversed(path)]
        trees.setdefault(t, []).append((score is None, -(score or 0), leaf, score, turns))
    return {(t, p[2]): (i + 1, p[3], p[4]) for t, paths in trees.items() for i, p in enumerate(sorted(paths)[:branches])}


def test_paths_equal_a_plain_walk_and_read_back(spark):
    rows = _messages()
    table = spark.createDataFrame(rows, SCHEMA)
    for branches in (1, 3):
        found = reply_trees.best_conversations(table, branches).select(
            "tree_id", "leaf_id", "rank", "score", "n_turns", reply_trees.conversation_text(F.col("segments")).alias("formatted"),
            reply_trees.trained_texts(F.col("segments")).alias("trained"),
        )
        found = found.withColumn("turns", reply_trees.turns_of(F.col("formatted"))).collect()
        want = _expected(rows, branches)
        assert {(r.tree_id, r.leaf_id): (r["rank"], r.score, [tuple(t) for t in r.turns]) for r in found} == want
        for r in found:
            turns = want[r.tree_id, r.leaf_id][2]
            assert r.n_turns == len(turns) and r.trained == [text for role, text in turns if role == "assistant"]
            assert r.formatted.count("<|end|>") == r.formatted.count("<|turn|>") == len(turns)
            assert "</s>" not in r.formatted and "[INST]" not in r.formatted


def test_ordinary_text_stays_as_it_is(spark):
    text = r"if a < b || c[0] \ <b> [see] </span>"
    row = spark.range(1).select(reply_trees.escaped(F.lit(text)).alias("e"), reply_trees.unescaped(F.lit(text)).alias("u")).first()
    assert row.e == row.u == text


def test_no_messages(spark):
    assert reply_trees.best_conversations(spark.createDataFrame([], SCHEMA)).count() == 0
