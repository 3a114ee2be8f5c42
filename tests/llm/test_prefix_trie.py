"""The prefix trie against one built in memory, with made-up chat turns."""

import hashlib
import random
from collections import Counter, defaultdict

import numpy as np
import pytest

from shoplens.llm import prefix_trie

SCHEMA = "conv_id long, turn long, role string, text string, depth string"


def _conversations():
    rng = random.Random(9)
    said = ["hi", "", None, "é ok", "why?"]
    conversations = {i: [(rng.choice(["user", None]), rng.choice(said)) for _ in range(rng.randrange(0, 7))] for i in range(-5, 300)}
    conversations |= {1000 + i: [("user", f"only {i}"), ("assistant", "a"), ("user", "b")] for i in range(100)}
    conversations |= {20000 + i: [("user", "copied"), ("assistant", "often")] for i in range(5000)}
    conversations[30000] = [("user", str(i)) for i in range(300)]
    conversations[30001] = conversations[30000][:200] + [("user", "else")]
    return conversations


def _rows(conversations):
    for c, turns in conversations.items():
        yield (c, None, None, None, "x")
        for i, (role, text) in enumerate(turns):
            yield (c, i if i or role is None and text is None else None, role, text, "x")


def _expected(conversations):
    members, turns_of = defaultdict(list), {}
    for c, turns in conversations.items():
        turns = turns_of[c] = tuple((role or "", text or "") for role, text in turns)
        for d in range(len(turns) + 1):
            members[turns[:d]].append(c)
    children, leaves, saved = Counter(), Counter(), Counter()
    for node in sorted(members, key=len, reverse=True):
        leaves[node] += not children[node]
        if node:
            saved[node] += (len(members[node]) - 1) * len(node[-1][1].encode())
            children[node[:-1]] += 1
            leaves[node[:-1]] += leaves[node]
            saved[node[:-1]] += saved[node]
    digest = lambda ids: hashlib.sha256(",".join(map(str, sorted(ids))).encode()).hexdigest()
    return Counter(
        (min(m), len(n), min(members[n[:-1]]) if n else None, len(m), children[n], leaves[n], saved[n], digest(c for c in m if turns_of[c] == n))
        for n, m in members.items()
    )


@pytest.mark.parametrize("cells", [1 << 10, prefix_trie.CELLS])
def test_equals_a_trie_in_memory(spark, monkeypatch, cells):
    monkeypatch.setattr(prefix_trie, "CELLS", cells)  # a crowded sketch proves little, but changes no result
    conversations = _conversations()
    found = prefix_trie.prefix_trie(spark.createDataFrame(list(_rows(conversations)), SCHEMA).repartition(5))
    assert Counter(map(tuple, found.collect())) == _expected(conversations)


def test_few_and_no_conversations(spark):
    one = spark.createDataFrame([(4, 1, "user", "hi", "x"), (None, 1, "user", "hi", "x")], SCHEMA)
    assert Counter(map(tuple, prefix_trie.prefix_trie(one).collect())) == _expected({4: [("user", "hi")]})
    assert prefix_trie.prefix_trie(one.where("conv_id = 0")).count() == 0


def test_sketch_proves_most_single_prefixes_and_no_shared_one():
    rng = np.random.default_rng(1)
    high, low = rng.integers(-(2**63), 2**63 - 1, (2, 3000))
    counts = [np.bincount(np.append(at, at[:100]).astype(int), minlength=1 << 15) for at in prefix_trie._cells(high, low, 1 << 15)]
    alone = np.any([row[at.astype(int)] == 1 for row, at in zip(counts, prefix_trie._cells(high, low, 1 << 15))], axis=0)
    assert not alone[:100].any() and alone[100:].mean() > 0.99
