"""The trie of conversation prefixes: who shares how many first turns, and what sharing saves.

Each turn becomes a digest where it lies, so texts are never shuffled.  Chained
digests then name every prefix of a conversation.  A count-min sketch of all
prefixes never counts too few, so an estimate of one proves that no other
conversation has the prefix, nor anything longer: from there on a conversation's
nodes are made locally.  Only the prefixes before that are shuffled and grouped
exactly.

The sketch is bounded (``CELLS`` in each of ``ROWS`` rows, a bit per cell once
merged).  Beyond some ten million prefixes it proves less and more rows are
shuffled; results stay exact at any size.

Totals over a subtree need no walk through the trie.  A conversation stands for
the nodes of which it is the smallest member, and these are always the end of its
path.  So each node sums up what its members stand for below it.
"""

from __future__ import annotations

import hashlib
from collections.abc import Callable, Iterator

import numpy as np
import pandas as pd
from pyspark import TaskContext
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from shoplens.llm.storage import written

ROWS = 4
CELLS = 1 << 24
#: Cells of the sketch that travel as one row while partial sketches are merged.
BLOCK = 1 << 16
#: Partial sketches of a block are merged in so many groups first.
PARTS = 64
#: Ids joined into one row on their way to the digest of a node's ends.
RUN = 4096
NO_ENDS = hashlib.sha256(b"").hexdigest()
NODE = ["high", "low"]
_PATHS = "conv_id long, n int, high array<long>, low array<long>, below array<long>"


def _paths(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
    """Digests of every prefix from the root on, and the bytes of all turns at each depth and below."""
    for rows in batches:
        high, low, below = [], [], []
        for turns in rows["turns"]:
            digest, chain = b"", [bytes(16)]
            for turn in turns:
                digest = hashlib.blake2b(digest + turn["digest"], digest_size=16).digest()
                chain.append(digest)
            halves = np.frombuffer(b"".join(chain), dtype="<i8")
            high.append(halves[::2])
            low.append(halves[1::2])
            sizes = np.array([0, *(turn["size"] for turn in turns)], dtype=np.int64)
            below.append(sizes[::-1].cumsum()[::-1])
        yield pd.DataFrame({"conv_id": rows["conv_id"], "n": [len(h) - 1 for h in high], "high": high, "low": low, "below": below})


def _cells(high: np.ndarray, low: np.ndarray, cells: int) -> Iterator[np.ndarray]:
    """The cell of each prefix in every row of the sketch; ``cells`` is a power of two."""
    for row in range(ROWS):
        yield ((high.view(np.uint64) + np.uint64(row) * (low.view(np.uint64) | np.uint64(1))) >> np.uint64(13)) & np.uint64(cells - 1)


def _blocks(counts: np.ndarray, part: int) -> pd.DataFrame:
    blocks = counts.reshape(-1, min(BLOCK, counts.shape[1]))
    used = np.flatnonzero(blocks.any(axis=1))
    return pd.DataFrame({"block": used.astype(np.int32), "part": np.full(len(used), part, np.int32), "counts": [blocks[b].tobytes() for b in used]})


def _sketched(cells: int) -> Callable[[Iterator[pd.DataFrame]], Iterator[pd.DataFrame]]:
    def sketched(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        counts = np.zeros((ROWS, cells), dtype=np.uint8)
        for rows in batches:
            if len(rows):
                high, low = np.concatenate(rows["high"].to_numpy()), np.concatenate(rows["low"].to_numpy())
                for row, at in enumerate(_cells(high, low, cells)):
                    at, seen = np.unique(at, return_counts=True)
                    counts[row, at] = np.minimum(counts[row, at] + np.minimum(seen, 2), 2)
        yield _blocks(counts, TaskContext.get().partitionId() % PARTS)

    return sketched


def _merged(rows: pd.DataFrame) -> pd.DataFrame:
    """The sum of partial sketches of one block, where two stands for two or more."""
    total = np.zeros(len(rows["counts"].iloc[0]), dtype=np.uint8)
    for counts in rows["counts"]:
        total = np.minimum(total + np.frombuffer(counts, dtype=np.uint8), 2)
    return pd.DataFrame({"block": rows["block"].iloc[:1], "counts": [total.tobytes()]})


def _repeated(rows: pd.DataFrame) -> pd.DataFrame:
    total = _merged(rows)
    return total.assign(counts=[np.packbits(np.frombuffer(total["counts"].iloc[0], dtype=np.uint8) > 1).tobytes()])


def repeated_cells(paths: DataFrame, cells: int) -> np.ndarray:
    """For every cell of the sketch, a bit that tells whether more than one prefix fell into it."""
    merged = "block int, counts binary"
    parts = paths.select("high", "low").mapInPandas(_sketched(cells), "block int, part int, counts binary")
    total = parts.groupBy("block", "part").applyInPandas(_merged, merged).groupBy("block").applyInPandas(_repeated, merged)
    bits = np.zeros((ROWS * cells // min(BLOCK, cells), min(BLOCK, cells) // 8), dtype=np.uint8)
    for block in total.collect():
        bits[block["block"]] = np.frombuffer(block["counts"], dtype=np.uint8)
    return bits.reshape(ROWS, cells // 8)


def _screened(bits, cells: int) -> Callable[[Iterator[pd.DataFrame]], Iterator[pd.DataFrame]]:
    def screened(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        """Add ``shared``: how many prefixes, from the root on, another conversation may have."""
        for rows in batches:
            if len(rows):
                high, low = np.concatenate(rows["high"].to_numpy()), np.concatenate(rows["low"].to_numpy())
                alone = np.zeros(len(high), dtype=bool)
                for row, at in zip(bits.value, _cells(high, low, cells)):
                    alone |= (row[at >> np.uint64(3)] >> (np.uint8(7) - (at & np.uint64(7)).astype(np.uint8))) & 1 == 0
                ends = np.cumsum(rows["n"].to_numpy() + 1)
                first = np.append(np.flatnonzero(alone), len(alone))
                begins = np.append(0, ends[:-1])
                yield rows.assign(shared=(np.minimum(first[np.searchsorted(first, begins)], ends) - begins).astype(np.int32))

    return screened


def _joined_ids(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
    """Runs of sorted ids of the same node, comma-joined."""
    for rows in batches:
        if len(rows):
            high, low, ids = (rows[c].to_numpy() for c in (*NODE, "conv_id"))
            new = (high[1:] != high[:-1]) | (low[1:] != low[:-1])
            begins = np.union1d(np.append(0, np.flatnonzero(new) + 1), np.arange(0, len(ids), RUN))
            runs = [",".join(map(str, ids[a:b])) for a, b in zip(begins, np.append(begins[1:], len(ids)))]
            yield pd.DataFrame({"high": high[begins], "low": low[begins], "first": ids[begins], "ids": runs})


def _digests(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
    """SHA-256 of each node's runs in order, fed piece by piece."""
    node, digest = None, None
    for rows in batches:
        done = []
        for high, low, ids in zip(rows["high"], rows["low"], rows["ids"]):
            if (high, low) != node:
                if node is not None:
                    done.append((*node, digest.hexdigest()))
                node, digest = (high, low), hashlib.sha256()
            else:
                digest.update(b",")
            digest.update(ids.encode())
        yield pd.DataFrame(done, columns=[*NODE, "ends"])
    if node is not None:
        yield pd.DataFrame([(*node, digest.hexdigest())], columns=[*NODE, "ends"])


def _ends(paths: DataFrame) -> DataFrame:
    """Digest of the ids of the conversations that end at each possibly shared node."""
    ending = paths.where("shared > n").select(F.element_at("high", -1).alias("high"), F.element_at("low", -1).alias("low"), "conv_id")
    runs = ending.repartitionByRange(*NODE, "conv_id").sortWithinPartitions(*NODE, "conv_id").mapInPandas(_joined_ids, "high long, low long, first long, ids string")
    return runs.repartition(*NODE).sortWithinPartitions(*NODE, "first").mapInPandas(_digests, "high long, low long, ends string")


def _per_shared_prefix(paths: DataFrame, values: Callable[[Column], list[Column]]) -> DataFrame:
    """A row for each possibly shared prefix of each path, with ``values`` of its depth."""
    node = lambda i: F.struct(i.alias("depth"), F.get("high", i).alias("high"), F.get("low", i).alias("low"), *values(i))
    depths = F.sequence(F.lit(0), F.col("shared") - 1)
    return paths.where("shared > 0").select(F.explode(F.transform(depths, node)).alias("at"), "conv_id", "n").select("conv_id", "n", "at.*")


def prefix_trie(turns: DataFrame) -> DataFrame:
    """One row for every distinct sequence of first turns, the empty one included.

    ``turns`` needs an integer ``conv_id``, ``turn`` to order by (NULL first), ``role`` and
    ``text``; other columns are ignored.  NULL roles and texts count as empty.  A row with NULL
    in ``turn``, ``role`` and ``text`` adds no turn; alone, it stands for a conversation without
    turns.  Rows without ``conv_id`` are left out.  Turns with equal numbers keep a fixed order.

    Columns: ``conv_id`` (the smallest conversation that starts so), ``depth`` (the number of turns),
    ``parent_conv_id`` (the ``conv_id`` of the node one turn shorter), ``n_convs``,
    ``n_children``, ``n_leaves`` (nodes at or below it without children), ``saved_tokens`` (bytes that
    need no repeated processing at or below it) and ``ends_sha256`` (digest of the sorted,
    comma-joined ids of conversations that end here).
    """
    role, text = F.coalesce("role", F.lit("")), F.coalesce("text", F.lit(""))
    digest = F.unhex(F.sha2(F.concat_ws("\n", F.length(role), role, text), 256))
    turn = F.when(F.coalesce(F.col("turn").cast("string"), "role", "text").isNotNull(), F.struct("turn", digest.alias("digest"), F.octet_length(text).alias("size")))
    whole = turns.where("conv_id is not null").select("conv_id", turn.alias("turn")).groupBy("conv_id").agg(F.array_sort(F.collect_list("turn")).alias("turns"))
    paths = written(whole.select("conv_id", F.transform("turns", lambda t: F.struct(t["digest"].alias("digest"), t["size"].alias("size"))).alias("turns")).mapInPandas(_paths, _PATHS))
    size = paths.agg(F.sum(F.col("n") + 1).alias("prefixes"), F.min("conv_id").alias("smallest")).first()
    cells = min(CELLS, 1 << max(10, (8 * (size["prefixes"] or 0)).bit_length()))
    bits = turns.sparkSession.sparkContext.broadcast(repeated_cells(paths, cells))
    paths = written(paths.mapInPandas(_screened(bits, cells), f"{_PATHS}, shared int"))

    shared = _per_shared_prefix(paths, lambda i: [F.get("below", i).alias("below")]).groupBy("depth", *NODE).agg(
        F.min("conv_id").alias("conv_id"), F.count("*").alias("n_convs"), F.max("n").alias("longest"), F.sum("below").alias("below")
    )
    shared = written(shared)
    # From which depth on a conversation stands for its nodes, and whether the last of them has no children.
    stands = shared.groupBy("conv_id").agg(F.min("depth").alias("own"), F.max(F.col("longest") == F.col("depth")).alias("leaf"))
    has_tail = F.col("shared") <= F.col("n")
    own = F.least("own", F.when(has_tail, F.col("shared")))
    standing = paths.join(stands, "conv_id", "left").withColumns({"own": own, "leaf": has_tail | F.coalesce("leaf", F.lit(False))}).where("own is not null")
    standing = written(standing)

    # The first of these nodes hangs below a node that another conversation stands for.
    above = F.col("own") - 1
    ups = standing.where("own > 1").select("conv_id", F.get("high", above).alias("high"), F.get("low", above).alias("low")).join(
        shared.select(*NODE, F.col("conv_id").alias("up")), NODE
    ).select("conv_id", "up")
    standing = standing.join(ups, "conv_id", "left")
    depth = F.col("depth")
    parent = F.when(depth == 0, None).when(depth > F.col("own"), F.col("conv_id")).otherwise(F.when(F.col("own") == 1, F.lit(size["smallest"])).otherwise(F.col("up")))

    ends_here = F.when(depth == F.col("n"), F.sha2(F.col("conv_id").cast("string"), 256)).otherwise(NO_ENDS)
    alone = standing.where(has_tail).withColumn("depth", F.explode(F.sequence("shared", "n"))).select(
        "conv_id", "depth", parent.alias("parent_conv_id"), F.lit(1).alias("n_convs"), (depth < F.col("n")).cast("int").alias("n_children"),
        F.lit(1).alias("n_leaves"), F.lit(0).alias("saved_tokens"), ends_here.alias("ends_sha256"),
    )
    totals = _per_shared_prefix(standing, lambda i: [
        F.get("below", F.greatest(i, "own")).alias("once"), F.col("leaf").cast("long").alias("leaf"), ((F.col("own") <= i + 1) & (i < F.col("n"))).cast("long").alias("child"),
    ]).groupBy(*NODE).agg(F.sum("once").alias("once"), F.sum("leaf").alias("n_leaves"), F.sum("child").alias("n_children"))
    grouped = shared.join(totals, NODE).join(_ends(paths), NODE, "left").join(standing.select("conv_id", "own", "up"), "conv_id").select(
        "conv_id", "depth", parent.alias("parent_conv_id"), "n_convs", "n_children", "n_leaves", (F.col("below") - F.col("once")).alias("saved_tokens"),
        F.coalesce("ends", F.lit(NO_ENDS)).alias("ends_sha256"),
    )
    return alone.unionByName(grouped).select(
        "conv_id", *[F.col(c).cast("long").alias(c) for c in ("depth", "parent_conv_id", "n_convs", "n_children", "n_leaves", "saved_tokens")], "ends_sha256"
    )
