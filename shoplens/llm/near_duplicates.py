"""Near-duplicate documents by exact Jaccard similarity of five-word shingles.

The global order of shingles (by hash) is cut into fragments, and every
document's set is split along them.  A fragment sees all documents, so it knows
how many of them hold each of its shingles.  Shingles of one document only
can't be part of an overlap; they are dropped there, and only shared ones travel
further.  Pairs are compared only if they share one of their rarest shingles.
Overlaps are counted fragment by fragment and summed for each pair, which gives
the exact intersection size.  Documents with equal sets are represented by the
one with the smallest id.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from shoplens.llm.components import connected_components
from shoplens.llm.storage import settle, written
from shoplens.llm.tokens import BREAK_CODE, SpanHasher, chunks, code_points, mix, owners

WORDS = 5
#: Links need a similarity of at least 3/4; in whole numbers, 7 * shared >= 3 * (size a + size b).
FRAGMENT_CHARACTERS = 16_000_000
LEAST_FRAGMENTS = 32
#: Overlaps of a pair are counted over so many unions of fragments.
OVERLAP_PARTS = 4
_FACTOR = np.uint64(0x2545F4914F6CDD1D)


def shingle_sets(run: list[str]) -> tuple[np.ndarray, np.ndarray]:
    """Distinct shingle hashes of each document of a chunk: (document index, hash), sorted.

    Words are runs of anything but ASCII white space, with A-Z lower-cased.  A
    document of fewer than five words has its whole sequence as one shingle.
    """
    cp = code_points(run)
    cp[(cp >= 65) & (cp <= 90)] += 32
    gap = (cp == 32) | ((cp >= 9) & (cp <= 13)) | (cp == BREAK_CODE)
    edges = np.flatnonzero(np.diff(gap, prepend=True, append=True))
    starts, ends = edges[::2], edges[1::2]
    words, docs = SpanHasher(cp)(starts, ends), owners(cp, starts)
    counts = np.bincount(docs, minlength=len(run))
    firsts = np.cumsum(counts) - counts
    sums = np.zeros(max(0, len(words) - WORDS + 1), dtype=np.uint64)
    for k in range(WORDS):
        sums = sums * _FACTOR + words[k : k + len(sums)]
    whole = docs[: len(sums)] == docs[WORDS - 1 :] if len(sums) else np.empty(0, bool)
    few = np.flatnonzero((counts > 0) & (counts < WORDS))
    short = np.zeros(len(few), dtype=np.uint64)
    for k in range(WORDS - 1):
        more = counts[few] > k
        short[more] = short[more] * _FACTOR + words[firsts[few[more]] + k]
    owner = np.concatenate([docs[: len(sums)][whole], few])
    hashes = mix(np.concatenate([sums[whole], short + counts[few].astype(np.uint64)]))
    order = np.lexsort((hashes, owner))
    owner, hashes = owner[order], hashes[order]
    fresh = np.ones(len(owner), dtype=bool)
    fresh[1:] = (owner[1:] != owner[:-1]) | (hashes[1:] != hashes[:-1])
    return owner[fresh], hashes[fresh]


def _cut(fragments: int) -> Callable[[Iterator[pa.RecordBatch]], Iterator[pa.RecordBatch]]:
    """Each chunk's sets, split along the fragments: one row for a chunk and fragment."""

    def rows(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            ids, texts = np.array(batch.column("doc_id").to_pylist(), dtype=np.int64), batch.column("text").to_pylist()
            for first, run in chunks(texts):
                docs, hashes = shingle_sets(run)
                n = np.bincount(docs, minlength=len(run)).astype(np.int64)
                prints = np.zeros(len(run), dtype=np.uint64)
                np.add.at(prints, docs, mix(hashes))
                prints = mix(prints + n.astype(np.uint64)).view(np.int64)
                own = ids[first : first + len(run)]
                part = ((hashes >> np.uint64(32)) * np.uint64(fragments) >> np.uint64(32)).astype(np.int64)
                order = np.argsort(part, kind="stable")
                bounds = np.searchsorted(part[order], np.arange(fragments + 1))
                out = []
                for f in range(fragments):
                    at = order[bounds[f] : bounds[f + 1]]
                    which, sizes = np.unique(docs[at], return_counts=True)
                    grams = hashes[at].astype(np.uint32)
                    out.append((f, own[which], n[which], prints[which], sizes, grams, False))
                out.append((int(own[0]) % fragments, own, n, prints, np.zeros(len(own), np.int64), np.empty(0, np.uint32), True))
                columns = [pa.array([r[0] for r in out], pa.int32())]
                columns += [pa.array([r[k].tobytes() for r in out], pa.binary()) for k in range(1, 6)]
                yield pa.RecordBatch.from_arrays(
                    [*columns, pa.array([r[6] for r in out])],
                    names=["fragment", "docs", "sizes", "prints", "lengths", "grams", "whole"],
                )

    return rows


_CUT_SCHEMA = "fragment int, docs binary, sizes binary, prints binary, lengths binary, grams binary, whole boolean"
_SHARED_SCHEMA = "doc_id long, fragment int, size int, print long, shared array<long>"


def _shared(rows: pd.DataFrame) -> pd.DataFrame:
    """Of one fragment: each document's shingles that others have too, as (documents with it << 32) + hash."""
    fragment = int(rows["fragment"].iloc[0])
    whole = rows[rows["whole"]]
    rows = rows[~rows["whole"]]

    def joined(part: pd.DataFrame, name: str, kind: type) -> np.ndarray:
        return np.frombuffer(b"".join(part[name]), dtype=kind)

    frames = [pd.DataFrame({
        "doc_id": joined(whole, "docs", np.int64), "fragment": -1, "size": joined(whole, "sizes", np.int64),
        "print": joined(whole, "prints", np.int64), "shared": None,
    })]
    docs, prints, lengths = (joined(rows, name, np.int64) for name in ("docs", "prints", "lengths"))
    sizes, grams = joined(rows, "sizes", np.int64), joined(rows, "grams", np.uint32)
    first = np.lexsort((docs, prints))
    single = np.zeros(len(docs), dtype=bool)
    single[first[np.diff(prints[first], prepend=prints[first[:1]] - 1) != 0]] = True
    place = np.repeat(np.arange(len(docs)), lengths)
    keep = single[place]
    place, grams = place[keep], grams[keep]
    order = np.argsort(grams, kind="stable")
    fresh = np.diff(grams[order].astype(np.int64), prepend=-1) != 0
    seen = np.diff(np.append(np.flatnonzero(fresh), len(order)))
    found = np.empty(len(order), dtype=np.int64)
    found[order] = np.repeat(seen, seen)
    common = found > 1
    place, grams, found = place[common], grams[common], found[common]
    starts = np.flatnonzero(np.diff(place, prepend=-1))
    which, shared = place[starts], (found << 32) + grams
    frames.append(pd.DataFrame({
        "doc_id": docs[which], "fragment": fragment, "size": sizes[which], "print": prints[which],
        "shared": np.split(shared, starts[1:]) if len(starts) else [],
    }))
    return pd.concat(frames, ignore_index=True)


def _comparable(a: str, b: str) -> Column:
    """Whether two documents can be similar enough, given their sizes, shared shingles and a common shingle.

    ``at`` is how many rarer shingles a document has.  If the common shingle is
    the rarest one that both have, the overlap is at most what follows it.
    """
    return F.expr(" and ".join(f"7 * least({x}.common, {x}.size - {x}.at) >= 3 * ({a}.size + {b}.size)" for x in (a, b)))


def _links(pairs: DataFrame, shared: DataFrame) -> DataFrame:
    """The pairs (a, b) whose overlaps, summed over the parts, reach the similarity."""
    left = shared.select(F.col("doc_id").alias("a"), "part", F.col("size").alias("size_a"), F.col("shared").alias("of_a"))
    right = shared.select(F.col("doc_id").alias("b"), "part", F.col("size").alias("size_b"), F.col("shared").alias("of_b"))
    partial = pairs.join(left, "a").join(right, ["b", "part"]).select(
        "a", "b", "size_a", "size_b", F.size(F.array_intersect("of_a", "of_b")).alias("overlap")
    )
    total = partial.groupBy("a", "b").agg(F.sum("overlap").alias("overlap"), F.first("size_a").alias("x"), F.first("size_b").alias("y"))
    return total.where("7 * overlap >= 3 * (x + y)").select("a", "b")


def near_duplicate_groups(docs: DataFrame) -> DataFrame:
    """Group documents linked by a shingle similarity of at least 0.75.

    ``docs`` needs a unique integer ``doc_id`` and ``text``; other columns are
    ignored.  Returns doc_id, n_shingles and component_id, the smallest doc_id
    reachable by links.  Documents without words (or with NULL text) have no
    shingles and stand alone.
    """
    docs = docs.select("doc_id", "text").where("doc_id is not null")
    characters = docs.agg(F.sum(F.length("text"))).first()[0] or 0
    fragments = max(LEAST_FRAGMENTS, -(-characters // FRAGMENT_CHARACTERS))
    pieces = docs.mapInArrow(_cut(fragments), _CUT_SCHEMA).groupBy("fragment").applyInPandas(_shared, _SHARED_SCHEMA)
    pieces = written(pieces)
    sets = pieces.where("fragment < 0").select("doc_id", "size", "print")
    pieces = pieces.where("fragment >= 0")
    # A document links with another only if it shares three quarters of its shingles with any.
    able = pieces.groupBy("doc_id").agg(F.sum(F.size("shared")).alias("common"), F.first("size").alias("n")).where("4 * common >= 3 * n")
    part = (F.col("fragment") % OVERLAP_PARTS).alias("part")
    shared = pieces.join(able.select("doc_id", "common"), "doc_id").groupBy("doc_id", part, "size", "common")
    shared = settle(shared.agg(F.flatten(F.collect_list("shared")).alias("shared")))
    ranked = shared.groupBy("doc_id", "size", "common").agg(F.array_sort(F.flatten(F.collect_list("shared"))).alias("ranked"))
    # Similar documents share at least one of the rarest quarter (and one more) of their shingles.
    leading = F.expr("size - (3 * size + 3) div 4 + 1 - (size - common)").cast("int")
    weight = F.aggregate("ranked", F.lit(0).cast("long"), lambda total, gram: total + F.shiftright(gram, 32)) / F.col("size")
    listed = ranked.select("doc_id", "size", "common", weight.alias("weight"), F.posexplode(F.slice("ranked", F.lit(1), leading)).alias("at", "gram"))
    listed = settle(listed.withColumn("at", F.expr("at + size - common")))
    # First every document meets the most typical one among those it shares rare shingles with.
    typical = listed.groupBy("gram").agg(F.max(F.struct("weight", (-F.col("doc_id")).alias("order"), "size", "common", "at")).alias("t"))
    typical = typical.select("gram", (-F.col("t.order")).alias("b"), "t.size", "t.common", "t.at")
    met = listed.alias("l").join(typical.alias("t"), "gram").where(F.expr("l.doc_id <> t.b") & _comparable("l", "t"))
    met = met.groupBy(F.col("l.doc_id").alias("a"), F.col("t.b").alias("b")).count()
    met = met.groupBy("a").agg(F.max_by("b", F.struct("count", -F.col("b"))).alias("b"))
    links = settle(_links(met, shared))
    groups = connected_components(links)
    # Then whatever is not in one group yet is compared pair by pair.
    placed = listed.join(groups.withColumnRenamed("node", "doc_id"), "doc_id", "left").withColumn(
        "component", F.coalesce("component", "doc_id")
    )
    main = placed.groupBy("gram").agg(F.min("component").alias("low"), F.max("component").alias("high"), F.mode("component").alias("main"))
    open_lists = settle(placed.join(main.where("low < high").select("gram", "main"), "gram"))
    rest = open_lists.where("component <> main").alias("l").join(open_lists.alias("r"), "gram").where(
        F.expr("l.component <> r.component and (r.component = r.main or l.doc_id < r.doc_id)") & _comparable("l", "r")
    ).select(F.col("l.doc_id").alias("a"), F.col("r.doc_id").alias("b")).distinct()
    more = settle(_links(rest, shared))
    if not more.isEmpty():
        groups = connected_components(links.unionByName(more))
    groups = groups.withColumnRenamed("node", "first")
    equal = sets.where("size > 0").groupBy("print").agg(F.min("doc_id").alias("first")).join(groups, "first", "left").select(
        "print", F.coalesce("component", "first").alias("component")
    )
    grouped = sets.where("size > 0").join(equal, "print").select("doc_id", "size", "component")
    alone = sets.where("size = 0").select("doc_id", "size", F.col("doc_id").alias("component"))
    return grouped.unionByName(alone).select(
        "doc_id", F.col("size").cast("long").alias("n_shingles"), F.col("component").alias("component_id")
    )


def keep_one_of_each(docs: DataFrame) -> DataFrame:
    """One row of each near-duplicate group, with all its columns: the one with the smallest ``doc_id``.

    Rows are told apart by a key of their own, so ids may repeat or be NULL.
    Of rows with the same id and text one stays; rows with the same id and
    different texts are different documents.  A row without an id stays where
    no row of its group has one.  Rows without words are in no group and stay.
    """
    keyed = written(docs.withColumn("_row", F.monotonically_increasing_id()))
    groups = near_duplicate_groups(keyed.select(F.col("_row").alias("doc_id"), "text"))
    ids = keyed.select("_row", F.struct(F.col("doc_id").isNull().alias("unnamed"), "doc_id", "_row").alias("rank"))
    kept = groups.withColumnRenamed("doc_id", "_row").join(ids, "_row").groupBy("component_id").agg(F.min("rank").alias("rank"))
    return keyed.join(kept.select("rank._row"), "_row", "left_semi").select(docs.columns)


def near_duplicate_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Near-duplicate group of every document."""
    return near_duplicate_groups(spark.read.parquet(f"{data_dir}/documents.parquet"))
