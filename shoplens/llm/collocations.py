"""Phrases that occur more often than their words suggest, mined per language.

Texts are parsed into chunks that begin at trigger words, so that a passage gives
the same chunks wherever it is repeated.  Chunks overlap by one word less than the
longest phrase; each phrase belongs to the chunk in which it begins.  Equal chunks
are merged into a dictionary with frequencies, and phrases are counted once in each
distinct chunk, weighted by its frequency.

Nearly all phrases are rare, and a shuffled row for each would take several times the
space of the texts.  So phrases travel in compressed pages, one for each bucket of
phrases that a task has found.
"""

from __future__ import annotations

from collections import Counter, defaultdict
from collections.abc import Callable, Iterator
from itertools import pairwise
from zlib import crc32

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from shoplens.llm.storage import written
from shoplens.llm.tokens import SpanHasher

#: Distinct chunks that a task counts in memory before it sends them on.
HELD_CHUNKS = 300_000
#: Bytes of distinct chunks whose phrases are counted at a time.
HELD_BYTES = 3_000_000
#: One word in so many begins a chunk.
TRIGGER_EVERY = 8
#: Bytes of text for each bucket of phrases; one bucket is counted in memory at a time.
BUCKET_BYTES = 4_000_000
PIECE_ENDS = b".,;:!?\n\v\f\r"
# Lower-cases A-Z and turns every piece end into a line feed.
_FOLDED = bytes(10 if code in PIECE_ENDS else code for code in bytes(range(256)).lower())
_CHUNKS = "lang string, chunk string, begins int, copies long"
_PAGES = "lang string, bucket int, phrases binary, copies binary"


def _chunked(longest: int) -> Callable[[Iterator[pa.RecordBatch]], Iterator[pa.RecordBatch]]:
    """Chunks of the texts with the number of words at which phrases begin, and how often each was seen."""
    overlap = longest - 1

    def flushed(counts: dict[str, Counter]) -> Iterator[pa.RecordBatch]:
        for lang, found in counts.items():
            if found:
                chunks, begins = zip(*found)
                columns = [pa.array([lang] * len(found)), pa.array(chunks, pa.binary()).cast(pa.string()), pa.array(begins, pa.int32()), pa.array(found.values(), pa.int64())]
                yield pa.RecordBatch.from_arrays(columns, ["lang", "chunk", "begins", "copies"])
        counts.clear()

    def chunked(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        counts: dict[str, Counter] = defaultdict(Counter)
        held = 0
        for batch in batches:
            for lang, text in zip(batch.column(0).to_pylist(), batch.column(1).cast(pa.binary())):
                found = counts[lang]
                before = len(found)
                for piece in text.as_py().translate(_FOLDED).split(b"\n"):
                    if words := piece.split():
                        cuts = [i for i, word in enumerate(words) if i and not crc32(word) % TRIGGER_EVERY]
                        for a, b in pairwise([0, *cuts, len(words)]):
                            found[b" ".join(words[a : b + overlap]), b - a] += 1
                held += len(found) - before
                if held > HELD_CHUNKS:
                    yield from flushed(counts)
                    held = 0
        yield from flushed(counts)

    return chunked


def _phrase_spans(chunks: pa.Array, begins: np.ndarray, copies: np.ndarray, longest: int) -> tuple[np.ndarray, ...]:
    """The chunks' bytes, and start, end and frequency of every phrase that belongs to them."""
    joined = b" ".join(chunks.cast(pa.binary()).to_pylist()) + b" "
    data = np.frombuffer(joined, dtype=np.uint8)
    ends = np.flatnonzero(data == 32)
    starts = np.append(0, ends[:-1] + 1)
    words = np.fromiter((chunk.count(b" ") + 1 for chunk in chunks.cast(pa.binary()).to_pylist()), np.int64, len(chunks))
    after = np.repeat(np.cumsum(words), words)  # first word of the next chunk
    at = np.arange(len(starts))
    begin = at - (after - np.repeat(words, words)) < np.repeat(begins, words)
    weight = np.repeat(copies, words)
    found = []
    for size in range(1, longest + 1):
        first = np.flatnonzero(begin & (at + size <= after))
        found.append((starts[first], ends[first + size - 1], weight[first]))
    return data, *map(np.concatenate, zip(*found))


def _pages(longest: int, buckets: int) -> Callable[[Iterator[pa.RecordBatch]], Iterator[pd.DataFrame]]:
    """Pages of distinct phrases with their frequencies, one per language and bucket."""

    def pages_of(lang: str, table: pa.Table) -> pd.DataFrame:
        data, starts, ends, weights = _phrase_spans(table["chunk"].combine_chunks(), table["begins"].to_numpy(), table["copies"].to_numpy(), longest)
        one, two = SpanHasher(data)(starts, ends), SpanHasher(data.astype(np.uint64) + np.uint64(1000))(starts, ends)
        order = np.argsort(one)
        one, two = one[order], two[order]
        firsts = np.append(0, np.flatnonzero((one[1:] != one[:-1]) | (two[1:] != two[:-1])) + 1)
        counts = np.add.reduceat(weights[order], firsts)
        bucket = ((one[firsts] >> np.uint64(32)) * np.uint64(buckets) >> np.uint64(32)).astype(np.int32)
        starts, ends, raw = starts[order][firsts].tolist(), ends[order][firsts].tolist(), data.tobytes()
        edges = [0, *(np.flatnonzero(bucket[1:] != bucket[:-1]) + 1).tolist(), len(bucket)]
        texts = (b"\n".join([raw[s:e] for s, e in zip(starts[a:b], ends[a:b])]) for a, b in pairwise(edges))
        return pd.DataFrame({
            "lang": lang, "bucket": bucket[edges[:-1]], "phrases": [_pack(text) for text in texts],
            "copies": [_pack(counts[a:b].astype("<i8").tobytes()) for a, b in pairwise(edges)],
        })

    def pages(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        held: list[pa.RecordBatch] = []

        def flushed() -> Iterator[pa.RecordBatch]:
            if held:
                table = pa.Table.from_batches(held)
                held.clear()
                for lang in table["lang"].unique().to_pylist():
                    yield pa.RecordBatch.from_pandas(pages_of(lang, table.filter(pa.compute.equal(table["lang"], lang))), preserve_index=False)

        for batch in batches:
            if batch.num_rows:
                held.append(batch)
            if sum(b.nbytes for b in held) > HELD_BYTES:
                yield from flushed()
        yield from flushed()

    return pages


def _pack(data: bytes) -> bytes:
    return len(data).to_bytes(8, "little") + pa.compress(data, codec="zstd", asbytes=True)


def _unpack(page: bytes) -> bytes:
    return pa.decompress(page[8:], decompressed_size=int.from_bytes(page[:8], "little"), codec="zstd", asbytes=True)


def _counted(least: int) -> Callable[[pd.DataFrame], pd.DataFrame]:
    """Frequent phrases of one bucket, and under an empty phrase the number of all its words."""

    def counted(pages: pd.DataFrame) -> pd.DataFrame:
        total: Counter = Counter()
        for phrases, copies in zip(pages["phrases"], pages["copies"]):
            for phrase, n in zip(_unpack(phrases).split(b"\n"), np.frombuffer(_unpack(copies), dtype="<i8").tolist()):
                total[phrase] += n
        words = sum(n for phrase, n in total.items() if b" " not in phrase)
        frequent = [("", words), *((phrase.decode(), n) for phrase, n in total.items() if n >= least)]
        return pd.DataFrame(frequent, columns=["phrase", "a"]).assign(lang=pages["lang"].iloc[0])

    return counted


def phrase_counts(documents: DataFrame, longest: int = 3, least: int = 10) -> DataFrame:
    """``lang``, ``phrase`` and ``a``, its number of occurrences, for all phrases of up to ``longest`` words seen ``least`` times.

    An empty phrase holds the number of words in a part of the language's texts; these parts add up to all of them.
    """
    texts = documents.select(F.coalesce("lang", F.lit("und")).alias("lang"), "text").where("text is not null")
    dictionary = texts.mapInArrow(_chunked(longest), _CHUNKS).groupBy("lang", "chunk", "begins").agg(F.sum("copies").alias("copies"))
    buckets = 1 + (texts.agg(F.sum(F.octet_length("text"))).first()[0] or 0) // BUCKET_BYTES
    pages = dictionary.mapInArrow(_pages(longest, buckets), _PAGES)
    return pages.groupBy("lang", "bucket").applyInPandas(_counted(least), "phrase string, a long, lang string").select("lang", "phrase", "a")


def _words(phrase: str, first: Column | int, count: Column | int) -> Column:
    return F.array_join(F.slice(F.split(phrase, " "), first, count), " ")


def collocations(documents: DataFrame, longest: int = 3, least: int = 10, kept: int = 2000, covered_percent: int = 50) -> DataFrame:
    """The ``kept`` best phrases of two to ``longest`` words in each language.

    ``documents`` needs ``text`` and ``lang``; other columns are ignored.  NULL texts hold no words, and
    a NULL language counts as ``und``.  ASCII letters are lower-cased; pieces end at ``.,;:!?`` and line
    breaks, words at spaces and tabs, and phrases lie within pieces.

    A phrase seen ``a`` times is cut where it is held together least: its first part is seen ``l`` times, the rest
    ``r`` times, and ``score`` is a * a / (l * r) in millionths, rounded down.  Phrases seen less than ``least`` times don't
    count, and neither do those inside a longer phrase that is seen at least ``covered_percent`` percent as often.
    ``n`` is the number of words in the language; ties go to the more frequent phrase, then by UTF-8 bytes.
    """
    counts = written(phrase_counts(documents, longest, least))
    frequent = counts.where("phrase <> ''")
    size = F.size(F.split("phrase", " "))
    phrases = frequent.withColumn("size", size).where("size > 1")

    cut = phrases.withColumn("k", F.explode(F.sequence(F.lit(1), F.col("size") - 1))).select(
        "lang", "phrase", "a", "k", _words("phrase", 1, F.col("k")).alias("first"), _words("phrase", F.col("k") + 1, F.col("size")).alias("rest")
    )
    parts = cut.join(frequent.select("lang", F.col("phrase").alias("first"), F.col("a").alias("l")), ["lang", "first"]).join(
        frequent.select("lang", F.col("phrase").alias("rest"), F.col("a").alias("r")), ["lang", "rest"]
    )
    wide = lambda name: f"cast({name} as decimal(19,0))"
    score = F.expr(f"({wide('a')} * {wide('a')} * 1000000) div ({wide('l')} * {wide('r')})")
    weakest = parts.groupBy("lang", "phrase", "a").agg(F.min(F.struct(score.alias("score"), "k", "l", "r")).alias("cut"))

    inner = F.explode(F.flatten(F.transform(F.sequence(F.lit(2), F.col("size") - 1), lambda k: F.transform(
        F.sequence(F.lit(1), F.col("size") - k + 1), lambda i: _words("phrase", i, k)
    ))))
    covering = phrases.where("size > 2").select("lang", inner.alias("phrase"), "a").groupBy("lang", "phrase").agg(F.max("a").alias("longer"))
    alone = weakest.join(covering, ["lang", "phrase"], "left").where(
        F.col("longer").isNull() | (F.col("longer").cast("decimal(19,0)") * 100 < F.col("a").cast("decimal(19,0)") * covered_percent)
    )
    best = Window.partitionBy("lang").orderBy(F.desc("cut.score"), F.desc("a"), "phrase")
    ranked = alone.withColumn("rank", F.row_number().over(best)).where(F.col("rank") <= kept)
    words = counts.where("phrase = ''").groupBy("lang").agg(F.sum("a").alias("n"))
    return ranked.join(words, "lang").select("lang", F.col("rank").cast("long").alias("rank"), "phrase", "a", "cut.l", "cut.r", "n", "cut.score")


def collocation_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """The best collocations of each language in ``documents``."""
    return collocations(spark.read.parquet(f"{data_dir}/documents.parquet"))
