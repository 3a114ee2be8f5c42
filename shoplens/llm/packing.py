"""Pack documents into fixed-length token sequences with little padding.

Documents become runs of token ids, each closed by an end id; only longer ones
than a sequence are cut.  Pieces are dealt to groups of bounded size.  Each
group starts from a best-fit packing, then local search moves pieces out of the
emptiest sequence: moves, one-for-one and two-for-one exchanges that raise the
sum of squared fills, until the sequence is empty or nothing helps.
"""

from __future__ import annotations

import functools
import os
import unicodedata
import zlib
from collections.abc import Callable, Iterator

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from shoplens.llm.storage import settle
from shoplens.llm.tokens import SpanHasher, chunks, code_points, owners, split_tokens

CAPACITY = 2048
END_ID = 0
GROUP_PIECES = 50_000
_KNOWN_WORDS = 2_000_000


class WordEncoder:
    """Token ids of whole texts, with each distinct word encoded once in a worker."""

    def __init__(self, vocabulary: str):
        from tokenizers import Tokenizer

        self._tokenizer = Tokenizer.from_str(vocabulary)
        self._tokenizer.encode_special_tokens = True
        self._forget()

    def _forget(self) -> None:
        self._hashes, self._places = np.empty(0, np.uint64), np.empty(0, np.int64)
        self._starts, self._counts, self._ids = np.empty(0, np.int64), np.empty(0, np.int64), np.empty(0, np.int64)

    def _learn(self, hashes: np.ndarray, words: list[str]) -> None:
        found = self._tokenizer.encode(" ".join(words), add_special_tokens=False)
        counts = np.bincount(np.array(found.word_ids, dtype=np.int64), minlength=len(words))
        if len(counts) != len(words):
            raise ValueError("the vocabulary splits text in another way than this encoder")
        places = len(self._counts) + np.arange(len(words))
        self._starts = np.append(self._starts, len(self._ids) + np.cumsum(counts) - counts)
        self._counts = np.append(self._counts, counts)
        self._ids = np.append(self._ids, np.array(found.ids, dtype=np.int64))
        at = np.searchsorted(self._hashes, hashes)
        self._hashes, self._places = np.insert(self._hashes, at, hashes), np.insert(self._places, at, places)

    def __call__(self, run: list[str]) -> list[np.ndarray]:
        """Ids of each text of a chunk."""
        run = [unicodedata.normalize("NFC", text).replace("Σ", "σ").lower() for text in run]
        cp = code_points(run)
        starts, ends = split_tokens(cp, keep_spaces=False)
        hashes, first, word = np.unique(SpanHasher(cp)(starts, ends), return_index=True, return_inverse=True)
        if len(self._hashes) > _KNOWN_WORDS:
            self._forget()
        new = ~np.isin(hashes, self._hashes, assume_unique=True)
        if new.any():
            joined = "\n".join(run)
            self._learn(hashes[new], [joined[a:b] for a, b in zip(starts[first[new]].tolist(), ends[first[new]].tolist())])
        place = self._places[np.searchsorted(self._hashes, hashes)][word] if len(word) else np.empty(0, np.int64)
        counts = self._counts[place]
        before = np.cumsum(counts) - counts
        ids = self._ids[np.repeat(self._starts[place] - before, counts) + np.arange(counts.sum())].astype("<u4")
        per_text = np.bincount(owners(cp, starts), weights=counts, minlength=len(run)).astype(np.int64)
        return np.split(ids, np.cumsum(per_text)[:-1])


@functools.lru_cache(maxsize=1)
def _encoder(vocabulary: str) -> WordEncoder:
    return WordEncoder(vocabulary)


def token_pieces(docs: DataFrame, vocabulary_file: str, capacity: int = CAPACITY, with_ids: bool = False) -> DataFrame:
    """Encode whole texts and cut them at ``capacity`` tokens.

    Returns doc_id, piece (from 0), start, length, ids_crc32 and, if asked for,
    the ids.  NULL and empty texts give one piece that holds the end id alone.
    """
    with open(vocabulary_file, encoding="utf-8") as file:
        vocabulary = file.read()
    end = np.array([END_ID], dtype="<u4")

    def pieces(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        encode = _encoder(vocabulary)
        for batch in batches:
            docs_of, texts = batch.column("doc_id").to_pylist(), batch.column("text").to_pylist()
            for first, run in chunks(texts):
                out: list[tuple] = []
                for doc, ids in zip(docs_of[first : first + len(run)], encode(run)):
                    ids = np.append(ids, end)
                    for piece, start in enumerate(range(0, len(ids), capacity)):
                        part = ids[start : start + capacity]
                        out.append((doc, piece, start, len(part), zlib.crc32(part.tobytes()), part.astype(np.int32) if with_ids else None))
                columns = [pa.array([row[k] for row in out], kind) for k, kind in enumerate((pa.int64(), pa.int32(), pa.int64(), pa.int64(), pa.int64()))]
                names = ["doc_id", "piece", "start", "length", "ids_crc32"]
                if with_ids:
                    columns, names = [*columns, pa.array([row[5] for row in out], pa.list_(pa.int32()))], [*names, "ids"]
                yield pa.RecordBatch.from_arrays(columns, names=names)

    schema = "doc_id long, piece int, start long, length long, ids_crc32 long" + ", ids array<int>" * with_ids
    return docs.select("doc_id", "text").mapInArrow(pieces, schema)


def best_fit(lengths: np.ndarray, capacity: int) -> np.ndarray:
    """Bin of each piece: longest first, each into the fullest bin that has room."""
    free: list[list[int]] = [[] for _ in range(capacity + 1)]
    rooms, bins, used = 0, np.empty(len(lengths), dtype=np.int64), 0
    for i in np.argsort(-lengths, kind="stable").tolist():
        length = int(lengths[i])
        fitting = rooms >> length
        if fitting:
            room = length + (fitting & -fitting).bit_length() - 1
            chosen = free[room].pop()
            if not free[room]:
                rooms ^= 1 << room
        else:
            room, chosen, used = capacity, used, used + 1
        bins[i] = chosen
        if room > length:
            free[room - length].append(chosen)
            rooms |= 1 << (room - length)
    return bins


def improve(lengths: np.ndarray, bins: np.ndarray, capacity: int) -> np.ndarray:
    """Empty bins by exchanges that each raise the sum of squared fills."""
    bins = bins.copy()
    fill = np.bincount(bins, weights=lengths).astype(np.int64)
    stuck: set[int] = set()
    while (fill > 0).sum() * capacity - fill.sum() >= capacity:
        source = min((b for b in np.flatnonzero((fill > 0) & (fill < capacity)).tolist() if b not in stuck), key=lambda b: fill[b], default=None)
        if source is None:
            break
        while fill[source]:
            own = np.flatnonzero(bins == source)
            others = np.flatnonzero((fill[bins] < capacity) & (fill[bins] >= fill[source]) & (bins != source))
            room = capacity - fill[bins[others]]
            groups = [(i,) for i in own.tolist()] + [(own[i], own[j]) for i in range(min(len(own), 12)) for j in range(i)]
            best = (0, (), -1, -1)
            for group in groups:
                size = int(lengths[list(group)].sum())
                fits = np.flatnonzero(room >= size) if len(group) == 1 else ()
                if len(fits) and size > best[0]:
                    best = (size, group, int(bins[others[fits[np.argmin(room[fits])]]]), -1)
                gain = size - lengths[others]
                gain = np.where(gain <= room, gain, 0)
                if len(gain) and (at := int(np.argmax(gain))) >= 0 and gain[at] > best[0]:
                    best = (int(gain[at]), group, int(bins[others[at]]), int(others[at]))
            gain, group, target, back = best
            if not gain:
                stuck.add(source)
                break
            bins[list(group)] = target
            if back >= 0:
                bins[back] = source
            fill[target] += gain
            fill[source] -= gain
    return bins


def _pack(capacity: int) -> Callable[[pd.DataFrame], pd.DataFrame]:
    def pack(rows: pd.DataFrame) -> pd.DataFrame:
        rows = rows.sort_values(["doc_id", "piece"], ignore_index=True)
        lengths = rows["length"].to_numpy(np.int64)
        bins = improve(lengths, best_fit(lengths, capacity), capacity)
        rows["sequence_id"] = (int(rows["group"].iloc[0]) << 32) + bins
        rows["offset"] = rows.groupby("sequence_id")["length"].cumsum() - rows["length"]
        return rows.drop(columns="group")

    return pack


def pack_pieces(pieces: DataFrame, capacity: int = CAPACITY) -> DataFrame:
    """Give every piece a ``sequence_id`` and an ``offset`` in that sequence.

    ``pieces`` holds doc_id, piece, start, length (1 to ``capacity``) and
    ids_crc32.  Sequences have no gaps; each group of ``GROUP_PIECES`` pieces
    wastes about one sequence at most.
    """
    pieces = settle(pieces.select("doc_id", "piece", "start", "length", "ids_crc32"))
    groups = max(1, -(-pieces.count() // GROUP_PIECES))
    dealt = pieces.withColumn("group", F.pmod(F.xxhash64("doc_id", "piece"), F.lit(groups)).cast("int"))
    return dealt.groupBy("group").applyInPandas(
        _pack(capacity), "doc_id long, piece int, start long, length long, ids_crc32 long, sequence_id long, offset long"
    )


def packed_documents(docs: DataFrame, vocabulary_file: str | None = None) -> DataFrame:
    """Encode and pack; the vocabulary defaults to the word-level one in ``TOKENIZER_DIR``."""
    return pack_pieces(token_pieces(docs, vocabulary_file or os.path.join(os.environ["TOKENIZER_DIR"], "word_bpe_49k.json")))


def packing_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Place of every piece of every document."""
    return packed_documents(spark.read.parquet(f"{data_dir}/documents.parquet"))
