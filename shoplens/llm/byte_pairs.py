"""Byte-level BPE encoding and decoding that encodes each distinct word once.

Texts are split into words (pre-tokens).  Bundles of documents send their
distinct words to buckets by hash, so all copies of a word meet in one place
and are encoded there once.  The ids go back to the bundles, where each document
is put together by the positions of its words.  Decoding looks ids up in the
table of token bytes.

A document travels as small numbers that point into its bundle's words, so far
less is shuffled than one row for each word would take.
"""

from __future__ import annotations

import base64
import functools
import hashlib
import os
import pickle
import zlib
from collections.abc import Iterator

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from shoplens.llm.tokens import SpanHasher, chunks, code_points, owners, split_tokens

BUNDLE_CHARS = 8_000_000
BUCKET_CHARS = 50_000_000
LEAST_BUCKETS = 24
PATTERN = r"""'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"""


def read_ranks(content: bytes) -> dict[bytes, int]:
    """Token bytes and ids of a rank file: one base64 token and its id per line."""
    return {base64.b64decode(token): int(rank) for token, rank in map(bytes.split, content.splitlines()) if token}


@functools.lru_cache(maxsize=1)
def _encoding(content: bytes):
    import tiktoken

    return tiktoken.Encoding("words", pat_str=PATTERN, mergeable_ranks=read_ranks(content), special_tokens={})


@functools.lru_cache(maxsize=1)
def _token_bytes(content: bytes) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """All token bytes in one array, with start and length by id."""
    ranks = read_ranks(content)
    lengths = np.zeros(max(ranks.values()) + 1, dtype=np.int64)
    for token, rank in ranks.items():
        lengths[rank] = len(token)
    data = b"".join(sorted(ranks, key=ranks.__getitem__))
    return np.frombuffer(data, dtype=np.uint8), np.cumsum(lengths) - lengths, lengths


def decode(ids: np.ndarray, content: bytes) -> bytes:
    """The bytes that token ids stand for."""
    data, starts, lengths = _token_bytes(content)
    size = lengths[ids]
    shift = np.repeat(starts[ids] - (np.cumsum(size) - size), size)
    return data[shift + np.arange(len(shift))].tobytes()


class _Bundle:
    """Documents of one task with their distinct words in hash order."""

    def __init__(self, number: int, docs: list[int], texts: list[str | None]):
        self.docs = np.array(docs, dtype=np.int64)
        # The place tells bundles of repeated rows apart; the checksum shows whether both readings agree.
        self.key = f"{TaskContext.get().partitionId()}-{number}-{hashlib.sha256(self.docs.tobytes()).hexdigest()}"
        hashes, counts, known = [], [], {}
        for _, run in chunks(texts):
            cp = code_points(run)
            starts, ends = split_tokens(cp, keep_spaces=True)
            of_words = SpanHasher(cp)(starts, ends)
            joined = "\n".join(run)
            distinct, first = np.unique(of_words, return_index=True)
            for word, a, b in zip(distinct.tolist(), starts[first].tolist(), ends[first].tolist()):
                if word not in known:
                    known[word] = joined[a:b]
            hashes.append(of_words)
            counts.append(np.bincount(owners(cp, starts), minlength=len(run)))
        self.counts = np.concatenate(counts)
        self.words, self.place, times = np.unique(np.concatenate(hashes), return_inverse=True, return_counts=True)
        self.order = np.argsort(-times, kind="stable")
        self.text = known

    def requests(self, buckets: int) -> Iterator[tuple[int, bytes]]:
        """The distinct words for each bucket."""
        bucket = (self.words >> np.uint64(32)) * np.uint64(buckets) >> np.uint64(32)
        edges = np.searchsorted(bucket, np.arange(buckets + 1, dtype=np.uint64))
        for k in range(buckets):
            words = [self.text[word] for word in self.words[edges[k] : edges[k + 1]].tolist()]
            yield k, zlib.compress(pickle.dumps(words), 3)

    def positions(self) -> bytes:
        """For each word of the documents its distinct word, frequent ones as small numbers."""
        rank = np.empty(len(self.order), dtype="<u4")
        rank[self.order] = np.arange(len(self.order))
        planes = np.ascontiguousarray(rank[self.place].view(np.uint8).reshape(-1, 4).T)
        return zlib.compress(planes.tobytes(), 1)


def _bundles(batches: Iterator[pa.RecordBatch]) -> Iterator[_Bundle]:
    number, docs, texts, size = 0, [], [], 0
    for batch in batches:
        for doc, text in zip(batch.column("doc_id").to_pylist(), batch.column("text").to_pylist()):
            docs.append(doc)
            texts.append(text)
            size += len(text or "") + 1
            if size >= BUNDLE_CHARS:
                yield _Bundle(number, docs, texts)
                number, docs, texts, size = number + 1, [], [], 0
    if docs:
        yield _Bundle(number, docs, texts)


def encode_documents(docs: DataFrame, ranks_file: str) -> DataFrame:
    """Encode whole texts and decode the ids again.

    ``docs`` needs an integer ``doc_id`` and ``text``, and must come from a
    table, as it is read twice in the same parts.  Returns doc_id, ids
    (little-endian unsigned 32-bit integers) and decoded (bytes).  NULL counts
    as empty; empty texts have no ids.  Repeated rows are all returned; rows
    without a doc_id are left out.
    """
    with open(ranks_file, "rb") as file:
        content = file.read()
    docs = docs.select("doc_id", "text").where("doc_id is not null")
    buckets = max(LEAST_BUCKETS, -(-(docs.agg(F.sum(F.length("text"))).first()[0] or 0) // BUCKET_CHARS))

    def ask(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for bundle in _bundles(batches):
            rows = list(bundle.requests(buckets))
            yield pa.RecordBatch.from_arrays(
                [pa.array([bundle.key] * len(rows)), pa.array([k for k, _ in rows], pa.int32()), pa.array([w for _, w in rows], pa.binary())],
                names=["bundle", "bucket", "words"],
            )

    def answer(rows: pd.DataFrame) -> pd.DataFrame:
        encode, known = _encoding(content).encode_ordinary, {}
        out = []
        for packed in rows["words"]:
            found = []
            for word in pickle.loads(zlib.decompress(packed)):
                if (ids := known.get(word)) is None:
                    ids = known[word] = encode(word)
                found.append(ids)
            counts = np.array([len(ids) for ids in found], dtype="<u4")
            flat = np.fromiter((i for ids in found for i in ids), dtype="<u4", count=int(counts.sum()))
            out.append(zlib.compress(pickle.dumps((counts, flat)), 1))
        return rows[["bundle", "bucket"]].assign(ids=out)

    def place(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for bundle in _bundles(batches):
            packed = pickle.dumps((bundle.docs, bundle.counts, zlib.compress(bundle.order.astype("<u4").tobytes(), 1), bundle.positions()))
            yield pa.RecordBatch.from_arrays([pa.array([bundle.key]), pa.array([packed], pa.binary())], names=["bundle", "places"])

    def assemble(places: pd.DataFrame, answers: pd.DataFrame) -> pd.DataFrame:
        if len(places) != 1 or len(answers) != buckets:
            raise ValueError("the documents were read in other parts the second time; write them to a table first")
        docs_of, counts, order, positions = pickle.loads(places["places"].iloc[0])
        parts = [pickle.loads(zlib.decompress(ids)) for ids in answers.sort_values("bucket")["ids"]]
        sizes, flat = np.concatenate([p[0] for p in parts]).astype(np.int64), np.concatenate([p[1] for p in parts])
        starts = np.cumsum(sizes) - sizes
        order = np.frombuffer(zlib.decompress(order), dtype="<u4")
        planes = np.frombuffer(zlib.decompress(positions), dtype=np.uint8).reshape(4, -1)
        word = order[np.ascontiguousarray(planes.T).view("<u4").ravel()]
        edges, ids, texts = np.cumsum(counts) - counts, [], []
        for first, count in zip(edges.tolist(), counts.tolist()):
            own = word[first : first + count]
            size = sizes[own]
            at = np.repeat(starts[own] - (np.cumsum(size) - size), size)
            tokens = flat[at + np.arange(len(at))]
            ids.append(tokens.tobytes())
            texts.append(decode(tokens, content))
        return pd.DataFrame({"doc_id": docs_of, "ids": ids, "decoded": texts})

    answers = docs.mapInArrow(ask, "bundle string, bucket int, words binary").groupBy("bucket").applyInPandas(
        answer, "bundle string, bucket int, ids binary"
    )
    places = docs.mapInArrow(place, "bundle string, places binary")
    return places.groupBy("bundle").cogroup(answers.groupBy("bundle")).applyInPandas(assemble, "doc_id long, ids binary, decoded binary")


def encoding_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Number and checksum of every document's ids, and the checksum of what they decode to."""
    docs = spark.read.parquet(f"{data_dir}/documents.parquet")
    encoded = encode_documents(docs, os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.tiktoken"))
    return encoded.select(
        "doc_id", F.expr("cast(octet_length(ids) div 4 as long)").alias("n_tokens"),
        F.sha2("ids", 256).alias("ids_sha256"), F.sha2("decoded", 256).alias("decoded_sha256"),
    )
