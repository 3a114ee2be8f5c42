"""Nearest neighbours by randomly rotated one-bit codes.

Each unit vector is rotated at random and reduced to the signs of its
components, packed into bits, with one correction scalar.  Bits and scalar give
an unbiased estimate of an inner product and a bound on its error.  Only
vectors whose bound reaches the k-th best exact result are compared exactly.

Queries and vectors meet in pairs of blocks of bounded size, so every query
sees every vector and no task holds more than two blocks.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from shoplens.llm.storage import settle
from shoplens.llm.vectors import cosines, lengths, stacked, usable_vectors

QUERY_BLOCK = 2048
VECTOR_BLOCK = 8192
#: Width of the error bound in standard deviations; larger finds more and compares more.
BOUND = 3.0
_SEED = 11


def rotation(dimension: int) -> np.ndarray:
    """The same random rotation in every task."""
    q, r = np.linalg.qr(np.random.default_rng(_SEED).standard_normal((dimension, dimension)))
    return q * np.sign(np.diag(r))


def encode(vectors: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Packed signs of the rotated unit vectors, and how well the signs fit each (cosine)."""
    turned = (vectors / lengths(vectors)[:, None]) @ rotation(vectors.shape[1])
    return np.packbits(turned > 0, axis=1), np.abs(turned).sum(axis=1) / np.sqrt(vectors.shape[1])


def _coded(frames: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
    for frame in frames:
        for dimension, part in frame.groupby("dimension"):
            codes, fits = encode(stacked(part["embedding"], int(dimension)))
            yield part.assign(code=[c.tobytes() for c in codes], fit=fits)


def _search(k: int) -> Callable[[pd.DataFrame, pd.DataFrame], pd.DataFrame]:
    def search(queries: pd.DataFrame, rows: pd.DataFrame) -> pd.DataFrame:
        out: list[tuple[int, int, float]] = []
        if len(queries) and len(rows):
            rows = rows.sort_values("vec_id")
            ids, dimension = rows["vec_id"].to_numpy(np.int64), int(rows["dimension"].iloc[0])
            vectors = stacked(rows["embedding"], dimension)
            norms, fits = lengths(vectors), rows["fit"].to_numpy(np.float64)
            packed = np.frombuffer(b"".join(rows["code"]), np.uint8).reshape(len(rows), -1)
            signs = np.unpackbits(packed, axis=1, count=dimension).astype(np.float32) * 2 - 1
            error = BOUND * np.sqrt(np.maximum(1 - fits**2, 0)) / fits / np.sqrt(max(dimension - 1, 1))
            asked = stacked(queries["embedding"], dimension)
            turned = (asked / lengths(asked)[:, None]) @ rotation(dimension)
            for query, direction, own in zip(asked, turned, queries["vec_id"].tolist()):
                estimate = signs @ direction.astype(np.float32) / (np.sqrt(dimension) * fits)
                estimate[ids == own] = -np.inf
                size = np.sqrt((query * query).sum())

                def exact(at: np.ndarray) -> np.ndarray:
                    return cosines(vectors[at], query[None, :], norms[at], size)

                first = np.argpartition(-estimate, min(k, len(ids)) - 1)[:k]
                reached = np.sort(exact(first[estimate[first] > -np.inf]))
                least = reached[-k] if len(reached) >= k else -np.inf
                near = np.flatnonzero((estimate + error >= least) & (ids != own))
                scores = exact(near)
                best = np.lexsort((ids[near], -scores))[:k]
                out += [(own, int(ids[near[i]]), float(scores[i])) for i in best]
        return pd.DataFrame(out, columns=["query_id", "vec_id", "score"]).astype({"query_id": "int64", "vec_id": "int64", "score": "float64"})

    return search


def nearest_vectors(embeddings: DataFrame, is_query: Column, k: int) -> DataFrame:
    """The ``k`` nearest found of every query: query_id, rank (from 1), vec_id and score (cosine).

    ``embeddings`` needs a unique integer ``vec_id`` and ``embedding``, an array
    of numbers.  Queries are the rows where ``is_query`` holds; a query is not
    its own neighbour.  Ties go to the smaller id.  Vectors that are NULL, zero
    or not finite take no part, and vectors of different lengths don't meet.
    """
    coded = usable_vectors(embeddings).mapInPandas(
        _coded, "vec_id long, embedding array<double>, dimension int, code binary, fit double"
    )
    coded = settle(coded.withColumn("is_query", is_query))
    sizes = coded.agg(F.count("*"), F.count(F.when(F.col("is_query"), 1))).first()
    blocks, query_blocks = max(1, -(-sizes[0] // VECTOR_BLOCK)), max(1, -(-sizes[1] // QUERY_BLOCK))

    def dealt(rows: DataFrame, own: str, count: int, other: str, others: int) -> DataFrame:
        mine = F.pmod(F.xxhash64("vec_id"), F.lit(count)).cast("int")
        return rows.withColumn(own, mine).withColumn(other, F.explode(F.sequence(F.lit(0), F.lit(others - 1))))

    keys = ["dimension", "query_block", "block"]
    queries = dealt(coded.where("is_query"), "query_block", query_blocks, "block", blocks).select("vec_id", "embedding", *keys)
    rows = dealt(coded, "block", blocks, "query_block", query_blocks).select("vec_id", "embedding", "code", "fit", *keys)
    found = queries.groupBy(*keys).cogroup(rows.groupBy(*keys)).applyInPandas(_search(k), "query_id long, vec_id long, score double")
    order = Window.partitionBy("query_id").orderBy(F.desc("score"), "vec_id")
    return found.withColumn("rank", F.row_number().over(order)).where(F.col("rank") <= k).select("query_id", "rank", "vec_id", "score")


def nearest_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """The five nearest neighbours of every fiftieth embedding."""
    return nearest_vectors(spark.read.parquet(f"{data_dir}/embeddings.parquet"), F.col("vec_id") % 50 == 0, 5)
