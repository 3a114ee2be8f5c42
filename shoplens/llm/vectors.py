"""Helpers for embedding tables: usable vectors, and arrays packed into rows."""

from __future__ import annotations

from collections.abc import Iterable

import numpy as np
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F


def usable(vector: Column) -> Column:
    """True for vectors that are not NULL, not zero and hold only finite numbers."""
    finite = F.forall(vector, lambda x: x.isNotNull() & (F.abs(x) < float("inf")) & ~F.isnan(x))
    return F.coalesce(finite & F.exists(vector, lambda x: x != 0), F.lit(False))


def usable_vectors(embeddings: DataFrame) -> DataFrame:
    """vec_id, embedding (as doubles) and dimension of every usable vector."""
    vectors = embeddings.select("vec_id", F.col("embedding").cast("array<double>").alias("embedding"))
    return vectors.where(F.col("vec_id").isNotNull() & usable(F.col("embedding"))).withColumn("dimension", F.size("embedding"))


def stacked(rows: Iterable[np.ndarray], dimension: int) -> np.ndarray:
    """One row for each vector, as doubles."""
    rows = list(rows)
    return np.vstack(rows).astype(np.float64) if rows else np.empty((0, dimension))


def lengths(vectors: np.ndarray) -> np.ndarray:
    return np.sqrt((vectors * vectors).sum(axis=1))


def cosines(left: np.ndarray, right: np.ndarray, of_left: np.ndarray, of_right: np.ndarray) -> np.ndarray:
    """Cosine of each row of ``left`` with the same row of ``right``; equal rows give equal results."""
    return (left * right).sum(axis=1) / (of_left * of_right)
