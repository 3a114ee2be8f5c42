"""Prepare a training corpus: filter, deduplicate, redact and pack ``documents``.

Each stage takes ``(spark, docs, data_dir)`` and works on everything that its
predecessor kept.  All but the last return the columns of ``docs``.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from shoplens.llm.near_duplicates import keep_one_of_each
from shoplens.llm.packing import packed_documents
from shoplens.llm.quality import KEEP_FROM, fit_quality, with_quality
from shoplens.llm.secrets import redact_secrets
from shoplens.llm.storage import written
from shoplens.llm.toxicity import REJECT_FROM, fit_toxicity, held_out, with_toxicity


def _labels(spark: SparkSession, data_dir: str) -> DataFrame:
    return spark.read.parquet(f"{data_dir}/labels.parquet").where(~held_out())


def drop_toxic(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Documents whose nearest labelled examples are not toxic."""
    scored = with_toxicity(docs, fit_toxicity(docs, _labels(spark, data_dir)), "_toxicity")
    return scored.where(F.col("_toxicity.score") < REJECT_FROM).select(docs.columns)


def drop_poor(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Documents that the quality rules accept."""
    scored = with_quality(docs, fit_quality(docs, _labels(spark, data_dir)), "_quality")
    return scored.where(F.col("_quality") >= KEEP_FROM).select(docs.columns)


def drop_near_duplicates(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """One document of each near-duplicate group."""
    return keep_one_of_each(docs)


def mask_secrets(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """All documents, with secrets in their texts masked and ``n_chars`` brought up to date."""
    masked = redact_secrets(docs)
    return masked.withColumn("n_chars", F.length("text").cast("long")).select(docs.columns) if "n_chars" in docs.columns else masked


def pack(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Place of every piece of every document in fixed-length training sequences."""
    return packed_documents(docs)


STAGES = [
    ("toxicity", drop_toxic),
    ("quality classifier", drop_poor),
    ("n-gram jaccard join", drop_near_duplicates),
    ("secret scans", mask_secrets),
    ("best-fit packing", pack),
]


def run(spark: SparkSession, data_dir: str) -> DataFrame:
    """Apply all stages to ``documents``; each result is written and read again by the next."""
    docs = spark.read.parquet(f"{data_dir}/documents.parquet")
    for _, stage in STAGES[:-1]:
        docs = written(stage(spark, docs, data_dir))
    return STAGES[-1][1](spark, docs, data_dir)
