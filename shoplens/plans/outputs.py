"""Default output locations for jobs that publish tables."""

from __future__ import annotations

import hashlib
import os

from pyspark.sql import SparkSession

from shoplens import __version__
from shoplens.sources.tables import checkpoint_root, output_root


def _digest(data_dir: str) -> str:
    return hashlib.sha1(os.path.abspath(data_dir).encode()).hexdigest()[:12]


def default_output(spark: SparkSession, job: str, data_dir: str) -> str:
    """``<output root>/shoplens/<version>/<job>/<digest of data_dir>``."""
    return f"{output_root(spark)}/shoplens/{__version__}/{job}/{_digest(data_dir)}"


def default_checkpoint(spark: SparkSession, job: str, data_dir: str) -> str:
    """A per-job, per-input folder under ``spark.checkpoint.dir`` for stream progress."""
    return f"{checkpoint_root(spark)}/shoplens/{__version__}/{job}/{_digest(data_dir)}"
