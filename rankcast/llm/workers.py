"""What a session needs before an operator starts Python workers or checkpoints."""

from __future__ import annotations

from pathlib import Path

from pyspark.sql import SparkSession

import rankcast
from rankcast.session import checkpoint_root


def prepare(spark: SparkSession) -> str:
    """Set up the shared checkpoint folder and return it.

    Local workers import the library from where this process found it. On a
    cluster it is installed, or passed with --py-files.
    """
    if spark.sparkContext.master.startswith("local["):
        spark.sparkContext.environment["PYTHONPATH"] = str(Path(rankcast.__file__).parents[1])
    return checkpoint_root(spark)
