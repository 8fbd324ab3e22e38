"""Shared plumbing of the jobs: table access and the fitted rank model."""

from __future__ import annotations

import uuid

from pyspark.sql import DataFrame, SparkSession

from rankcast.operators.model import FEATURES, FitResult, RankModel, fit_rank_model
from rankcast.session import checkpoint_root, new_work_dir
from rankcast.sources.tables import read_table


def table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    """An input table of ``data_dir``."""
    return read_table(spark, data_dir, name)


def rank_fit(spark: SparkSession, data_dir: str, features=FEATURES) -> FitResult:
    """The rank model fitted on the history that ``data_dir`` holds now: one
    aggregation pass. Jobs that must not refit take a saved model."""
    return fit_rank_model(table(spark, data_dir, "standing_history"), features)


def rank_model(spark: SparkSession, data_dir: str) -> RankModel:
    return rank_fit(spark, data_dir).model


def materialize(spark: SparkSession, df: DataFrame) -> DataFrame:
    """Compute ``df`` once and cut its lineage.

    Used where a job reads an expensive intermediate (parsed documents) more
    than once. The rows are written to the session's shared checkpoint
    folder, so a lost executor costs a re-read, not a re-parse.
    """
    checkpoint_root(spark)
    return df.checkpoint(eager=True)


def append_run(df: DataFrame, path: str) -> DataFrame:
    """Append ``df`` to the table at ``path`` as a ``run`` of its own and
    return the rows of that run as written."""
    own = f"{path}/run={uuid.uuid4().hex[:12]}"
    df.write.parquet(own)
    return df.sparkSession.read.schema(df.schema).parquet(own)


def output_dir(spark: SparkSession, name: str, given: str | None) -> str:
    """The caller's output folder, or a new one under the checkpoint root."""
    return given.rstrip("/") if given else new_work_dir(spark, name)
