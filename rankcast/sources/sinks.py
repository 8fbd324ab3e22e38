"""Writers: tables, topic-style event folders and prediction sinks.

Batch writes go to Parquet (or any file format Spark has) so they are
committed atomically per job; streaming writes keep their progress in a
checkpoint folder of their own, so a restarted query neither loses nor
repeats output. Broker and search-index formats are passed through by name
and options where their connectors are installed.
"""

from __future__ import annotations

import time

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery


def write_table(df: DataFrame, path: str, partition_by: tuple[str, ...] = (),
                mode: str = "errorifexists", fmt: str = "parquet") -> None:
    """Write ``df`` as a table, optionally partitioned by columns.

    A partitioned write first rebalances on the partition columns, so each
    folder receives a few large files instead of one small file per task;
    adaptive execution splits a partition that one hot key makes too large.
    """
    if partition_by:
        df = df.hint("rebalance", *partition_by)
    writer = df.write.mode(mode).format(fmt)
    if partition_by:
        writer = writer.partitionBy(*partition_by)
    writer.save(path)


def write_events(df: DataFrame, fmt: str = "text", options: dict | None = None,
                 path: str | None = None) -> None:
    """Publish a ``value`` column of JSON documents, one message per row.

    ``fmt="text"`` writes one document per line into ``path``; ``"kafka"``
    with ``kafka.bootstrap.servers`` and ``topic`` options publishes unkeyed
    records where that connector is installed.
    """
    writer = df.select(F.col("value").cast("string").alias("value")).write.format(fmt)
    for key, value in (options or {}).items():
        writer = writer.option(key, value)
    if fmt == "kafka":
        writer.save()
    else:
        writer.mode("append").save(path)


def write_predictions_stream(df: DataFrame, path: str, checkpoint: str, fmt: str = "parquet",
                             options: dict | None = None, available_now: bool = True,
                             partition_by: tuple[str, ...] = (),
                             query_name: str | None = None) -> StreamingQuery:
    """Append a streaming frame to a sink with its own checkpoint.

    The file sink commits each micro-batch in its metadata log, so readers
    never see a half-written batch and a restart adds only unseen input.
    ``fmt="es"`` (with the connector's options) targets a search index.
    """
    writer = (df.writeStream.format(fmt).outputMode("append")
              .option("checkpointLocation", checkpoint))
    for key, value in (options or {}).items():
        writer = writer.option(key, value)
    if partition_by:
        writer = writer.partitionBy(*partition_by)
    if query_name:
        writer = writer.queryName(query_name)
    writer = writer.trigger(availableNow=True) if available_now else writer
    return writer.start(path)


def append_batch(df: DataFrame, path: str, batch_id: int) -> None:
    """Append one micro-batch to the table at ``path``, for use in ``foreachBatch``.

    A micro-batch that runs again after a failure is written beside its first
    attempt, and :func:`read_batches` reads only the last one.
    """
    df.write.parquet(f"{path}/batch_id={batch_id}/attempt={time.time_ns()}")


def read_batches(spark: SparkSession, path: str) -> DataFrame:
    """The table that :func:`append_batch` wrote, each micro-batch once."""
    return _last_attempts(spark.read.parquet(path), ["batch_id"])


def _last_attempts(log: DataFrame, batch: list[str]) -> DataFrame:
    """Rows of the last attempt at each micro-batch.

    There is one attempt to find for each micro-batch, so their list goes to the
    rows. The other way round, all rows of a micro-batch would meet in one task.
    """
    last = log.groupBy(*batch).agg(F.max("attempt").alias("attempt"))
    return log.join(F.broadcast(last), [*batch, "attempt"]).drop(*batch, "attempt")


# The shared prediction index: predictions of every job in one shape. ``entry`` tells
# the rows of one answer apart: a position in a table, or a club. Requests and
# documents that gave no prediction are kept as rows with a reason.
INDEX_DDL = """source string, request_id bigint, fetch_id bigint, group_no int, entry bigint,
    received_at timestamp, league_id bigint, season int, name string, rank int, predicted_rank double,
    goals_for int, goals_against int, win int, draw int, lose int, reason string, detail string"""


def index_rows(df: DataFrame, source: str) -> DataFrame:
    """Predictions in the shape of the shared index; columns that a job lacks are null."""
    fields = df.sparkSession.createDataFrame([], INDEX_DDL).schema.fields
    return df.select(*((F.lit(source) if f.name == "source" else F.col(f.name) if f.name in df.columns
                        else F.lit(None)).cast(f.dataType).alias(f.name) for f in fields))


def append_to_index(df: DataFrame, index_dir: str, source: str, batch_id: int) -> None:
    """Append one micro-batch of :func:`index_rows` under the name of the job that made it."""
    append_batch(df, f"{index_dir}/job={source}", batch_id)


def read_index(spark: SparkSession, index_dir: str) -> DataFrame:
    """Every row of the shared index, of all jobs, each micro-batch once."""
    return _last_attempts(spark.read.parquet(index_dir), ["job", "batch_id"])
