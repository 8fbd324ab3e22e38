"""Streaming sources: landing folders and topic records.

Every source takes its format and options as arguments. Files (Parquet, one
file or a folder that keeps receiving files) work everywhere; ``kafka`` works
where that connector is installed and yields the same column names after
:func:`topic_columns`.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from rankcast import schemas

FILES_PER_BATCH = 1000


def read_stream(spark: SparkSession, name: str, path: str | None = None, fmt: str = "parquet",
                options: dict | None = None, min_partitions: int | None = None) -> DataFrame:
    """A stream of table ``name`` from a landing path, or from a broker topic
    when ``fmt="kafka"`` (then mapped to the topic-record columns).

    ``min_partitions`` makes the broker source split its offset ranges into at
    least that many tasks. A file source takes at most ``FILES_PER_BATCH``
    files a micro-batch unless ``options`` say otherwise, so that a backlog is
    worked off in steps. ``fmt="text"`` reads topic records published as one
    JSON document per line into a folder; of a folder that another stream
    writes, only what that stream has committed.
    """
    settings = dict(options or {})
    if fmt == "kafka":
        # Offsets the broker has already deleted are skipped, not fatal; an
        # explicit option overrides this.
        settings.setdefault("failOnDataLoss", "false")
    reader = spark.readStream.format(fmt)
    for key, value in settings.items():
        reader = reader.option(key, value)
    if fmt == "kafka":
        if min_partitions:
            reader = reader.option("minPartitions", str(min_partitions))
        return topic_columns(reader.load())
    if "maxFilesPerTrigger" not in settings:
        reader = reader.option("maxFilesPerTrigger", FILES_PER_BATCH)
    if fmt == "text":
        lines = reader.load(path)
        return lines.select(*(F.col("value").cast("binary").alias("value") if f.name == "value"
                              else F.lit(None).cast(f.dataType).alias(f.name)
                              for f in schemas.TABLES[name].fields))
    return reader.schema(schemas.TABLES[name]).load(as_glob(path))


def as_glob(path: str) -> str:
    """The path as a one-match glob pattern.

    The file source accepts folders and glob patterns; a plain path naming
    one file is rejected, while the same path written as a pattern that
    matches only itself is accepted. A folder path keeps working: the pattern
    matches the folder and its files are listed.
    """
    stripped = path.rstrip("/")
    if any(ch in stripped for ch in "*?[{"):
        return path
    return f"{stripped[:-1]}[{stripped[-1]}]"


def topic_columns(df: DataFrame) -> DataFrame:
    """Kafka source columns under the topic-record names used by the jobs."""
    return df.select(
        "topic",
        F.col("partition").cast("int").alias("msg_partition"),
        F.col("offset").cast("bigint").alias("msg_offset"),
        F.col("key").alias("msg_key"),
        "value",
        F.col("timestamp").alias("msg_time"),
        F.col("timestampType").cast("int").alias("timestamp_type"))
