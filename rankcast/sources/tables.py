"""Batch readers for the input tables (streams are in ``streams.py``).

Every table is one Parquet dataset named ``<name>.parquet`` inside a data
folder; the folder is always an argument. Readers pass the explicit schema, so
projections and filters written downstream reach the Parquet scan as
``ReadSchema`` and ``PushedFilters``.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import types as T

from rankcast import schemas


def table_path(data_dir: str, name: str) -> str:
    return f"{data_dir.rstrip('/')}/{name}.parquet"


def read_table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    """Read one input table with its fixed schema."""
    return spark.read.schema(schemas.TABLES[name]).parquet(table_path(data_dir, name))


def read_history_csv(spark: SparkSession, path: str, infer: bool = False,
                     league_id: int = 135) -> DataFrame:
    """Read a comma-separated history file with a header.

    Columns are renamed to the engine's names (``Season`` to ``season``, ``for``
    and ``against`` to ``goals_for`` and ``goals_against``). With the default
    fixed schema the season stays raw text, to be normalized by
    :func:`rankcast.operators.history.load_history`; ``infer=True`` lets Spark
    guess types instead, as a quick look at an unknown file. A history file
    covers one league, given as ``league_id``.
    """
    from pyspark.sql import functions as F
    reader = spark.read.option("header", "true")
    if infer:
        df = reader.option("inferSchema", "true").csv(path)
        names = {"Season": "season", "for": "goals_for", "against": "goals_against"}
        df = df.toDF(*[names.get(c, c) for c in df.columns])
        return df.withColumn("league_id", F.lit(league_id).cast("bigint"))
    csv_schema = T.StructType([
        T.StructField("season", T.StringType()),
        T.StructField("name", T.StringType()),
        T.StructField("rank", T.IntegerType()),
        T.StructField("points", T.IntegerType()),
        T.StructField("goals_for", T.IntegerType()),
        T.StructField("goals_against", T.IntegerType()),
        T.StructField("win", T.IntegerType()),
        T.StructField("draw", T.IntegerType()),
        T.StructField("lose", T.IntegerType()),
    ])
    df = (reader.schema(csv_schema)
          .option("mode", "PERMISSIVE")
          .option("ignoreLeadingWhiteSpace", "false")
          .option("ignoreTrailingWhiteSpace", "false")
          .csv(path))
    return df.select("season", F.lit(league_id).cast("bigint").alias("league_id"),
                     *[c for c in df.columns if c != "season"])
