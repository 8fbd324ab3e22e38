"""Versions of the rank model, one for each day on which its history grew.

A version is in force from a UTC midnight on and holds all history lines that
had landed by then. Fits come from running totals of exact sums, one small row
for each day, so a refit never reads the history again, and a version does not
depend on when it was worked out.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from rankcast.functions.columns import MICROS_PER_DAY
from rankcast.operators import model as M

VERSION_DDL = "day int, n bigint, intercept double, " + ", ".join(f"w_{f} double" for f in M.FEATURES)


def utc_day(ts: str, later: bool = False) -> F.Column:
    """Days since 1970 of a timestamp, counted to the midnight before it, or to the one not before it."""
    cut = F.ceil if later else F.floor
    return cut(F.unix_micros(F.col(ts)) / F.lit(MICROS_PER_DAY)).cast("int")


def refit_versions(history: DataFrame, additions: DataFrame) -> DataFrame:
    """One model for each ``day`` (days since 1970) from which more lines count.

    The history itself counts from day 0. ``n`` is the number of lines that a
    version was fitted on. Lines with an empty rank or feature are left out,
    repeated lines count as often as they occur. Of several fits with the same
    error, the one with the smallest weights is taken.
    """
    columns = [M.LABEL, *M.FEATURES]
    lines = (history.select(F.lit(0).alias("day"), *columns)
             .unionByName(additions.select(F.greatest(utc_day("landed_at", later=True), F.lit(0)).alias("day"), *columns)))
    sums = M.moment_sums(M.training_rows(lines), group_cols=("day",))
    so_far = Window.orderBy("day").rowsBetween(Window.unboundedPreceding, Window.currentRow)
    totals = sums.select("day", *[F.sum(c).over(so_far).alias(c) for c in M.sum_columns(len(M.FEATURES))])
    return M.solve_groups(totals, ("day",))


def stored_versions(spark: SparkSession, path: str) -> DataFrame:
    """Versions saved at ``path``; a version saved twice counts once."""
    return spark.read.schema(VERSION_DDL).parquet(path).dropDuplicates(["day"])


def save_new_versions(history: DataFrame, additions: DataFrame, path: str, up_to: int) -> None:
    """Fit and append the versions in force by day ``up_to`` that are newer than
    all stored ones. A stored version is never fitted again."""
    spark = history.sparkSession
    spark.createDataFrame([], VERSION_DDL).write.mode("append").parquet(path)
    newest = stored_versions(spark, path).agg(F.max("day")).first()[0]
    if newest is None or newest < up_to:
        fresh = refit_versions(history, additions).filter(F.col("day").between((-1 if newest is None else newest) + 1, up_to))
        fresh.write.mode("append").parquet(path)


def score_by_day(rows: DataFrame, versions: DataFrame, first: int, last: int) -> DataFrame:
    """Add ``training_rows`` and the clamped ``predicted_rank`` of the version in
    force on each row's ``day``, all of which lie in ``first..last``."""
    until = F.lead("day", 1, last + 1).over(Window.orderBy("day"))
    in_force = (versions.withColumn("until", until)
                .filter((F.col("until") > first) & (F.col("day") <= last))
                .withColumn("day", F.explode(F.sequence(F.greatest("day", F.lit(first)),
                                                        F.least("until", F.lit(last + 1)) - 1))))
    return (rows.join(in_force, "day").withColumnRenamed("n", "training_rows")
            .withColumn("predicted_rank", M.clamp_rank(M.grouped_prediction())))
