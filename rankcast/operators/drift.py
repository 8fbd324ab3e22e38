"""How far the standings being scored have moved from those the model learned from.

Features are whole numbers of a season's table, so both sides are first
counted by value. What follows works on those few counts, however many lines
and records there are.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from rankcast.functions.columns import utc_date
from rankcast.operators.model import FEATURES, complete, training_rows

BINS = 10
#: Shares below this count as this, so that an empty bin has a logarithm.
LEAST_SHARE = 0.0001


def value_counts(df: DataFrame, *keys: str, features=FEATURES) -> DataFrame:
    """How often each feature takes each value, by ``keys``."""
    return (df.unpivot(list(keys), list(features), "feature", "value")
            .groupBy(*keys, "feature", "value").agg(F.count(F.lit(1)).alias("n")))


def training_bins(history: DataFrame, features=FEATURES) -> DataFrame:
    """Per feature, ``BINS`` bins of about equally many training values: their
    ``bounds``, each bin's share ``p``, and the ``least`` and ``greatest`` value.

    A bound belongs to the bin below it. Repeated bounds leave bins empty.
    """
    by_value = Window.partitionBy("feature").orderBy("value")
    counted = (value_counts(training_rows(history, features), features=features)
               .withColumn("up_to", F.sum("n").over(by_value))
               .withColumn("total", F.sum("n").over(Window.partitionBy("feature"))))
    bounds = [F.min(F.when(F.col("up_to") * BINS >= F.col("total") * k, F.col("value"))) for k in range(1, BINS)]
    # The share up to a bound is known where the bound was found; bins are the steps between.
    shares = [F.min(F.when(F.col("up_to") * BINS >= F.col("total") * k, F.col("up_to"))) for k in range(1, BINS)]
    ends = counted.groupBy("feature").agg(
        F.array(*bounds).alias("bounds"), F.array(F.lit(0), *shares, F.max("total")).alias("ends"),
        F.max("total").alias("total"), F.min("value").alias("least"), F.max("value").alias("greatest"))
    steps = [(F.col("ends")[k + 1] - F.col("ends")[k]) / F.col("total") for k in range(BINS)]
    return ends.select("feature", "bounds", F.array(*steps).alias("p"), "least", "greatest")


def feature_drift(flat: DataFrame, history: DataFrame, features=FEATURES) -> DataFrame:
    """Per feature and UTC week of arrival: the live values in ``rows``, their
    ``drift`` from the training values (population stability index) and the
    share outside the range of training values.

    ``flat`` has topic records as flattened rows; those without league, name
    or any feature are left out, replays count. Without complete history lines
    there is nothing to compare with, and no rows.
    """
    live = (flat.filter(complete(("league_id", "name", *features), label=None))
            .select(F.trunc(utc_date("msg_time"), "week").alias("week_start"), *features))
    placed = (value_counts(live, "week_start", features=features)
              .join(training_bins(history, features), "feature")
              .withColumn("bin", F.size(F.filter("bounds", lambda b: b < F.col("value"))))
              .withColumn("outside", ~F.col("value").between(F.col("least"), F.col("greatest"))))
    weeks = placed.groupBy("week_start", "feature").agg(
        F.sum("n").alias("rows"), F.first("p").alias("p"),
        F.sum(F.when(F.col("outside"), F.col("n")).otherwise(0)).alias("n_outside"),
        F.array(*[F.sum(F.when(F.col("bin") == k, F.col("n")).otherwise(0)) for k in range(BINS)]).alias("live"))

    def moved(k: int):
        p = F.greatest(F.col("p")[k], F.lit(LEAST_SHARE))
        q = F.greatest(F.col("live")[k] / F.col("rows"), F.lit(LEAST_SHARE))
        return (q - p) * F.ln(q / p)

    return weeks.select("week_start", "feature", "rows", sum((moved(k) for k in range(1, BINS)), moved(0)).alias("drift"),
                        (F.col("n_outside") / F.col("rows")).alias("outside_share"))
