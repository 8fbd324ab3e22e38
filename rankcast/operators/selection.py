"""Choosing the rank model that goes into service.

Candidates are compared on whole seasons that they were not fitted on. All fits
come from sums of one pass over the history: those of a fold's training rows are
the sums of all rows less the fold's own, and those of the final fit are the
sums of all rows. The final fit is therefore one more fold, which holds nothing out.
"""

from __future__ import annotations

import sys

import numpy as np
import pandas as pd
from pyspark import cloudpickle
from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from rankcast.operators.model import FEATURES, FIVE_FEATURES, moment_sums, solve_sums, sum_columns

# The solver runs in Python workers, which may lack the package.
cloudpickle.register_pickle_by_value(sys.modules[__name__])

CANDIDATES = ("all_features", "no_lose", "per_game", "per_league", "ridge")
#: The fold of the final fit.
NOTHING_HELD_OUT = -1
LEAST_LEAGUE_ROWS = 8
RIDGE = 0.1
SUMS = sum_columns(len(FEATURES))
_TERMS = ", ".join(f"{c} array<double>" for c in CANDIDATES if c != "per_league")


def games_played() -> Column:
    return F.col("win") + F.col("draw") + F.col("lose")


def history_sums(rows: DataFrame) -> DataFrame:
    """Sums of complete history rows by fold, league and games played: few
    rows, however long the history is. ``rows`` has a ``fold``."""
    return moment_sums(rows.withColumn("games", games_played()), FEATURES, group_cols=("fold", "league_id", "games"))


def per_game_sums() -> list[Column]:
    """The sums of features divided by games, from sums of rows with equally many games."""
    def power(name: str) -> int:
        return sum(part.isdigit() for part in name.split("_"))

    share = F.when(F.col("games") != 0, 1 / F.col("games").cast("double")).otherwise(0.0)
    return [F.sum(F.col(c) * F.pow(share, F.lit(power(c)))).alias(f"g_{c}") for c in SUMS]


def training_sums(sums: DataFrame, *group: str) -> DataFrame:
    """Sums of the rows outside each fold, by ``group``, and of all rows for :data:`NOTHING_HELD_OUT`.

    Sums of features per game are only made for all leagues together.
    """
    own = sums.groupBy("fold", *group).agg(*[F.sum(c).cast("bigint").alias(c) for c in SUMS], *([] if group else per_game_sums()))
    names = own.columns[1 + len(group):]
    whole = own.select(F.lit(NOTHING_HELD_OUT).alias("fold"), *group).distinct().select(
        "fold", *group, *[F.lit(0).cast(own.schema[c].dataType).alias(c) for c in names])
    every = Window.partitionBy(*group)
    return own.unionByName(whole).select("fold", *group, *[(F.sum(c).over(every) - F.col(c)).alias(c) for c in names])


def solve_shares(sums: dict, k: int) -> list[float]:
    """Least-squares intercept and weights from sums of fractions, the shortest weights if several fit equally well.

    Shares of won, drawn and lost games add up to one, so there always are several.
    """
    n = sums["g_n"]
    x = np.array([sums[f"g_s_{i}"] for i in range(k)]) / n
    y = sums["g_s_y"] / n
    spread = np.array([[sums[f"g_s_{min(i, j)}_{max(i, j)}"] / n - x[i] * x[j] for j in range(k)] for i in range(k)])
    weights = np.linalg.pinv(spread, rcond=1e-11, hermitian=True) @ np.array([sums[f"g_s_{i}_y"] / n - x[i] * y for i in range(k)])
    return [float(y - weights @ x), *map(float, weights)]


def fold_models(training: DataFrame) -> DataFrame:
    """Intercept and weights of each candidate that is fitted on all leagues, by fold."""
    def solve(batches):
        for batch in batches:
            found = []
            for sums in batch.to_dict("records"):
                row = {"fold": sums["fold"], "per_game": solve_shares(sums, len(FEATURES))}
                for name, k, ridge in (("all_features", len(FEATURES), 0.0), ("no_lose", len(FIVE_FEATURES), 0.0),
                                       ("ridge", len(FEATURES), RIDGE)):
                    intercept, weights = solve_sums(sums, k, ridge)
                    row[name] = [float(intercept), *map(float, weights), *[0.0] * (len(FEATURES) - k)]
                found.append(row)
            yield pd.DataFrame(found, columns=["fold", *[c for c in CANDIDATES if c != "per_league"]])

    return training.filter("n > 0").mapInPandas(solve, f"fold int, {_TERMS}")


def league_models(training: DataFrame) -> DataFrame:
    """Intercept and weights by fold and league, for leagues with rows enough of their own."""
    def solve(batches):
        for batch in batches:
            fits = [solve_sums(sums, len(FEATURES)) for sums in batch.to_dict("records")]
            yield pd.DataFrame({"fold": batch.fold, "league_id": batch.league_id,
                                "per_league": [[float(b), *map(float, w)] for b, w in fits]})

    return training.filter(F.col("n") >= LEAST_LEAGUE_ROWS).mapInPandas(solve, "fold int, league_id long, per_league array<double>")


def prediction(terms: Column, per_game: bool = False) -> Column:
    """The unclamped prediction from an array of intercept and weights."""
    games = games_played()
    by = F.when(games != 0, 1 / games.cast("double")).otherwise(0.0) if per_game else F.lit(1.0)
    return sum((terms[k + 1] * F.col(f).cast("double") * by for k, f in enumerate(FEATURES)), terms[0])


def candidate_errors(rows: DataFrame, general: DataFrame, by_league: DataFrame) -> DataFrame:
    """One row per candidate: rows predicted by models that had not seen their
    season, the error, and whether it is the ``chosen`` one.

    The least error wins after rounding to six decimals, then the first name.
    """
    scored = (rows.join(general, "fold").join(by_league, ["fold", "league_id"], "left")
              .withColumn("per_league", F.coalesce("per_league", "all_features")))
    errors = [F.avg(F.pow(prediction(F.col(c), c == "per_game") - F.col("rank"), 2)).alias(c) for c in CANDIDATES]
    each = ", ".join(f"'{c}', rows, sqrt({c})" for c in CANDIDATES)
    best = Window.partitionBy().orderBy(F.round("rmse", 6).asc_nulls_last(), "candidate")
    return (scored.agg(F.count(F.lit(1)).alias("rows"), *errors)
            .selectExpr(f"stack({len(CANDIDATES)}, {each}) as (candidate, rows, rmse)")
            .withColumn("chosen", F.row_number().over(best) == 1))


def final_terms(chosen: str, general: DataFrame, by_league: DataFrame) -> DataFrame:
    """The chosen candidate fitted on all rows: one row of terms for every
    league without its own, and one for each league that has."""
    name = "all_features" if chosen == "per_league" else chosen
    terms = general.select(F.lit(chosen).alias("candidate"), F.lit(None).cast("bigint").alias("league_id"),
                           F.col(name).alias("terms"), "fold")
    if chosen == "per_league":
        terms = terms.unionByName(by_league.select(F.lit(chosen).alias("candidate"), "league_id", F.col("per_league").alias("terms"), "fold")
                                  .filter("league_id is not null"))
    return terms.filter(F.col("fold") == NOTHING_HELD_OUT).drop("fold")


def score_in_service(df: DataFrame, spark: SparkSession, path: str) -> DataFrame:
    """Add the ``raw_prediction`` of the model saved at ``path``, whichever candidate it is.

    ``df`` has ``league_id`` and the features. Streaming frames can be scored too.
    """
    saved = spark.read.parquet(path)
    general = saved.filter("league_id is null").first()
    terms = F.array(*map(F.lit, general.terms))
    if general.candidate == "per_league":
        own = saved.filter("league_id is not null").select("league_id", F.col("terms").alias("league_terms"))
        return (df.join(own, "league_id", "left").withColumn("raw_prediction", prediction(F.coalesce("league_terms", terms)))
                .select(*df.columns, "raw_prediction"))
    return df.withColumn("raw_prediction", prediction(terms, general.candidate == "per_game"))
