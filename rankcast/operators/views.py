"""How well the rank model fits: error views over scored history and topic rows.

Scored history rows are the distinct loaded lines with rank and all six
features present. Per-season views partition by ``(league_id, season)`` (one
table of clubs each) and per-league top-k views keep a bounded number of rows
per league, so no view gathers an unbounded group.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from rankcast.operators.history import distinct_history
from rankcast.operators.model import FEATURES, RankModel, complete, rmse, score


def scored_history(raw: DataFrame, model: RankModel) -> DataFrame:
    """Distinct loaded lines with rank and six features, raw and clamped."""
    rows = distinct_history(raw).filter(complete(FEATURES, "rank"))
    return score(rows, model)


def score_history_lines(raw: DataFrame, model: RankModel) -> DataFrame:
    """Every complete raw line (repeats kept, season and name as given)."""
    rows = raw.filter(complete(FEATURES, "rank"))
    return (score(rows, model)
            .select("season", "league_id", "name", "rank", "raw_prediction", "predicted_rank"))


def predicted_table(raw: DataFrame, model: RankModel) -> DataFrame:
    """Each league-season ordered by raw prediction (ties by name, then rank),
    numbered 1..n, next to the actual rank."""
    w = Window.partitionBy("league_id", "season").orderBy("raw_prediction", "name", "rank")
    return (scored_history(raw, model)
            .withColumn("predicted_position", F.row_number().over(w).cast("int"))
            .select("league_id", "season", "predicted_position", "name", "rank",
                    "raw_prediction"))


def error_stats(df, *group_cols: str) -> DataFrame:
    diff = F.col("predicted_rank") - F.col("rank")
    return df.groupBy(*group_cols).agg(
        F.count(F.lit(1)).alias("rows"),
        F.avg(diff).alias("mean_error"),
        F.avg(F.abs(diff)).alias("mae"),
        rmse(F.col("predicted_rank"), F.col("rank")).alias("rmse"),
        F.max(F.abs(diff)).alias("max_abs_error"))


def rank_error_by_league_season(raw: DataFrame, model: RankModel) -> DataFrame:
    stats = error_stats(scored_history(raw, model), "league_id", "season")
    return stats.select("league_id", "season", F.col("rows").alias("clubs"), "rmse", "mae",
                        "max_abs_error")


def rank_error_by_position(raw: DataFrame, model: RankModel) -> DataFrame:
    stats = error_stats(scored_history(raw, model), "rank")
    return stats.select("rank", "rows", "mean_error", "mae", "rmse")


def biggest_surprises(raw: DataFrame, model: RankModel, k: int = 10) -> DataFrame:
    """Per league, the ``k`` club-seasons that finished furthest above their
    clamped prediction."""
    scored = scored_history(raw, model).withColumn(
        "surprise", F.col("predicted_rank") - F.col("rank"))
    order = [F.col("surprise").desc(), F.col("season").desc(), F.col("name").asc(), F.col("rank")]
    # Two stages: the top k of each league-season first, so the per-league
    # ranking sees at most k rows per season instead of the league's history.
    in_season = Window.partitionBy("league_id", "season").orderBy(*order)
    candidates = (scored.withColumn("season_place", F.row_number().over(in_season))
                  .filter(F.col("season_place") <= k))
    w = Window.partitionBy("league_id").orderBy(*order)
    return (candidates.withColumn("place", F.row_number().over(w).cast("int"))
            .filter(F.col("place") <= k)
            .select("league_id", "place", "season", "name", "rank", "predicted_rank",
                    "surprise"))


def residual_outliers(raw: DataFrame, model: RankModel, threshold: float = 3.0) -> DataFrame:
    """Distinct complete lines whose residual exceeds ``threshold`` times the
    RMSE over all complete lines (repeats counted in the RMSE)."""
    lines = score(raw.filter(complete(FEATURES, "rank")), model, clamped=None)
    lines = lines.withColumn("residual", F.col("rank") - F.col("raw_prediction"))
    # One metric reaches the driver and returns as a literal.
    overall = lines.agg(F.sqrt(F.avg(F.col("residual") * F.col("residual")))).first()[0]
    if overall is None:
        return lines.select("season", "league_id", "name", "rank", "points", "raw_prediction",
                            "residual", F.lit(None).cast("double").alias("z")).limit(0)
    flagged = (lines.filter(F.abs(F.col("residual")) > F.lit(threshold * overall))
               .select("season", "league_id", "name", "rank", "points", "raw_prediction",
                       "residual", (F.col("residual") / F.lit(overall)).alias("z")))
    return flagged.distinct()


def zone_accuracy(raw: DataFrame, model: RankModel, leagues: DataFrame, top: int = 4,
                  bottom: int = 3) -> DataFrame:
    """Per league-season, how many actual top and bottom clubs the predicted
    table also places there; ``n`` is the league's club count."""
    table = predicted_table(raw, model).join(
        leagues.select("league_id", F.col("clubs_per_season").alias("n")), "league_id", "left")
    actual_top = F.col("rank").between(1, top)
    pred_top = F.col("predicted_position").between(1, top)
    actual_bottom = F.col("rank") > F.col("n") - bottom
    pred_bottom = F.col("predicted_position") > F.col("n") - bottom
    return table.groupBy("league_id", "season").agg(
        F.count(F.lit(1)).alias("clubs"),
        F.count(F.when(actual_top & pred_top, 1)).alias("top_hits"),
        F.count(F.when(actual_bottom & pred_bottom, 1)).alias("bottom_hits"))


def season_rank_correlation(raw: DataFrame, model: RankModel) -> DataFrame:
    """Spearman correlation of predicted position and actual rank per
    league-season; tied ranks get the average of their positions."""
    table = predicted_table(raw, model)
    season = ["league_id", "season"]
    by_rank = Window.partitionBy(*season).orderBy("rank")
    same_rank = Window.partitionBy(*season, "rank")
    positioned = table.withColumn(
        "rank_position",
        F.rank().over(by_rank) + (F.count(F.lit(1)).over(same_rank) - 1) / 2.0)
    return (positioned.groupBy(*season)
            .agg(F.count(F.lit(1)).alias("clubs"),
                 F.try_divide(F.covar_pop("predicted_position", "rank_position"),
                              F.stddev_pop("predicted_position") * F.stddev_pop("rank_position"))
                 .alias("spearman"),
                 F.count(F.when(F.col("predicted_position") == F.col("rank"), 1))
                 .alias("exact_positions"))
            .filter(F.col("clubs") >= 2))


def compare_ranks(scored_events: DataFrame) -> DataFrame:
    """Scored topic rows with an actual rank, with signed and absolute error."""
    return (scored_events.filter(F.col("rank").isNotNull())
            .withColumn("rank_error", F.col("predicted_rank") - F.col("rank"))
            .withColumn("abs_error", F.abs("rank_error")))


def rank_error_by_games_played(compared: DataFrame) -> DataFrame:
    return (compared.filter(F.col("played").isNotNull())
            .groupBy("played")
            .agg(F.count(F.lit(1)).alias("rows"),
                 F.avg("abs_error").alias("mae"),
                 F.sqrt(F.avg(F.col("rank_error") * F.col("rank_error"))).alias("rmse"),
                 F.avg("rank_error").alias("mean_error")))


def rank_error_quantiles(compared: DataFrame, accuracy: int = 10_000) -> DataFrame:
    """Approximate median, 90th and 99th percentile of the absolute error per
    league from a mergeable quantile summary (relative rank error
    ``1/accuracy``); each returned value is an observed error."""
    q = F.percentile_approx("abs_error", [0.5, 0.9, 0.99], accuracy)
    return (compared.groupBy("league_id")
            .agg(F.count(F.lit(1)).alias("rows"), q.alias("q"))
            .select("league_id", "rows", F.col("q")[0].alias("p50"),
                    F.col("q")[1].alias("p90"), F.col("q")[2].alias("p99")))
