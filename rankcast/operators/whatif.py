"""Hypothetical seasons: typed or random stat lines scored by the rank model.

Random lines come from :mod:`rankcast.functions.draws`, so they are a function
of a seed and row keys only. Scoring is a projection, so the same functions
serve a table of requests and a stream of them.
"""

from __future__ import annotations

import sys

import numpy as np
import pandas as pd
from pyspark import cloudpickle
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from rankcast.functions.columns import clamp_rank, default_league, league_points, trim_ws
from rankcast.functions.draws import draw_line, draw_lines, triple_count
from rankcast.operators.model import RankModel
from rankcast.operators.requests import (DEFAULT_LEAGUE, DEFAULT_SCENARIO_SEASON, STAT_COLUMNS,
                                         of_command, stats_given, valid_predicts)

# Executors run place_counts without the package installed.
cloudpickle.register_pickle_by_value(sys.modules[__name__])


def random_stats(seed: int, keys: list, games: int = 38, goal_bound: int = 100) -> dict:
    return draw_line(seed, keys, games, goal_bound)


def predict_what_if(requests: DataFrame, model: RankModel, seed: int = 0,
                    games: int = 38, goal_bound: int = 100, with_league: bool = False,
                    default_league_id: int = DEFAULT_LEAGUE) -> DataFrame:
    """Score each valid predict request: typed stats as given (flagged when
    results do not total ``games``) or a random line keyed by request id.
    ``with_league`` adds the request's league (null meaning the default)."""
    valid = valid_predicts(requests).withColumn("random_stats", stats_given() == 0)
    drawn = random_stats(seed, [F.col("request_id")], games, goal_bound)
    stats = {c: F.when(F.col("random_stats"), drawn[c]).otherwise(F.col(c)).cast("int")
             for c in STAT_COLUMNS}
    lines = valid.select("request_id", trim_ws("club_name").alias("name"), "season",
                         default_league("league_id", default_league_id).alias("league_id"),
                         "random_stats", *[stats[c].alias(c) for c in STAT_COLUMNS])
    lines = (lines.withColumn("points", league_points().cast("int"))
             .withColumn("off_total", F.col("win") + F.col("draw") + F.col("lose") != games))
    extra = ["league_id"] if with_league else []
    return lines.select("request_id", "name", "season", "random_stats", "win", "draw", "lose",
                        "goals_for", "goals_against", "points", "off_total",
                        clamp_rank(model.prediction()).alias("predicted_rank"), *extra)


def simulate_season(requests: DataFrame, clubs: DataFrame, model: RankModel, seed: int = 0,
                    games: int = 38, goal_bound: int = 100,
                    default_league_id: int = DEFAULT_LEAGUE,
                    default_season: int = DEFAULT_SCENARIO_SEASON,
                    scenarios: int = 1, raw: bool = False) -> DataFrame:
    """One independent random line per current club of the requested league,
    in each of ``scenarios`` scenarios.

    The club roster is a small dimension (a few dozen clubs per league), so
    the join fans each request out to at most that many rows per scenario and
    the adaptive planner broadcasts the roster when its measured size allows.
    With one scenario the draws are keyed by request and club; with more, a
    ``scenario`` column (1..n) is added and joins the key. ``raw`` adds the
    unclamped prediction.
    """
    sims = of_command(requests, "simulate").select(
        "request_id",
        default_league("league_id", default_league_id).alias("league_id"),
        F.coalesce(F.col("season"), F.lit(default_season)).alias("season"))
    roster = clubs.filter(F.col("in_current_season")).select(
        "league_id", "club_id", F.col("club_name").alias("name"))
    pairs = sims.join(roster, "league_id")
    keys = [F.col("request_id"), F.col("club_id")]
    extra = []
    if scenarios > 1:
        # The explode multiplies rows after a small, possibly coalesced
        # shuffle; hashing on (request, scenario) spreads the drawing over
        # tasks by the fanned-out size, and a per-scenario table downstream
        # reuses this partitioning.
        pairs = (pairs.withColumn("scenario", F.explode(F.sequence(F.lit(1), F.lit(scenarios))))
                 .repartition("request_id", "scenario"))
        # The first scenario keeps the draws it has on its own.
        keys.append(F.when(F.col("scenario") > 1, F.col("scenario")))
        extra = ["scenario"]
    drawn = random_stats(seed, keys, games, goal_bound)
    lines = pairs.select("request_id", *extra, "league_id", "season", "club_id", "name",
                         *[drawn[c].alias(c) for c in STAT_COLUMNS])
    lines = lines.withColumn("points", league_points().cast("int"))
    lines = lines.withColumn("raw_prediction", model.prediction())
    return lines.select("request_id", *extra, "league_id", "season", "club_id", "name", "win",
                        "draw", "lose", "goals_for", "goals_against", "points",
                        clamp_rank(F.col("raw_prediction")).alias("predicted_rank"),
                        *(["raw_prediction"] if raw else []))


def simulated_position_odds(requests: DataFrame, clubs: DataFrame, model: RankModel,
                            scenarios: int = 100, seed: int = 0, games: int = 38,
                            goal_bound: int = 100, top: int = 4, bottom: int = 3,
                            default_league_id: int = DEFAULT_LEAGUE,
                            default_season: int = DEFAULT_SCENARIO_SEASON) -> DataFrame:
    """How often each current club finishes where, over simulated seasons.

    Every simulate request draws ``scenarios`` independent seasons of its
    league's current clubs (the same draws as :func:`simulate_season` with
    that many scenarios). Each scenario's clubs are ordered into a predicted
    table by raw prediction, ties by club id; per request and club the result
    gives the scenario count, the mean predicted position, and the shares of
    scenarios finishing first, in the top ``top`` and in the bottom
    ``bottom``. A request is one row with its league's clubs until its
    scenarios have been drawn, ordered and counted, so no drawn line is ever
    shuffled; requests are dealt over all shuffle partitions for it.
    """
    sims = of_command(requests, "simulate").filter("request_id is not null").select(
        "request_id",
        default_league("league_id", default_league_id).alias("league_id"),
        F.coalesce(F.col("season"), F.lit(default_season)).alias("season"))
    roster = (clubs.filter(F.col("in_current_season")).groupBy("league_id")
              .agg(F.sort_array(F.collect_list(F.struct("club_id"))).alias("clubs")))
    tasks = int(requests.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    asked = sims.join(roster, "league_id").repartition(tasks)
    intercept, weights = float(model.intercept), dict(zip(model.features, map(float, model.weights)))

    @F.pandas_udf("placed array<bigint>, first array<bigint>, top array<bigint>, bottom array<bigint>")
    def counts(keys: pd.Series) -> pd.DataFrame:
        found = [place_counts(own, intercept, weights, scenarios, games, goal_bound, top, bottom) for own in keys]
        return pd.DataFrame(found, columns=["placed", "first", "top", "bottom"], dtype=object)

    keys = F.transform("clubs", lambda c: F.concat_ws(":", F.lit(str(seed)), F.col("request_id").cast("string"),
                                                      c["club_id"].cast("string")))
    placed = (asked.withColumn("counts", counts(keys))
              .select("request_id", "league_id", "season", F.inline(F.arrays_zip(
                  F.col("clubs.club_id").alias("club_id"), *[F.col(f"counts.{c}").alias(c) for c in ("placed", "first", "top", "bottom")]))))
    drawn = F.count(F.lit(1)) * scenarios
    odds = (placed.groupBy("request_id", "league_id", "season", "club_id")
            .agg(drawn.alias("scenarios"), (F.sum("placed") / drawn).alias("mean_position"),
                 (F.sum("first") / drawn).alias("title_share"), (F.sum("top") / drawn).alias("top_share"),
                 (F.sum("bottom") / drawn).alias("bottom_share")))
    names = clubs.select("club_id", F.col("club_name").alias("name"))
    return (odds.join(names, "club_id")
            .select("request_id", "league_id", "season", "club_id", "name", "scenarios",
                    "mean_position", "title_share", "top_share", "bottom_share"))


def place_counts(keys: list[str], intercept: float, weights: dict[str, float], scenarios: int, games: int,
                 goal_bound: int, top: int, bottom: int) -> tuple[np.ndarray, ...]:
    """For each club of one league, over all scenarios: the sum of its
    positions, and how often it is first, in the top and in the bottom.

    ``keys`` are the clubs' draw keys in order of club id, which settles ties.
    The first scenario draws by them alone, each later one adds its number.
    """
    own = [key.encode() for key in keys]
    ends = [b"", *(b":%d" % k for k in range(2, scenarios + 1))]
    line = draw_lines([key + end for end in ends for key in own], games, goal_bound)
    line["points"] = 3 * line["win"] + line["draw"]
    predicted = np.full(len(ends) * len(own), intercept)
    for name, weight in weights.items():
        predicted = predicted + weight * line[name]
    order = np.argsort(predicted.reshape(len(ends), len(own)), axis=1, kind="stable")
    position = np.empty_like(order)
    np.put_along_axis(position, order, np.arange(1, len(own) + 1)[None, :], axis=1)
    return (position.sum(axis=0), (position == 1).sum(axis=0), (position <= top).sum(axis=0),
            (position > len(own) - bottom).sum(axis=0))


def prediction_distribution(spark: SparkSession, model: RankModel, games: int = 38,
                            goal_bound: int = 100, buckets: int = 20) -> DataFrame:
    """Exact distribution of the clamped, rounded prediction over every
    equally likely random stat line.

    The ``triples * goal_bound^2`` combinations are enumerated by
    ``spark.range`` and decoded arithmetically (no join), so they are generated
    in parallel inside the executors and aggregated map-side.
    """
    from rankcast.functions.draws import results_from_index
    triples = triple_count(games)
    total = triples * goal_bound * goal_bound
    ids = spark.range(total)
    index = F.floor(F.col("id") / (goal_bound * goal_bound))
    results = results_from_index(index, games)
    lines = ids.select(
        *[results[c].alias(c) for c in ("win", "draw", "lose")],
        (F.floor(F.col("id") / goal_bound) % goal_bound).cast("int").alias("goals_for"),
        (F.col("id") % goal_bound).cast("int").alias("goals_against"))
    lines = lines.withColumn("points", league_points().cast("int"))
    clamped = clamp_rank(model.prediction(), 1.0, float(buckets))
    drawn = lines.select(F.floor(clamped + F.lit(0.5)).cast("int").alias("bucket"),
                         clamped.alias("p"), F.lit(1).alias("one"))
    # Every bucket appears, empty ones through a zero-weight row. A union
    # rather than an outer join keeps the optimizer from copying the whole
    # prediction expression into an inferred filter on the generated rows.
    empty = spark.range(1, buckets + 1).select(
        F.col("id").cast("int").alias("bucket"), F.lit(None).cast("double").alias("p"),
        F.lit(0).alias("one"))
    return (drawn.unionByName(empty).groupBy("bucket")
            .agg(F.sum("one").alias("n"), F.avg("p").alias("mean_prediction"))
            .select("bucket", (F.col("n") / F.lit(float(total))).alias("probability"),
                    "mean_prediction"))
