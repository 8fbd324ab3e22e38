"""Chat-bot requests as a table: validation, season expansion, rejects, URLs
and what-if envelopes.

A request id may arrive more than once (the copies are identical), so every
job first keeps one row per ``request_id``; on a stream the same call keeps the
seen ids in the query's state.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from rankcast.functions.columns import default_league, league_points, trim_ws

COMMANDS = ("analyze", "predict", "simulate")
STAT_COLUMNS = ("win", "draw", "lose", "goals_for", "goals_against")
FIRST_SEASON, LAST_SEASON = 2011, 2023
DEFAULT_LEAGUE = 135
DEFAULT_SCENARIO_SEASON = 2025
DEFAULT_BASE_URL = "https://feed.example.test/v3/standings?"


def unique_requests(requests: DataFrame) -> DataFrame:
    return requests.dropDuplicates(["request_id"])


def of_command(requests: DataFrame, command: str) -> DataFrame:
    """Requests whose command is exactly ``command``, one per request id."""
    return unique_requests(requests.filter(F.col("command") == F.lit(command)))


def stats_given() -> Column:
    """How many of the five typed stats a request carries."""
    total = F.lit(0)
    for c in STAT_COLUMNS:
        total = total + F.when(F.col(c).isNotNull(), 1).otherwise(0)
    return total


def season_list(lo: int = FIRST_SEASON, hi: int = LAST_SEASON) -> Column:
    """Seasons an analyze request covers: all of ``lo..hi`` when none is
    given, the one given when it is in range, none otherwise."""
    season = F.col("season")
    return (F.when(season.isNull(), F.sequence(F.lit(lo), F.lit(hi)))
            .when(season.between(lo, hi), F.array(season))
            .otherwise(F.array().cast("array<int>")))


def analyze_targets(requests: DataFrame, lo: int = FIRST_SEASON, hi: int = LAST_SEASON,
                    default_league_id: int = DEFAULT_LEAGUE) -> DataFrame:
    """One row per analyze request and season it covers."""
    return (of_command(requests, "analyze")
            .select("request_id", "received_at",
                    default_league("league_id", default_league_id).alias("league_id"),
                    F.explode(season_list(lo, hi)).alias("season")))


def reject_reason(lo: int = FIRST_SEASON, hi: int = LAST_SEASON) -> Column:
    """The first rule a request fails, or null when every job can serve it."""
    command = F.col("command")
    club = trim_ws("club_name")
    given = stats_given()
    return (F.when(~command.isin(*COMMANDS), F.lit("unknown_command"))
            .when((command == "analyze") & F.col("season").isNotNull()
                  & ~F.col("season").between(lo, hi), F.lit("season_out_of_range"))
            .when((command == "predict") & (club.isNull() | (club == "")), F.lit("missing_club"))
            .when((command == "predict") & F.col("season").isNull(), F.lit("missing_season"))
            .when((command == "predict") & given.between(1, 4), F.lit("partial_stats")))


def request_rejects(requests: DataFrame, lo: int = FIRST_SEASON,
                    hi: int = LAST_SEASON) -> DataFrame:
    """Requests no job can serve, each with its first failing rule."""
    rejects = (requests.withColumn("reason", reject_reason(lo, hi))
               .filter(F.col("reason").isNotNull()))
    return (unique_requests(rejects)
            .select("request_id", "command", "reason"))


def request_urls(requests: DataFrame, base: str = DEFAULT_BASE_URL,
                 lo: int = FIRST_SEASON, hi: int = LAST_SEASON) -> DataFrame:
    """Standings-service address of every league-season analyze requests need."""
    targets = analyze_targets(requests, lo, hi)
    url = F.format_string(base.replace("%", "%%") + "league=%d&season=%d",
                          F.col("league_id"), F.col("season"))
    return targets.select("request_id", "league_id", "season", url.alias("url"))


def valid_predicts(requests: DataFrame) -> DataFrame:
    """Predict requests with a club, a season, and all or none of the stats."""
    club = trim_ws("club_name")
    given = stats_given()
    return (of_command(requests, "predict")
            .filter(club.isNotNull() & (club != "") & F.col("season").isNotNull()
                    & ((given == 0) | (given == len(STAT_COLUMNS)))))


def encode_what_if(requests: DataFrame) -> DataFrame:
    """Typed predict requests wrapped as one-club feed envelopes.

    The body has the bot's shape: season as decimal text, rank 0 marking a
    hypothetical line, 38 games played, points from results. ``to_json``
    escapes any name, so quotes, backslashes and accents survive parsing.
    """
    typed = valid_predicts(requests).filter(stats_given() == len(STAT_COLUMNS))
    entry = F.struct(
        F.lit(0).alias("rank"),
        F.struct(trim_ws("club_name").alias("name")).alias("team"),
        league_points().alias("points"),
        F.struct(F.lit(38).alias("played"), "win", "draw", "lose",
                 F.struct(F.col("goals_for").alias("for"),
                          F.col("goals_against").alias("against")).alias("goals")).alias("all"))
    body = F.struct(
        F.struct(F.col("season").cast("string").alias("season")).alias("parameters"),
        F.array(F.struct(F.struct(F.array(F.array(entry)).alias("standings")).alias("league")))
        .alias("response"))
    return typed.select("request_id", F.to_json(body).alias("body"))
