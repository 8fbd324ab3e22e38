"""Final-table history: loading, cleaning and table-level analytics.

``load_history`` turns the raw history file into typed rows (season as an
integer, name trimmed) and quarantines lines whose season cannot be read. Most
views work on its distinct rows: an exact repeat of a line is one fact, not
two. Aggregations are grouped by ``(league_id, season)`` or by club, so each
group is a table of a few dozen lines however large the history grows.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from rankcast.functions.columns import default_league, fold_name, league_points, season_from_text, trim_ws

HISTORY_COLUMNS = ["season", "league_id", "name", "rank", "points", "goals_for",
                   "goals_against", "win", "draw", "lose"]
STATS = ["points", "goals_for", "goals_against", "win", "draw", "lose"]


def load_history(raw: DataFrame) -> DataFrame:
    """Typed history rows: season read from its text, name trimmed, every
    other column unchanged (nulls included); unreadable seasons drop out."""
    season = season_from_text("season")
    return (raw.withColumn("season_int", season)
            .filter(F.col("season_int").isNotNull())
            .select(F.col("season_int").alias("season"), "league_id",
                    trim_ws("name").alias("name"), "rank", *STATS))


def history_rejects(raw: DataFrame) -> DataFrame:
    """Lines whose season text is not digits once spaces are trimmed."""
    return (raw.filter(season_from_text("season").isNull())
            .select(*HISTORY_COLUMNS, F.lit("unreadable_season").alias("reason")))


def distinct_history(raw: DataFrame) -> DataFrame:
    """Loaded history with exact repeated lines counted once."""
    return load_history(raw).distinct()


def dedup_lines(raw: DataFrame) -> DataFrame:
    """One row per distinct raw line, all ten columns compared exactly, with
    the number of copies."""
    return raw.groupBy(*HISTORY_COLUMNS).agg(F.count(F.lit(1)).alias("copies"))


def points_deductions(raw: DataFrame) -> DataFrame:
    """Distinct lines whose points differ from three per win plus one per
    draw; ``deduction`` is positive for a penalty and negative for a bonus."""
    rows = distinct_history(raw).filter(
        F.col("points").isNotNull() & F.col("win").isNotNull() & F.col("draw").isNotNull())
    expected = league_points()
    return (rows.withColumn("expected_points", expected.cast("int"))
            .filter(F.col("points") != F.col("expected_points"))
            .select("league_id", "season", "name", "rank", "points", "expected_points",
                    (F.col("expected_points") - F.col("points")).cast("int").alias("deduction")))


def season_table_audit(raw: DataFrame, leagues: DataFrame) -> DataFrame:
    """Per league-season: repeated lines, missing clubs and ranks, repeated
    ranks, point and game-count mismatches, and rank/points order breaks.

    Order breaks are pairs of distinct rows where one has both the larger rank
    and more points. Each row counts the earlier-ranked rows with fewer points
    from the ranks-before-it frame of a window, so no pair is materialized; a
    league-season holds a bounded table of clubs.
    """
    rows = load_history(raw)
    key = ["league_id", "season"]
    sizes = leagues.select("league_id", F.col("clubs_per_season").alias("n"),
                           F.col("games_per_club").alias("g"))
    line_counts = rows.groupBy(*key).agg(
        F.count(F.lit(1)).alias("lines"),
        F.count_distinct("name").alias("clubs"))
    distinct_rows = rows.distinct().join(sizes, "league_id", "left")
    by_rank = Window.partitionBy(*key).orderBy("rank").rangeBetween(Window.unboundedPreceding, -1)
    earlier_points = F.collect_list("points").over(by_rank)
    breaks = F.size(F.filter(earlier_points, lambda p: p < F.col("points")))
    flagged = distinct_rows.select(
        *key, "rank", "n",
        F.when(F.col("points").isNotNull() & F.col("win").isNotNull() & F.col("draw").isNotNull()
               & (F.col("points") != league_points()), 1).alias("pm"),
        F.when(F.col("win").isNotNull() & F.col("draw").isNotNull() & F.col("lose").isNotNull()
               & (F.col("win") + F.col("draw") + F.col("lose") != F.col("g")), 1).alias("gm"),
        F.when(F.col("points").isNotNull(), breaks).otherwise(0).alias("ob"))
    rank_counts = flagged.groupBy(*key, "rank", "n").agg(F.count(F.lit(1)).alias("holders"))
    rank_stats = rank_counts.groupBy(*key).agg(
        F.count(F.when(F.col("holders") > 1, 1)).alias("repeated_ranks"),
        F.count(F.when(F.col("rank").between(F.lit(1), F.col("n")), 1)).alias("present_ranks"))
    row_stats = flagged.groupBy(*key, "n").agg(
        F.count(F.lit(1)).alias("distinct_lines"),
        F.count("pm").alias("points_mismatch"),
        F.count("gm").alias("games_mismatch"),
        F.sum("ob").cast("bigint").alias("order_breaks"))
    out = line_counts.join(row_stats, key).join(rank_stats, key)
    return out.select(
        *key, "lines",
        (F.col("lines") - F.col("distinct_lines")).alias("repeated_lines"),
        "clubs",
        F.greatest(F.col("n") - F.col("clubs"), F.lit(0)).cast("bigint").alias("missing_clubs"),
        (F.col("n") - F.col("present_ranks")).cast("bigint").alias("missing_ranks"),
        F.col("repeated_ranks").cast("bigint").alias("repeated_ranks"),
        F.col("points_mismatch").cast("bigint").alias("points_mismatch"),
        F.col("games_mismatch").cast("bigint").alias("games_mismatch"),
        F.coalesce(F.col("order_breaks"), F.lit(0)).cast("bigint").alias("order_breaks"))


def club_name_variants(raw: DataFrame) -> DataFrame:
    """Names of one league that differ only in case or outer white space."""
    grouped = (raw.withColumn("folded", fold_name("name"))
               .groupBy("league_id", "folded")
               .agg(F.array_sort(F.collect_set("name")).alias("variants"),
                    F.count(F.lit(1)).alias("lines")))
    return grouped.filter(F.size("variants") >= 2)


def season_stat_summary(raw: DataFrame) -> DataFrame:
    """Per league-season: lines, mean, spread and maximum of points, and goal sums."""
    return (distinct_history(raw).groupBy("league_id", "season")
            .agg(F.count(F.lit(1)).alias("lines"),
                 F.avg("points").alias("avg_points"),
                 F.stddev_samp("points").alias("stddev_points"),
                 F.max("points").alias("max_points"),
                 F.sum("goals_for").cast("bigint").alias("goals_for"),
                 F.sum("goals_against").cast("bigint").alias("goals_against")))


def club_history(raw: DataFrame) -> DataFrame:
    """Per league and club name: seasons, first and last, best, worst and mean
    rank, titles."""
    return (distinct_history(raw).groupBy("league_id", "name")
            .agg(F.count_distinct("season").alias("seasons"),
                 F.min("season").alias("first_season"),
                 F.max("season").alias("last_season"),
                 F.min("rank").alias("best_rank"),
                 F.max("rank").alias("worst_rank"),
                 F.avg("rank").alias("mean_rank"),
                 F.count(F.when(F.col("rank") == 1, 1)).alias("titles")))


def club_rank_moves(raw: DataFrame) -> DataFrame:
    """Each club-season with the club's rank in its previous recorded season
    and the change (positive when it improved)."""
    best = (distinct_history(raw).groupBy("league_id", "name", "season")
            .agg(F.min("rank").alias("rank")))
    w = Window.partitionBy("league_id", "name").orderBy("season")
    return (best.withColumn("prev_season", F.lag("season").over(w))
            .withColumn("prev_rank", F.lag("rank").over(w))
            .select("league_id", "name", "season", "rank", "prev_season", "prev_rank",
                    (F.col("prev_rank") - F.col("rank")).cast("int").alias("move")))


def promoted_relegated(raw: DataFrame) -> DataFrame:
    """Names that joined or left a league between consecutive seasons that
    both have lines."""
    present = load_history(raw).select("league_id", "season", "name").distinct()
    seasons = present.select("league_id", "season").distinct()
    shifted = present.select("league_id", (F.col("season") + 1).alias("season"), "name")
    shifted_seasons = seasons.select("league_id", (F.col("season") + 1).alias("season"))
    key = ["league_id", "season"]
    joined = (present.join(shifted_seasons, key, "left_semi")
              .join(shifted, key + ["name"], "left_anti")
              .withColumn("change", F.lit("joined")))
    left = (shifted.join(seasons, key, "left_semi")
            .join(present, key + ["name"], "left_anti")
            .withColumn("change", F.lit("left")))
    return joined.unionByName(left)


def single_club_names(clubs: DataFrame) -> DataFrame:
    """Folded names and short names that belong to exactly one club of their
    league: ``league_id``, ``key``, ``club_id``."""
    keys = (clubs.select("league_id", "club_id", fold_name("club_name").alias("key"))
            .unionByName(clubs.select("league_id", "club_id", fold_name("short_name").alias("key"))))
    return (keys.filter(F.col("key").isNotNull()).groupBy("league_id", "key")
            .agg(F.min("club_id").alias("club_id"), F.max("club_id").alias("last"))
            .filter(F.col("club_id") == F.col("last")).drop("last"))


def with_club(rows: DataFrame, clubs: DataFrame) -> DataFrame:
    """Add the ``club_id`` of the one club that ``name`` matches, else null."""
    return (rows.withColumn("key", fold_name("name"))
            .join(single_club_names(clubs), ["league_id", "key"], "left").drop("key"))


def new_history_lines(feed_tables: DataFrame, history: DataFrame, clubs: DataFrame) -> tuple[DataFrame, DataFrame]:
    """History lines that the feed's final tables can add, and the feed names left out.

    ``feed_tables`` holds the rows of one final table per league-season. A line
    is new if the history has no complete line of that club and season. A name
    is left out if it matches no club of its league, or several.
    """
    full = F.lit(True)
    for c in STATS:
        full = full & F.col(c).isNotNull()
    named = with_club(feed_tables, clubs)
    counted = named.filter(full & F.col("rank").isNotNull() & F.col("club_id").isNotNull())
    first = F.min_by(F.struct("name", "rank", *STATS, "fetch_id"), "position").alias("line")
    lines = counted.groupBy("league_id", "season", "club_id").agg(first).select("season", "league_id", "club_id", "line.*")
    known = with_club(load_history(history).filter(full), clubs).select("league_id", "season", "club_id")
    unmatched = named.filter(F.col("club_id").isNull()).select("league_id", "season", "fetch_id", "name").distinct()
    return lines.join(known, ["league_id", "season", "club_id"], "left_anti").select("season", "league_id", "club_id", "name", "rank", *STATS, "fetch_id"), unmatched


def forecast_tables(history: DataFrame, clubs: DataFrame, model) -> DataFrame:
    """Each league's coming table, from what its current clubs achieved before.

    The rank model scores a club's average season. Clubs without past records
    have no prediction and come last, by club id.
    """
    complete = F.lit(True)
    for c in STATS:
        complete = complete & F.col(c).isNotNull()
    past = (with_club(distinct_history(history).filter(complete), clubs).filter(F.col("club_id").isNotNull())
            .groupBy("club_id").agg(F.count_distinct("season").alias("seasons"), *[F.avg(c).alias(c) for c in STATS]))
    current = clubs.filter("in_current_season").select("league_id", "club_id", F.col("club_name").alias("name"))
    scored = current.join(past, "club_id", "left").withColumn("raw_prediction", model.prediction())
    order = Window.partitionBy("league_id").orderBy(F.col("raw_prediction").asc_nulls_last(), "club_id")
    return scored.select("league_id", "club_id", "name", F.coalesce("seasons", F.lit(0)).cast("bigint").alias("seasons"),
                         F.col("points").alias("expected_points"), "raw_prediction",
                         F.row_number().over(order).cast("int").alias("predicted_position"))


def resolve_names(history: DataFrame, requests: DataFrame, clubs: DataFrame,
                  default_league_id: int = 135) -> DataFrame:
    """Map each raw spelling of a league to the one club whose name or short
    name it equals once both are trimmed and lower-cased.

    ``status`` is ``matched`` (with ``club_id``), ``ambiguous`` or
    ``unmatched``. The club keys are a small dimension; the raw names are
    distinct before the join, so the join's size follows the number of
    spellings, not of lines.
    """
    raw = (history.select("league_id", F.col("name").alias("raw_name"))
           .unionByName(requests.select(default_league("league_id", default_league_id)
                                        .alias("league_id"),
                                        F.col("club_name").alias("raw_name")))
           .filter(F.col("raw_name").isNotNull())
           .distinct())
    keys = (clubs.select("league_id", "club_id", fold_name("club_name").alias("key"))
            .unionByName(clubs.select("league_id", "club_id", fold_name("short_name").alias("key")))
            .filter(F.col("key").isNotNull())
            .distinct())
    matches = (raw.withColumn("key", fold_name("raw_name"))
               .join(keys, ["league_id", "key"], "left")
               .groupBy("league_id", "raw_name")
               .agg(F.count_distinct("club_id").alias("matches"),
                    F.min("club_id").alias("club_id")))
    status = (F.when(F.col("matches") == 1, F.lit("matched"))
              .when(F.col("matches") > 1, F.lit("ambiguous"))
              .otherwise(F.lit("unmatched")))
    return matches.select("league_id", "raw_name",
                          F.when(F.col("matches") == 1, F.col("club_id")).alias("club_id"),
                          status.alias("status"))


def club_history_by_id(history: DataFrame, requests: DataFrame, clubs: DataFrame) -> DataFrame:
    """Club history under club ids, merging the spellings resolved to each."""
    names = resolve_names(history, requests, clubs).filter(F.col("status") == "matched")
    rows = (history.withColumn("season_int", season_from_text("season"))
            .filter(F.col("season_int").isNotNull())
            .select(F.col("season_int").alias("season"), "league_id",
                    F.col("name").alias("raw_name"), trim_ws("name").alias("name"),
                    "rank", *STATS)
            .distinct())
    matched = rows.join(names.select("league_id", "raw_name", "club_id"),
                        ["league_id", "raw_name"])
    summary = matched.groupBy("club_id").agg(
        F.count_distinct("season").alias("seasons"),
        F.min("rank").alias("best_rank"),
        F.max("rank").alias("worst_rank"),
        F.avg("rank").alias("mean_rank"),
        F.count_distinct("raw_name").alias("spellings"))
    return (summary.join(clubs.select("club_id", "league_id", "club_name"), "club_id")
            .select("club_id", "league_id", "club_name", "seasons", "best_rank",
                    "worst_rank", "mean_rank", "spellings"))


def feature_profile(raw: DataFrame, columns=("rank",) + tuple(STATS)) -> DataFrame:
    """Counts, nulls, range, mean and sample spread of the label and features,
    all from one aggregation pass, then one row per column."""
    aggs = []
    for c in columns:
        aggs += [F.count(c).alias(f"{c}__non_null"),
                 F.count(F.when(F.col(c).isNull(), 1)).alias(f"{c}__nulls"),
                 F.min(c).alias(f"{c}__min"), F.max(c).alias(f"{c}__max"),
                 F.avg(c).alias(f"{c}__mean"),
                 F.when(F.count(c) > 1, F.stddev_samp(c)).alias(f"{c}__stddev")]
    wide = raw.agg(*aggs)
    stack_args = ", ".join(
        f"'{c}', `{c}__non_null`, `{c}__nulls`, `{c}__min`, `{c}__max`, `{c}__mean`, `{c}__stddev`"
        for c in columns)
    return wide.selectExpr(
        f"stack({len(columns)}, {stack_args}) AS "
        "(`column`, non_null, nulls, min_value, max_value, mean, stddev)")


def reconcile(feed_tables: DataFrame, history: DataFrame, clubs: DataFrame) -> tuple[DataFrame, DataFrame]:
    """Compare the history with the feed's final tables, club by club.

    ``feed_tables`` holds the rows of one final table per league-season; other
    league-seasons are not compared. ``differences`` names the values that the
    feed has and some history line of the club lacks or has otherwise. Also
    returns the names of either side that match no club of their league, or
    several.
    """
    key = ["league_id", "season", "club_id"]
    values = ["rank", *STATS]
    finals = feed_tables.select("league_id", "season", "fetch_id").distinct()
    feed = with_club(feed_tables, clubs)
    lines = with_club(distinct_history(history).join(finals, ["league_id", "season"]), clubs)
    sides = [side.filter("club_id is null").select(F.lit(name).alias("side"), "league_id", "season", "name").distinct()
             for name, side in (("feed", feed), ("history", lines))]
    landed = feed.filter("club_id is not null").groupBy(*key).agg(F.min_by(F.struct(*values), "position").alias("feed"))
    known = (lines.filter("club_id is not null").groupBy(*key)
             .agg(F.count(F.lit(1)).alias("history_lines"), *[F.collect_set(F.struct(c)).alias(c) for c in values]))

    def differs(c: str):
        landed_value = F.col(f"feed.{c}")
        return F.when(landed_value.isNotNull() & F.exists(c, lambda line: ~line[c].eqNullSafe(landed_value)), F.lit(c))

    both = (landed.join(known, key, "full").join(finals, ["league_id", "season"])
            .withColumn("differences", F.coalesce(F.array_compact(F.array(*map(differs, values))), F.array().cast("array<string>"))))
    status = (F.when(F.col("history_lines").isNull(), "only_feed").when(F.col("feed").isNull(), "only_history")
              .when(F.size("differences") > 0, "differs").otherwise("same"))
    return (both.select(*key, "fetch_id", status.alias("status"), F.coalesce("history_lines", F.lit(0)).alias("history_lines"), "differences"),
            sides[0].unionByName(sides[1]))


def similar_seasons(standings: DataFrame, history: DataFrame, places: int = 5) -> DataFrame:
    """For each current standing, the earlier club-seasons of its league that
    were most like it, game for game, and where those clubs finished.

    Standings and lines without games or with a missing value are left out.
    Ties go to the later season, then the name, then the better rank.
    """
    games = F.col("win") + F.col("draw") + F.col("lose")

    def profiled(rows: DataFrame) -> DataFrame:
        for c in STATS:
            rows = rows.filter(F.col(c).isNotNull())
        return rows.filter(games > 0).withColumn("profile", F.array(*[F.col(c) / games for c in STATS]))

    past = profiled(distinct_history(history)).select(
        "league_id", F.col("season").alias("past_season"), F.col("name").alias("past_name"),
        F.col("rank").alias("past_rank"), F.col("profile").alias("past_profile"))
    squares = F.zip_with("profile", "past_profile", lambda a, b: (a - b) * (a - b))
    distance = F.round(F.sqrt(F.aggregate(squares, F.lit(0.0), lambda total, square: total + square)), 9)
    nearest = Window.partitionBy("league_id", "season", "position").orderBy(
        "distance", F.col("past_season").desc(), F.col("past_name").asc_nulls_last(), F.col("past_rank").asc_nulls_last())
    return (profiled(standings).select("league_id", "season", "position", "name", "profile")
            .join(past, "league_id").filter("past_season < season").withColumn("distance", distance)
            .withColumn("place", F.row_number().over(nearest)).filter(F.col("place") <= places)
            .select("league_id", "season", "position", "place", "name", "past_season", "past_name", "past_rank", "distance"))
