"""Jobs over landed feed documents."""

from __future__ import annotations

import time

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from rankcast.operators import alerts as AL
from rankcast.operators import feed as FD
from rankcast.operators import model as M
from rankcast.operators import race as RA
from rankcast.operators import requests as R
from rankcast.operators import standings as S
from rankcast.plans.common import append_run, materialize, output_dir, rank_model, table
from rankcast.session import checkpoint_root
from rankcast.sources import fetch as FT
from rankcast.sources.sinks import INDEX_DDL, append_to_index, index_rows, read_index, write_events, write_table

ANALYZE_COLUMNS = ["request_id", "league_id", "season", "fetch_id", "position", "name", "rank",
                   "predicted_rank", "goals_for", "goals_against", "win", "draw", "lose"]


def standing_rows(spark: SparkSession, data_dir: str) -> DataFrame:
    return FD.standing_rows(table(spark, data_dir, "feed_fetches"))


def ingest_standings_feed(spark: SparkSession, data_dir: str,
                          out_dir: str | None = None) -> DataFrame:
    """Unnest POST documents into one row per club entry and quarantine
    invalid, error and empty documents, from one parse per document: both go
    to one log. The rows are then published as one JSON
    event each into an events folder. Returns the rows as written; what earlier
    runs wrote to the same folder stays as it is."""
    out = output_dir(spark, "ingest", out_dir)
    log = append_run(FD.ingest_log(table(spark, data_dir, "feed_fetches")), f"{out}/log")
    rows = log.filter(F.col("kind") == "standing").select(*FD.STANDING_COLUMNS)
    write_events(FD.to_event_json(rows), "text", path=f"{out}/events")
    return rows


def ingest_rejects(spark: SparkSession, out_dir: str) -> DataFrame:
    """Documents quarantined by an ingest run that wrote ``out_dir``."""
    log = spark.read.parquet(f"{out_dir}/log")
    return log.filter(F.col("kind") == "rejected").select(
        "fetch_id", "received_at", "url", "reason", "body")


def feed_quality_report(spark: SparkSession, data_dir: str) -> DataFrame:
    return FD.quality_report(table(spark, data_dir, "feed_fetches"))


def api_error_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    return FD.error_summary(table(spark, data_dir, "feed_fetches"))


def fetch_freshness(spark: SparkSession, data_dir: str) -> DataFrame:
    return S.freshness(standing_rows(spark, data_dir))


def backfill_feed_predictions(spark: SparkSession, data_dir: str,
                              out_dir: str | None = None) -> DataFrame:
    """Score every complete club entry of every landed document and write the
    predictions partitioned by league and season."""
    model = rank_model(spark, data_dir)
    rows = standing_rows(spark, data_dir).filter(
        F.col("name").isNotNull() & M.complete(M.FEATURES, None))
    scored = M.score(rows, model).select(
        "fetch_id", "group_no", "position", "received_at", "league_id", "season", "name",
        "rank", "raw_prediction", "predicted_rank")
    out = output_dir(spark, "backfill", out_dir)
    write_table(scored, out, partition_by=("league_id", "season"))
    return spark.read.schema(scored.schema).parquet(out).select(*scored.columns)


def analyze(requests: DataFrame, fetches: DataFrame | None, model: M.RankModel,
            rows: DataFrame | None = None) -> DataFrame:
    """Answer analyze requests from the latest standings landed by each
    request's time: every complete club of that fetch's first group, with
    actual and clamped predicted rank. ``rows`` may pass already parsed
    standing rows in place of ``fetches``."""
    rows = FD.standing_rows(fetches) if rows is None else rows
    targets = R.analyze_targets(requests)
    chosen = S.latest_fetch_as_of(targets, rows)
    table_rows = rows.filter((F.col("group_no") == 1) & F.col("name").isNotNull()
                             & M.complete(M.FEATURES, None))
    answered = chosen.join(
        table_rows.select("fetch_id", "league_id", "season", "position", "name", "rank",
                          *M.FEATURES),
        ["fetch_id", "league_id", "season"])
    return M.score(answered, model, raw=None).select(*ANALYZE_COLUMNS)


def analyze_seasons(spark: SparkSession, data_dir: str, out_dir: str | None = None) -> DataFrame:
    """Analyze requests answered, appended to the predictions sink, with
    out-of-range requests recorded as rejects."""
    requests = table(spark, data_dir, "chat_requests")
    fetches = table(spark, data_dir, "feed_fetches")
    rows = materialize(spark, FD.standing_rows(fetches))
    result = analyze(requests, fetches, rank_model(spark, data_dir), rows)
    out = output_dir(spark, "analyze", out_dir)
    rejects = R.request_rejects(requests.filter(F.col("command") == "analyze"))
    write_table(rejects, f"{out}/rejects", mode="append")
    return append_run(result, f"{out}/predictions")


def missing_standings_for_requests(spark: SparkSession, data_dir: str) -> DataFrame:
    targets = R.analyze_targets(table(spark, data_dir, "chat_requests"))
    return S.missing_for_targets(targets, standing_rows(spark, data_dir))


def upsert_current_standings(spark: SparkSession, data_dir: str) -> DataFrame:
    """The current-standings table after merging every landed fetch.

    :func:`rankcast.operators.standings.merge_current` is the merge step; the
    streaming form in :mod:`rankcast.streaming.monitors` applies it as
    fetches arrive.
    """
    return S.merge_current(None, standing_rows(spark, data_dir))


def standing_versions(spark: SparkSession, data_dir: str) -> DataFrame:
    return S.standing_versions(standing_rows(spark, data_dir))


def fetch_standings(spark: SparkSession, data_dir: str, service=None,
                    out_dir: str | None = None) -> DataFrame:
    """Fetch the standings document of every league-season that analyze
    requests need and that ``out_dir`` has not landed before; return the ledger
    of calls with the bodies.

    ``service`` answers the calls (see :mod:`rankcast.sources.fetch`); by
    default it is the REST service, called every 4 seconds by each of 4 tasks.
    """
    checkpoint_root(spark)
    return FT.fetch_missing(R.request_urls(table(spark, data_dir, "chat_requests")),
                            service or FT.call_service(FT.http_transport()),
                            f"{output_dir(spark, 'fetched', out_dir)}/calls")


FETCHED_COLUMNS = ["request_id", "league_id", "season", "name", "rank", "predicted_rank",
                   "goals_for", "goals_against", "win", "draw", "lose"]


def fetch_and_analyze(spark: SparkSession, data_dir: str, service=None,
                      out_dir: str | None = None) -> DataFrame:
    """Answer the analyze requests that no landed standings cover.

    Each missing league-season is fetched once, whatever the number of requests
    for it, and landed before it is ingested and scored. Answers go to the
    shared prediction index, as do the errors of league-seasons that the
    service has no standings for. A later run on the same ``out_dir`` fetches
    and answers only what is still open.
    """
    out = output_dir(spark, "fetch-and-analyze", out_dir)
    pending = materialize(spark, S.uncovered_targets(R.analyze_targets(table(spark, data_dir, "chat_requests")),
                                                     standing_rows(spark, data_dir)).drop("received_at"))
    url = F.concat(F.lit(R.DEFAULT_BASE_URL), F.format_string("league=%d&season=%d", "league_id", "season"))
    ledger = FT.fetch_missing(pending.select("league_id", "season", url.alias("url")),
                              service or FT.call_service(FT.http_transport()), f"{out}/calls")
    append_to_index(spark.createDataFrame([], INDEX_DDL), f"{out}/index", "fetch", -1)
    index = read_index(spark, f"{out}/index").filter("source = 'fetch'")
    unanswered = pending.join(index.select("request_id", "season"), ["request_id", "season"], "left_anti")
    latest = (ledger.groupBy("league_id", "season")
              .agg(F.max_by(F.struct("fetch_id", "method", "received_at", "url", "status", "body"), "received_at").alias("doc"))
              .select(F.col("league_id").alias("of_league"), F.col("season").alias("of_season"), "doc.*"))
    log = FD.ingest_log(latest.filter("body is not null")).withColumn("detail", F.col("body"))
    failed = latest.filter("body is null").select("fetch_id", F.lit("no_answer").alias("reason"),
                                                  F.col("status").cast("string").alias("detail"))
    rows = M.score(log, rank_model(spark, data_dir), raw=None).filter(
        F.col("reason").isNotNull() | M.complete(M.FEATURES, None)).drop("league_id", "season")
    answers = (unanswered.join(latest.select("of_league", "of_season", "fetch_id"),
                               (F.col("league_id") == F.col("of_league")) & (F.col("season") == F.col("of_season")))
               .join(rows.withColumn("entry", F.col("position")).unionByName(failed, allowMissingColumns=True), "fetch_id"))
    append_to_index(index_rows(answers, "fetch"), f"{out}/index", "fetch", time.time_ns())
    return (read_index(spark, f"{out}/index").filter("source = 'fetch' and reason is null")
            .join(pending.select("request_id", "season"), ["request_id", "season"], "left_semi").select(*FETCHED_COLUMNS))


def season_projection(spark: SparkSession, data_dir: str) -> DataFrame:
    """Projected final table of every league-season from its latest landed
    standings, with counts scaled to a full season before scoring."""
    current = S.merge_current(None, standing_rows(spark, data_dir))
    return S.season_projection(current, table(spark, data_dir, "leagues"),
                               rank_model(spark, data_dir))


def title_race_odds(spark: SparkSession, data_dir: str, out_dir: str | None = None) -> DataFrame:
    """How the race developed: each club's chances of finishing top and in the
    bottom three, as of every landed table of a running season.

    Tables with missing or negative values are listed in ``out_dir/left_out``.
    """
    tables = materialize(spark, RA.running_tables(standing_rows(spark, data_dir), table(spark, data_dir, "leagues")))
    append_run(tables.filter("not usable").select(*RA.TABLE, "clubs"), f"{output_dir(spark, 'title-race', out_dir)}/left_out")
    return RA.title_race(tables)


def club_rank_alerts(spark: SparkSession, data_dir: str, out_dir: str | None = None) -> DataFrame:
    """Alerts for chats whose clubs moved in the real table.

    Each run appends to ``out_dir/outbox`` the alerts that no earlier run
    wrote there, for the bot to send. Returns all alerts, sent ones too.
    """
    clubs = table(spark, data_dir, "clubs")
    # There are far more alerts than moves and followers, so these are kept and the alerts are not.
    moves = materialize(spark, AL.rank_moves(standing_rows(spark, data_dir), clubs))
    followers = materialize(spark, AL.followed_clubs(table(spark, data_dir, "chat_requests"), clubs))
    alerts = AL.rank_alerts(moves, followers)
    outbox = f"{output_dir(spark, 'rank-alerts', out_dir)}/outbox"
    append_run(spark.createDataFrame([], alerts.schema), outbox)
    sent = spark.read.schema(alerts.schema).parquet(outbox).select(*AL.ALERT_KEY)
    append_run(alerts.join(sent, AL.ALERT_KEY, "left_anti"), outbox)
    return alerts
