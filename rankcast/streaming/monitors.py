"""Streaming forms of the monitors and keyed tables.

Each is a streaming aggregation whose state lives in the checkpoint, so the
result equals the batch job on everything consumed so far, late records
included. The aggregates are ones Structured Streaming can keep in state:
counts, sets, ``max`` over structs, and session windows.

Keyed results are written in update mode as a changelog: each micro-batch
appends only the keys it changed, under its batch id, and reading takes
the latest row per key. A batch's cost follows its own input, not the size of
the result, and a batch replayed after a failure appends rows identical to
the first attempt's, which the read resolves to the same answer.
:func:`compact` gathers a long changelog into one snapshot that later reads
start from. Standing versions need no state: each batch appends its rows once
and the versions are derived when they are read. Session windows have no
update mode, so sessions are written as complete snapshots.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from rankcast.functions.columns import utc_date, utc_hour
from rankcast.operators import events as E
from rankcast.operators import feed as FD
from rankcast.operators import model as M
from rankcast.operators import monitors as MO
from rankcast.operators.standings import CURRENT_COLUMNS, mergeable_rows
from rankcast.operators.standings import standing_versions as versions_of
from rankcast.sources.sinks import write_predictions_stream
from rankcast.sources.streams import read_stream


def snapshot_stream(df: DataFrame, path: str, checkpoint: str,
                    available_now: bool = True) -> StreamingQuery:
    """Run a streaming aggregation in complete mode, rewriting ``path`` with
    the full result after each micro-batch. A batch replayed after a failure
    rewrites the same snapshot, so the output is exactly the state."""
    def write(batch: DataFrame, batch_id: int) -> None:
        batch.write.mode("overwrite").parquet(path)

    writer = (df.writeStream.outputMode("complete").option("checkpointLocation", checkpoint)
              .foreachBatch(write))
    writer = writer.trigger(availableNow=True) if available_now else writer
    return writer.start()


def changelog_stream(df: DataFrame, path: str, checkpoint: str,
                     available_now: bool = True) -> StreamingQuery:
    """Run a keyed streaming aggregation in update mode, appending the
    changed rows of each micro-batch under its ``batch_id``."""
    def write(batch: DataFrame, batch_id: int) -> None:
        batch.write.mode("append").parquet(f"{path}/snapshot=0/batch_id={batch_id}")

    writer = (df.writeStream.outputMode("update").option("checkpointLocation", checkpoint)
              .foreachBatch(write))
    writer = writer.trigger(availableNow=True) if available_now else writer
    return writer.start()


def changes_since_snapshot(changelog: DataFrame) -> DataFrame:
    """The last snapshot of a changelog and the changes after it; older files are not read."""
    newest = changelog.filter("snapshot = 1").agg(F.max("batch_id")).first()[0]
    if newest is None:
        return changelog
    return changelog.filter((F.col("batch_id") > newest) | ((F.col("snapshot") == 1) & (F.col("batch_id") == newest)))


def compact(spark: SparkSession, kind: str, out_dir: str) -> None:
    """Write the current row of every key of a monitor's changelog as one
    snapshot. The stream may go on meanwhile; nothing is deleted."""
    changes = changes_since_snapshot(spark.read.parquet(f"{out_dir}/changes"))
    last = changes.agg(F.max("batch_id")).first()[0]
    if last is not None:
        (latest_rows(changes.filter(F.col("batch_id") <= last), CHANGELOG_KEYS[kind])
         .write.mode("append").parquet(f"{out_dir}/changes/snapshot=1/batch_id={last}"))


def latest_rows(changelog: DataFrame, keys: list[str]) -> DataFrame:
    """The current row of every key of a changelog."""
    values = [c for c in changelog.columns if c not in keys and c not in ("batch_id", "snapshot")]
    return (changelog.groupBy(*keys)
            .agg(F.max_by(F.struct(*values), "batch_id").alias("row"))
            .select(*keys, *[F.col(f"row.{c}").alias(c) for c in values]))


def events_per_hour(flat: DataFrame) -> DataFrame:
    return (flat.select(utc_hour("msg_time").alias("window_start"), "league_id", "name")
            .groupBy("window_start", "league_id")
            .agg(F.count(F.lit(1)).alias("records"),
                 F.size(F.collect_set("name")).cast("bigint").alias("clubs")))


def request_volume(requests: DataFrame) -> DataFrame:
    return (requests.dropDuplicates(["request_id"])
            .select(utc_date("received_at").alias("day"), "command", "chat_id")
            .groupBy("day", "command")
            .agg(F.count(F.lit(1)).alias("requests"),
                 F.size(F.collect_set("chat_id")).cast("bigint").alias("chats")))


def chat_sessions(requests: DataFrame, gap: str = "30 minutes") -> DataFrame:
    """Session windows per chat; a silence of ``gap`` or more starts a new one."""
    return (requests.dropDuplicates(["request_id"])
            .groupBy("chat_id", F.session_window("received_at", gap))
            .agg(F.min("received_at").alias("session_start"),
                 F.max("received_at").alias("session_end"),
                 F.count(F.lit(1)).alias("requests"),
                 F.array_sort(F.collect_set("command")).alias("commands"))
            .select("chat_id", "session_start", "session_end", "requests", "commands"))


def current_standings(rows: DataFrame) -> DataFrame:
    """Keyed current standings: per club the row of the latest fetch."""
    latest = F.max(F.struct("received_at", "fetch_id", (-F.col("position")).alias("order_hint"),
                            *[F.col(c) for c in CURRENT_COLUMNS if c not in
                              ("league_id", "season", "name", "fetch_id", "received_at")]))
    return (mergeable_rows(rows).groupBy("league_id", "season", "name")
            .agg(latest.alias("row"))
            .select("league_id", "season", "name", "row.fetch_id", "row.received_at",
                    *[f"row.{c}" for c in CURRENT_COLUMNS[5:]]))


# Key columns of each monitor written as a changelog.
CHANGELOG_KEYS = {
    "events_per_league_hour": ["window_start", "league_id"],
    "dedup_replayed_events": ["digest"],
    "latest_prediction_per_club": ["league_id", "season", "name"],
    "request_volume_by_day": ["day", "command"],
    "upsert_current_standings": ["league_id", "season", "name"],
}


def monitor_frame(spark: SparkSession, kind: str, source: str,
                  model: M.RankModel | None = None,
                  min_partitions: int | None = None) -> DataFrame:
    """The streaming aggregation of one monitor over ``source``."""
    if kind == "events_per_league_hour":
        return events_per_hour(E.flatten_events(
            read_stream(spark, "standing_events", source, min_partitions=min_partitions)))
    if kind == "dedup_replayed_events":
        return MO.dedup_replays(read_stream(spark, "standing_events", source), keep_digest=True)
    if kind == "latest_prediction_per_club":
        records = read_stream(spark, "standing_events", source, min_partitions=min_partitions)
        scored = M.score(E.scorable_events(records), model, raw=None)
        return MO.latest_prediction(scored)
    if kind == "request_volume_by_day":
        return request_volume(read_stream(spark, "chat_requests", source))
    if kind == "chat_sessions":
        return chat_sessions(read_stream(spark, "chat_requests", source))
    if kind == "upsert_current_standings":
        return current_standings(FD.standing_rows(
            read_stream(spark, "feed_fetches", source, min_partitions=min_partitions)))
    if kind == "standing_versions":
        return mergeable_rows(FD.standing_rows(
            read_stream(spark, "feed_fetches", source, min_partitions=min_partitions)))
    raise ValueError(f"unknown monitor {kind}")


def run_monitor(spark: SparkSession, kind: str, source: str, out_dir: str,
                model: M.RankModel | None = None, available_now: bool = True,
                min_partitions: int | None = None) -> StreamingQuery:
    """Start one streaming monitor over ``source``, writing under ``out_dir``
    (``changes`` or ``result``) with its state in ``out_dir/_checkpoint``."""
    df = monitor_frame(spark, kind, source, model, min_partitions)
    if kind == "standing_versions":
        return write_predictions_stream(df, f"{out_dir}/rows", f"{out_dir}/_checkpoint", available_now=available_now)
    if kind in CHANGELOG_KEYS:
        return changelog_stream(df, f"{out_dir}/changes", f"{out_dir}/_checkpoint", available_now)
    return snapshot_stream(df, f"{out_dir}/result", f"{out_dir}/_checkpoint", available_now)


def monitor_result(spark: SparkSession, kind: str, out_dir: str) -> DataFrame:
    """The current result of a monitor that wrote ``out_dir``."""
    if kind in CHANGELOG_KEYS:
        current = latest_rows(changes_since_snapshot(spark.read.parquet(f"{out_dir}/changes")), CHANGELOG_KEYS[kind])
        return current.drop("value") if kind == "dedup_replayed_events" else current
    if kind == "standing_versions":
        return versions_of(spark.read.parquet(f"{out_dir}/rows"))
    return spark.read.parquet(f"{out_dir}/result")


def latest_prediction_per_club(spark: SparkSession, data_dir: str, out_dir: str | None = None,
                               source: str | None = None) -> DataFrame:
    """Latest real prediction per league, season and club, kept as streaming
    state over the topic; a later run on the same ``out_dir`` resumes from
    the checkpointed state and folds in only new records."""
    from rankcast.plans.common import output_dir, rank_fit
    from rankcast.sources.tables import table_path
    out = output_dir(spark, "latest-prediction", out_dir)
    run_monitor(spark, "latest_prediction_per_club", source or table_path(data_dir, "standing_events"),
                out, rank_fit(spark, data_dir).model).awaitTermination()
    return monitor_result(spark, "latest_prediction_per_club", out)


def upsert_current_standings(spark: SparkSession, data_dir: str, out_dir: str | None = None,
                             source: str | None = None) -> DataFrame:
    """Current standings keyed by league, season and club, merged as landed
    fetches arrive; the keyed state lives in the checkpoint, so re-running on
    the same input changes nothing."""
    from rankcast.plans.common import output_dir
    from rankcast.sources.tables import table_path
    out = output_dir(spark, "current-standings", out_dir)
    run_monitor(spark, "upsert_current_standings", source or table_path(data_dir, "feed_fetches"),
                out).awaitTermination()
    return monitor_result(spark, "upsert_current_standings", out)


def standing_versions(spark: SparkSession, data_dir: str, out_dir: str | None = None,
                      source: str | None = None) -> DataFrame:
    """Versions of each club's standing within a season, as landed fetches
    arrive: a changed row closes the version before it, however late it lands."""
    from rankcast.plans.common import output_dir
    from rankcast.sources.tables import table_path
    out = output_dir(spark, "standing-versions", out_dir)
    run_monitor(spark, "standing_versions", source or table_path(data_dir, "feed_fetches"),
                out).awaitTermination()
    return monitor_result(spark, "standing_versions", out)
