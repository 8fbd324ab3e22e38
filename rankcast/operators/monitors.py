"""Traffic and usage monitors over topic records and chat requests.

Each monitor is a grouped aggregation with map-side partial aggregation; the
ones that have a streaming form (see :mod:`rankcast.streaming`) use only
aggregates Structured Streaming can keep in state.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from rankcast.functions.columns import (default_league, seconds_between,
                                        trim_ws, utc_date, utc_hour)


def late_events(flat: DataFrame, late_seconds: float = 3600.0) -> DataFrame:
    """Per league and UTC day of arrival: records, records later than
    ``late_seconds`` after their ingest stamp, and the largest lag."""
    lagged = (flat.filter(F.col("received_at").isNotNull())
              .select("league_id", utc_date("msg_time").alias("day"),
                      seconds_between("msg_time", "received_at").alias("lag")))
    return lagged.groupBy("league_id", "day").agg(
        F.count(F.lit(1)).alias("records"),
        F.count(F.when(F.col("lag") > late_seconds, 1)).alias("late_records"),
        F.max("lag").alias("max_lag_seconds"))


def events_per_hour(flat: DataFrame) -> DataFrame:
    """Records and distinct club names per league and UTC hour of arrival."""
    return (flat.select(utc_hour("msg_time").alias("window_start"), "league_id", "name")
            .groupBy("window_start", "league_id")
            .agg(F.count(F.lit(1)).alias("records"),
                 F.count_distinct("name").alias("clubs")))


def league_load(flat: DataFrame) -> DataFrame:
    """Each league's share of records and its rank by volume.

    The ranking window runs over the per-league counts, one row per league,
    so its single partition holds only that small table.
    """
    counts = flat.groupBy("league_id").agg(F.count(F.lit(1)).alias("records"))
    everything = Window.partitionBy()
    order = Window.orderBy(F.col("records").desc(), F.col("league_id").asc_nulls_last())
    return counts.select(
        "league_id", "records",
        (F.col("records") / F.sum("records").over(everything)).alias("share"),
        F.row_number().over(order).cast("int").alias("load_rank"))


def dedup_replays(records: DataFrame, keep_digest: bool = False) -> DataFrame:
    """One row per distinct value: its first record by time, partition and
    offset, the number of copies, and the last arrival. Values are compared by their
    SHA-256, so whole payloads are not shuffled; ``keep_digest`` keeps it as
    the row's key."""
    first = F.min(F.struct("msg_time", "msg_partition", "msg_offset"))
    return (records.filter(F.col("value").isNotNull())
            .groupBy(F.sha2(F.col("value").cast("binary"), 256).alias("digest"))
            .agg(first.alias("first"), F.count(F.lit(1)).alias("copies"),
                 F.max("msg_time").alias("last_time"))
            .select(*(["digest"] if keep_digest else []),
                    F.col("first.msg_partition").alias("msg_partition"),
                    F.col("first.msg_offset").alias("msg_offset"),
                    F.col("first.msg_time").alias("msg_time"), "copies", "last_time"))


def distinct_clubs_estimate(flat: DataFrame, rsd: float = 0.01) -> DataFrame:
    """Exact records and a HyperLogLog++ estimate of distinct names per league.

    Each league's sketch sees only its own names, so other leagues' traffic
    cannot move its estimate.
    """
    return (flat.filter(F.col("league_id").isNotNull() & F.col("name").isNotNull())
            .groupBy("league_id")
            .agg(F.count(F.lit(1)).alias("records"),
                 F.approx_count_distinct("name", rsd).alias("approx_names")))


def latest_prediction(scored: DataFrame) -> DataFrame:
    """Per league, season and club: the latest scored row (by receipt time
    with nulls first, then arrival, partition and offset) and the row count."""
    keyed = scored.filter(F.col("league_id").isNotNull() & F.col("season").isNotNull()
                          & F.col("name").isNotNull())
    last = F.max(F.struct("received_at", "msg_time", "msg_partition", "msg_offset", "rank",
                          "predicted_rank"))
    return (keyed.groupBy("league_id", "season", "name")
            .agg(last.alias("last"), F.count(F.lit(1)).alias("records"))
            .select("league_id", "season", "name",
                    F.col("last.msg_partition").alias("msg_partition"),
                    F.col("last.msg_offset").alias("msg_offset"),
                    F.col("last.received_at").alias("received_at"),
                    F.col("last.rank").alias("rank"),
                    F.col("last.predicted_rank").alias("predicted_rank"),
                    "records"))


def request_volume(requests: DataFrame) -> DataFrame:
    """Distinct requests and chats per UTC day and command (as given)."""
    return (requests.dropDuplicates(["request_id"])
            .select(utc_date("received_at").alias("day"), "command", "request_id", "chat_id")
            .groupBy("day", "command")
            .agg(F.count("request_id").alias("requests"),
                 F.count_distinct("chat_id").alias("chats")))


def chat_sessions(requests: DataFrame, gap_minutes: int = 30, bin_minutes: int = 60) -> DataFrame:
    """Sessions of each chat: a new one starts at a chat's first request and
    after every silence of ``gap_minutes`` or more.

    One chat can send a large share of all requests, so ordering is split by
    (chat, time bin of ``bin_minutes``). Within a bin a window finds each
    request's predecessor and counts the session starts inside the bin. A
    per-(chat, bin) summary (first and last time, starts inside the bin)
    decides whether the bin's first request continues the previous bin's
    session and numbers sessions across bins; it has one row per active
    chat-bin. Joining it back on the window's own partitioning keys reuses
    that partitioning, and the final grouping by (chat, session) aggregates
    map-side.
    """
    gap = gap_minutes * 60_000_000
    bin_micros = bin_minutes * 60_000_000
    rows = (requests.dropDuplicates(["request_id"])
            .select("chat_id", "request_id", "command", "received_at",
                    F.unix_micros("received_at").alias("t"))
            .withColumn("time_bin", F.floor(F.col("t") / F.lit(bin_micros)).cast("bigint")))
    in_bin = Window.partitionBy("chat_id", "time_bin").orderBy("t", "request_id")
    prev = F.lag("t").over(in_bin)
    rows = rows.withColumn("inner_start",
                           (prev.isNotNull() & (F.col("t") - prev >= gap)).cast("int"))
    rows = rows.withColumn("inner_starts", F.sum("inner_start").over(
        in_bin.rowsBetween(Window.unboundedPreceding, Window.currentRow)))
    bins = rows.groupBy("chat_id", "time_bin").agg(
        F.min("t").alias("first_t"), F.max("t").alias("last_t"),
        F.sum("inner_start").alias("inner"))
    chat_bins = Window.partitionBy("chat_id").orderBy("time_bin")
    prev_last = F.lag("last_t").over(chat_bins)
    bins = bins.withColumn(
        "first_starts", (prev_last.isNull() | (F.col("first_t") - prev_last >= gap)).cast("int"))
    bins = bins.withColumn("offset", F.coalesce(F.sum(F.col("first_starts") + F.col("inner")).over(
        chat_bins.rowsBetween(Window.unboundedPreceding, -1)), F.lit(0)))
    numbered = rows.join(bins.select("chat_id", "time_bin", "offset", "first_starts"),
                         ["chat_id", "time_bin"])
    numbered = numbered.withColumn(
        "session_no", F.col("offset") + F.col("first_starts") + F.col("inner_starts"))
    return (numbered.groupBy("chat_id", "session_no")
            .agg(F.min("received_at").alias("session_start"),
                 F.max("received_at").alias("session_end"),
                 F.count(F.lit(1)).alias("requests"),
                 F.array_sort(F.collect_set("command")).alias("commands"))
            .select("chat_id", "session_start", "session_end", "requests", "commands"))


def top_requested_clubs(requests: DataFrame, report_share: float = 0.02,
                        default_league_id: int = 135) -> DataFrame:
    """Clubs of predict requests whose share of requests is at least
    ``report_share``.

    Counts come from one grouped pass with map-side partial counts; they are
    exact, which meets any error allowance. The total is a subquery over the
    same counts, so their shuffle serves both.
    """
    asks = (requests.filter((F.col("command") == "predict") & F.col("club_name").isNotNull())
            .dropDuplicates(["request_id"])
            .select(default_league("league_id", default_league_id).alias("league_id"),
                    trim_ws("club_name").alias("name")))
    counts = asks.groupBy("league_id", "name").agg(F.count(F.lit(1)).alias("approx_requests"))
    total = counts.agg(F.sum("approx_requests")).scalar()
    return counts.filter(F.col("approx_requests") >= F.lit(report_share) * total)
