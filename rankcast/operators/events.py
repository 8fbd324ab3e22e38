"""Topic records to flat standing rows, with a reason for every record that
cannot be scored.

A record's value is UTF-8 JSON holding one club standing under
``response.league.standings``. It is decoded, checked for valid UTF-8, parsed
once into a VARIANT and read by path with strict integer typing. Records that
parse are flat rows keyed by ``(msg_partition, msg_offset)``; replays of the
same bytes are separate records and stay separate rows.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from rankcast.functions import json as J
from rankcast.functions.columns import evaluate_once, parse_utc_text, season_from_text
from rankcast.operators.model import FEATURES

EVENT_COLUMNS = ["msg_partition", "msg_offset", "msg_time", "received_at", "league_id",
                 "season", "name", "rank", "points", "played", "win", "draw", "lose",
                 "goals_for", "goals_against"]


def decode_value(df: DataFrame) -> DataFrame:
    """Add ``value_text``, the payload as text, and ``doc``, its parsed JSON
    (null for a null value, invalid UTF-8 or text that is not JSON)."""
    text = F.col("value").cast("string")
    return (df.withColumn("value_text", text)
            .withColumn("doc", F.when(F.is_valid_utf8(F.col("value_text")),
                                      J.parse(F.col("value_text")))))


# The parts of a topic record the jobs read.
EVENT_DDL = ("struct<parameters: struct<season: variant>, `@timestamp`: variant, "
             "response: struct<league: struct<id: variant, standings: variant>>>")


# The same parts of an event published by the ingest, which also names its entry.
PUBLISHED_DDL = EVENT_DDL[:-1] + ", key: struct<fetch_id: variant, group_no: variant, position: variant>>"


def with_parts(parsed: DataFrame, ddl: str = EVENT_DDL) -> DataFrame:
    """Add ``ev`` (the record's known parts) and ``st`` (the standing object,
    null when absent or not an object), each navigated once."""
    ev = J.as_struct(F.col("doc"), ddl)
    return (parsed.withColumn("ev", ev)
            .withColumn("st", J.as_struct(F.col("ev.response.league.standings"),
                                          J.STANDING_DDL)))


def has_standing() -> Column:
    """The record holds an object at ``response.league.standings``."""
    return F.col("st").isNotNull()


def flat_columns() -> list[Column]:
    return [
        parse_utc_text(J.text_of(F.col("ev.`@timestamp`")), allow_plain=False,
                       optional_millis=True).alias("received_at"),
        J.int_of(F.col("ev.response.league.id"), "bigint").alias("league_id"),
        season_from_text(J.text_of(F.col("ev.parameters.season"))).alias("season"),
        *J.standing_fields("st"),
    ]


def flatten_events(records: DataFrame) -> DataFrame:
    """One typed row per record holding a standing object; others give none."""
    parsed = with_parts(decode_value(
        records.select("msg_partition", "msg_offset", "msg_time", "value")))
    flat = evaluate_once(parsed, F.col("msg_partition"), F.col("msg_offset"),
                         F.col("msg_time"), has_standing().alias("has_standing"),
                         *flat_columns())
    return flat.filter("has_standing").select(*EVENT_COLUMNS)


def scorable(features=FEATURES) -> Column:
    """A flat row can be scored: name and every feature present."""
    cond = F.col("name").isNotNull()
    for f in features:
        cond = cond & F.col(f).isNotNull()
    return cond


def unscorable_reason() -> Column:
    """Why a parsed record cannot be scored, or null when it can."""
    return (F.when(F.col("value").isNull(), F.lit("null_value"))
            .when(~F.col("has_standing"), F.lit("invalid_json"))
            .when(~scorable(), F.lit("bad_field")))


def classify_published(events: DataFrame) -> DataFrame:
    """Every event that the ingest published, with the key of its entry
    (``fetch_id``, ``group_no``, ``position``), its flat columns and ``reason``."""
    parsed = with_parts(decode_value(events.select("value")), PUBLISHED_DDL)
    key = [J.int_of(F.col(f"ev.key.{c}"), "bigint" if c == "fetch_id" else "int").alias(c)
           for c in ("fetch_id", "group_no", "position")]
    flat = evaluate_once(parsed, F.col("value"), F.col("value_text"),
                         has_standing().alias("has_standing"), *key, *flat_columns())
    return flat.withColumn("reason", unscorable_reason())


def classify_events(records: DataFrame) -> DataFrame:
    """Every record with its flat columns and ``reason``: ``null_value``,
    ``invalid_json``, ``bad_field``, or null when it can be scored."""
    parsed = with_parts(decode_value(
        records.select("msg_partition", "msg_offset", "msg_time", "value")))
    flat = evaluate_once(parsed, F.col("msg_partition"), F.col("msg_offset"),
                         F.col("msg_time"), F.col("value"), F.col("value_text"),
                         has_standing().alias("has_standing"), *flat_columns())
    return flat.withColumn("reason", unscorable_reason())


def event_rejects(records: DataFrame) -> DataFrame:
    """Records the scoring stream skips, each with its reason and text."""
    return (classify_events(records).filter(F.col("reason").isNotNull())
            .select("msg_partition", "msg_offset", "msg_time", "reason", "value_text"))


def scorable_events(records: DataFrame) -> DataFrame:
    """Flat rows with name and all six features non-null."""
    return flatten_events(records).filter(scorable())
