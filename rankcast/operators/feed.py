"""Landed feed documents to one standing row per club entry.

A landing record holds one whole document received over HTTP. Only ``POST``
records are kept (case matters). The body is parsed once into a VARIANT; the
three nested arrays ``response``, ``league.standings`` and the group's entries
are unnested inside the row by higher-order functions into one array of
entries with their 1-based positions, exploded once, and each entry becomes a
flat row with strictly typed counts. Fields the events do not carry (team ids,
logos, form, home and away splits, ...) are simply never read.

Every function is a projection or an explode, so the same code serves the batch
backfill and the streaming ingest, and each record is handled on its own:
arrival order cannot change a value.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from rankcast.functions import json as J
from rankcast.functions.columns import (evaluate_once, parse_utc_text, season_from_text,
                                        utc_date, utc_text)

STANDING_COLUMNS = ["fetch_id", "group_no", "position", "received_at", "league_id", "season",
                    "name", "rank", "points", "played", "win", "draw", "lose", "goals_for",
                    "goals_against"]

STATUSES = ("not_post", "invalid_json", "api_error", "empty_response", "ok")


def keep_posts(df: DataFrame) -> DataFrame:
    """Records whose HTTP method is exactly ``POST``; null is dropped."""
    return df.filter(F.col("method") == F.lit("POST"))


def with_document(df: DataFrame, body: str = "body") -> DataFrame:
    """Add ``doc``, the parsed body (null for text that is not valid JSON)."""
    return df.withColumn("doc", J.parse(F.col(body)))


def api_error(doc: Column) -> Column:
    """``errors`` is a non-empty object or a non-empty array."""
    return ((F.coalesce(J.json_object_size(doc, "$.errors"), F.lit(0)) > 0)
            | (F.coalesce(J.json_array_size(doc, "$.errors"), F.lit(0)) > 0))


def empty_response(doc: Column) -> Column:
    """``response`` is missing, JSON null or an empty array."""
    kind = J.kind(doc, "$.response")
    return (kind.isNull() | (kind == F.lit("VOID"))
            | (F.coalesce(J.json_array_size(doc, "$.response"), F.lit(-1)) == 0))


def fetch_status(method: Column, doc: Column) -> Column:
    """The first outcome that applies to a landing record, in the order of
    :data:`STATUSES`. ``doc`` must be the parsed body."""
    return (F.when(F.coalesce(method != F.lit("POST"), F.lit(True)), F.lit("not_post"))
            .when(doc.isNull(), F.lit("invalid_json"))
            .when(api_error(doc), F.lit("api_error"))
            .when(empty_response(doc), F.lit("empty_response"))
            .otherwise(F.lit("ok")))


def received_time(c: Column | str = "received_at") -> Column:
    """Landing time text as UTC: ``...T..:..:...fffZ`` or ``YYYY-MM-DD HH:MM:SS``."""
    return parse_utc_text(c, allow_plain=True)


def standing_rows(fetches: DataFrame) -> DataFrame:
    """Feed landing records to flat standing rows (POST records only): one
    row per non-null entry of each group of each response element."""
    return (ingest_log(fetches).filter(F.col("kind") == F.lit("standing"))
            .select(*STANDING_COLUMNS))


def feed_rejects(fetches: DataFrame) -> DataFrame:
    """POST records that yield nothing usable, with the reason: ``invalid_json``,
    ``api_error`` or ``empty_response``. Records with other methods are
    dropped, not quarantined."""
    docs = with_document(keep_posts(fetches))
    classified = evaluate_once(
        docs, F.col("fetch_id"), received_time("received_at").alias("received_at"),
        F.col("url"), fetch_status(F.col("method"), F.col("doc")).alias("reason"), F.col("body"))
    return classified.filter(F.col("reason") != F.lit("ok"))


def quality_report(fetches: DataFrame) -> DataFrame:
    """Records per UTC day of receipt and outcome; an unparsable time is a null day."""
    docs = with_document(fetches.select("method", "received_at", "body"))
    return (docs.select(utc_date(received_time("received_at")).alias("day"),
                        fetch_status(F.col("method"), F.col("doc")).alias("status"))
            .groupBy("day", "status")
            .agg(F.count(F.lit(1)).alias("records")))


def error_summary(fetches: DataFrame) -> DataFrame:
    """Per field of a non-empty ``errors`` object: records, distinct messages,
    first and last receipt time."""
    docs = with_document(keep_posts(fetches.select("method", "received_at", "body")))
    errors = F.try_variant_get(F.col("doc"), "$.errors", "map<string,variant>")
    parsed = evaluate_once(docs, received_time("received_at").alias("received_at"),
                           errors.alias("errors"))
    fields = (parsed.filter(F.coalesce(F.size("errors"), F.lit(0)) > 0)
              .select("received_at", F.explode("errors").alias("error_field", "message")))
    return (fields.select("error_field", "received_at",
                          F.to_json(F.col("message")).alias("message_json"),
                          F.try_variant_get(F.col("message"), "$", "string").alias("message"))
            .groupBy("error_field")
            .agg(F.count(F.lit(1)).alias("records"),
                 F.count_distinct(F.coalesce("message", "message_json")).alias("messages"),
                 F.min("received_at").alias("first_at"),
                 F.max("received_at").alias("last_at")))


ITEMS_DDL = "array<struct<league_id:bigint,group_no:int,position:int,entry:variant>>"


def entry_items(doc: Column) -> Column:
    """Every entry of every group of every response element as one array of
    ``(league_id, group_no, position, entry)``, built with higher-order
    functions inside the row, so a document is unnested without repeating it
    per entry. Groups are numbered through the document, from one response
    element to the next. Missing or non-array levels contribute nothing."""
    no_items = F.array().cast(ITEMS_DDL)
    no_variants = F.array().cast("array<variant>")
    no_groups = F.array().cast("array<struct<league_id:bigint,entries:variant>>")

    def groups_of(resp: Column) -> Column:
        league = J.json_int(resp, "$.league.id", "bigint")
        return F.transform(J.json_array(resp, "$.league.standings"),
                           lambda grp: F.struct(league.alias("league_id"), grp.alias("entries")))

    responses = F.coalesce(J.json_array(doc, "$.response"), no_variants)
    groups = F.flatten(F.transform(responses, lambda resp: F.coalesce(groups_of(resp), no_groups)))
    return F.flatten(F.transform(groups, lambda grp, g: F.coalesce(
        F.transform(J.json_array(grp["entries"], "$"), lambda e, p: F.struct(
            grp["league_id"].alias("league_id"), (g + 1).cast("int").alias("group_no"),
            (p + 1).cast("int").alias("position"), e.alias("entry"))),
        no_items)))


def ingest_log(fetches: DataFrame) -> DataFrame:
    """Every POST record parsed once, as one table of two kinds of rows.

    ``kind`` is ``standing`` for each non-null club entry (the columns of
    :func:`standing_rows`) and ``rejected`` for each document quarantined by
    :func:`feed_rejects` (with ``reason``, ``url`` and ``body``). Writing this
    one frame, partitioned by ``kind``, gives both outputs of the ingest from
    a single parse per document, in batch and in a stream.
    """
    docs = with_document(keep_posts(
        fetches.select("fetch_id", "method", "received_at", "url", "body")))
    status = fetch_status(F.col("method"), F.col("doc"))
    heads = evaluate_once(
        docs, F.col("fetch_id"), received_time("received_at").alias("received_at"),
        season_from_text(J.json_text(F.col("doc"), "$.parameters.season")).alias("season"),
        F.when(status != F.lit("ok"), status).alias("reason"), F.col("url"), F.col("body"),
        entry_items(F.col("doc")).alias("items"))
    marker = F.array(F.struct(F.lit(None).cast("bigint").alias("league_id"),
                              F.lit(None).cast("int").alias("group_no"),
                              F.lit(None).cast("int").alias("position"),
                              F.lit(None).cast("variant").alias("entry")))
    items = F.concat(F.col("items"), F.when(F.col("reason").isNotNull(), marker)
                     .otherwise(F.array().cast(ITEMS_DDL)))
    exploded = heads.select("fetch_id", "received_at", "season", "reason", "url", "body",
                            F.explode(items).alias("it"))
    is_reject = F.col("it.position").isNull()
    kept = exploded.filter(is_reject | (F.col("it.entry").isNotNull()
                                        & ~J.is_json_null(F.col("it.entry"))))
    typed = kept.withColumn("st", J.as_struct(F.col("it.entry"), J.STANDING_DDL))
    return typed.select(
        F.when(is_reject, F.lit("rejected")).otherwise(F.lit("standing")).alias("kind"),
        "fetch_id",
        F.col("it.group_no").alias("group_no"),
        F.col("it.position").alias("position"),
        "received_at",
        F.col("it.league_id").alias("league_id"),
        F.when(~is_reject, F.col("season")).alias("season"),
        *J.standing_fields("st"),
        F.when(is_reject, F.col("reason")).alias("reason"),
        F.when(is_reject, F.col("url")).alias("url"),
        F.when(is_reject, F.col("body")).alias("body"))


def to_event_json(rows: DataFrame) -> DataFrame:
    """Encode flat standing rows as topic events, one JSON document per row,
    in the shape the scoring stream reads: season, ``@timestamp``, and the
    league, team and ``all`` blocks of one standing. ``key`` names the entry
    that the event was made from, so that a copy can be told from a new one."""
    stamp = utc_text("received_at")
    event = F.struct(
        F.struct(F.col("season").cast("string").alias("season")).alias("parameters"),
        stamp.alias("@timestamp"),
        F.struct("fetch_id", "group_no", "position").alias("key"),
        F.struct(F.struct(
            F.col("league_id").alias("id"),
            F.struct(
                F.col("rank"),
                F.struct(F.col("name")).alias("team"),
                F.col("points"),
                F.struct("played", "win", "lose", "draw",
                         F.struct(F.col("goals_against").alias("against"),
                                  F.col("goals_for").alias("for")).alias("goals")).alias("all"),
            ).alias("standings")).alias("league")).alias("response"))
    return rows.select("fetch_id", "group_no", "position",
                       F.to_json(event, {"ignoreNullFields": "false"}).alias("value"))
