"""Continuous scoring that keeps up with its surroundings.

:func:`live_feed` turns landed documents into predictions through published
events; :func:`scoring_with_refits` changes the rank model as history grows.
Every job appends to a sink by micro-batch and keeps its progress in a
checkpoint, so it can be stopped at any point and started again.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from rankcast.operators import events as E
from rankcast.operators import model as M
from rankcast.operators import refits
from rankcast.plans.common import output_dir, table
from rankcast.sources.sinks import append_batch, append_to_index, index_rows, read_batches, read_index
from rankcast.sources.streams import read_stream
from rankcast.sources.tables import table_path
from rankcast.streaming.jobs import ingest_feed_stream, publish_events_stream


def start_batches(df: DataFrame, handle, checkpoint: str, available_now: bool) -> StreamingQuery:
    """Start a stream whose micro-batches go to ``handle(batch, batch_id)``."""
    writer = df.writeStream.option("checkpointLocation", checkpoint).foreachBatch(handle)
    return (writer.trigger(availableNow=True) if available_now else writer).start()


# --- Landed documents to predictions ---------------------------------------

def stored_model(history: DataFrame, path: str) -> M.RankModel:
    """The model saved at ``path``, fitted on ``history`` and saved first if there
    is none, so that a restarted job scores with the model it began with."""
    refits.save_new_versions(history, history.limit(0).withColumn("landed_at", F.lit(None).cast("timestamp")), path, 0)
    row = refits.stored_versions(history.sparkSession, path).first()
    if row is None:
        raise ValueError("no complete training rows")
    return M.RankModel(M.FEATURES, row["intercept"], tuple(row[f"w_{f}"] for f in M.FEATURES), row["n"])


def index_events_stream(spark: SparkSession, events_dir: str, index_dir: str, checkpoint: str, model: M.RankModel,
                        available_now: bool = True) -> StreamingQuery:
    """Score published events into the shared index, unscorable ones with their reason."""
    def score(batch: DataFrame, batch_id: int) -> None:
        rows = E.classify_published(batch)
        scored = rows.withColumn("predicted_rank", F.when(F.col("reason").isNull(), M.clamp_rank(model.prediction())))
        scored = (scored.withColumn("entry", F.col("position"))
                  .withColumn("detail", F.when(F.col("reason").isNotNull(), F.col("value_text"))))
        append_to_index(index_rows(scored, "feed"), index_dir, "feed", batch_id)

    events = spark.readStream.format("text").option("maxFilesPerTrigger", 1000).load(events_dir)
    return start_batches(events, score, checkpoint, available_now)


def live_feed(spark: SparkSession, landing: str, out_dir: str, model: M.RankModel, available_now: bool = True) -> None:
    """Ingest landed documents, publish an event for each club entry, and score the events.

    The three streams share nothing but the folders between them: each has a
    checkpoint of its own, and any of them can be stopped while the others run.
    With ``available_now`` they run one after the other and stop when all input
    is used up; otherwise they are left running together.
    """
    for start in (lambda: ingest_feed_stream(spark, landing, out_dir, available_now),
                  lambda: publish_events_stream(spark, out_dir, available_now),
                  lambda: [index_events_stream(spark, f"{out_dir}/events", f"{out_dir}/index",
                                               f"{out_dir}/_checkpoints/index", model, available_now)]):
        for query in start():
            if available_now:
                query.awaitTermination()


def live_feed_predictions(spark: SparkSession, data_dir: str, out_dir: str | None = None,
                          landing: str | None = None) -> DataFrame:
    """Predictions of the shared index after a run over all landed documents."""
    out = output_dir(spark, "live-feed", out_dir)
    model = stored_model(table(spark, data_dir, "standing_history"), f"{out}/model")
    live_feed(spark, landing or table_path(data_dir, "feed_fetches"), out, model)
    return (read_index(spark, f"{out}/index").filter("source = 'feed' and reason is null")
            .select("fetch_id", "group_no", F.col("entry").cast("int").alias("position"), "received_at", "league_id",
                    "season", "name", "rank", "predicted_rank", "goals_for", "goals_against", "win", "draw", "lose"))


# --- A model that follows its history --------------------------------------

REFIT_COLUMNS = ["msg_partition", "msg_offset", "msg_time", "league_id", "season", "name", "rank",
                 "training_rows", "predicted_rank"]


def scoring_with_refits(spark: SparkSession, source: str, history: DataFrame, additions: DataFrame, out_dir: str,
                        available_now: bool = True) -> StreamingQuery:
    """Score topic records, each UTC day of arrival with the model in force at its start.

    Days are the batches: a micro-batch may hold records of several, and each
    is scored by the version of its own day. Before it scores, a micro-batch
    reads the additions that have landed, fits the versions that its days need
    and saves them under ``out_dir/models``. Saved versions stay as they are, so
    late lines and restarts change no earlier day.
    """
    def score(batch: DataFrame, batch_id: int) -> None:
        records = batch.withColumn("day", refits.utc_day("msg_time"))
        first, last = records.agg(F.min("day"), F.max("day")).first()
        if last is None:
            return
        landed = additions.filter(refits.utc_day("landed_at", later=True) <= last)
        refits.save_new_versions(history, landed, f"{out_dir}/models", last)
        rows = E.scorable_events(batch).withColumn("day", refits.utc_day("msg_time"))
        scored = refits.score_by_day(rows, refits.stored_versions(batch.sparkSession, f"{out_dir}/models"), first, last)
        append_batch(scored.select(*REFIT_COLUMNS), f"{out_dir}/predictions", batch_id)

    return start_batches(read_stream(spark, "standing_events", source), score, f"{out_dir}/_checkpoints/refits", available_now)


def streaming_rank_model_refresh(spark: SparkSession, data_dir: str, out_dir: str | None = None,
                                 source: str | None = None) -> DataFrame:
    """The topic scored by a model that is fitted again whenever history lines land."""
    out = output_dir(spark, "refits", out_dir)
    scoring_with_refits(spark, source or table_path(data_dir, "standing_events"), table(spark, data_dir, "standing_history"),
                        table(spark, data_dir, "history_additions"), out).awaitTermination()
    return read_batches(spark, f"{out}/predictions")
