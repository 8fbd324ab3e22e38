"""Continuous jobs on Structured Streaming.

Each job reads its input as a stream, applies the same operators as the batch
job, and appends to a sink whose checkpoint holds the source progress and any
operator state. The registered forms run with ``availableNow``: they consume
everything present, commit, and stop, so a later run (or a restart after a
failure) continues from the checkpoint with only unseen input. Long-running
deployments pass ``available_now=False``.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from rankcast.functions.columns import clamp_rank
from rankcast import schemas
from rankcast.operators import events as E
from rankcast.operators import feed as FD
from rankcast.operators import model as M
from rankcast.operators import requests as R
from rankcast.operators import whatif as W
from rankcast.plans.common import output_dir, rank_fit, table
from rankcast.sources.sinks import write_predictions_stream
from rankcast.sources.streams import read_stream
from rankcast.sources.tables import table_path


def _run(queries, available_now: bool) -> None:
    if available_now:
        for q in queries:
            q.awaitTermination()


def ingest_feed_stream(spark: SparkSession, landing: str, out_dir: str,
                       available_now: bool = True, fmt: str = "parquet",
                       options: dict | None = None, min_partitions: int | None = None) -> list:
    """Start the streaming ingest: every landing record parsed once into
    ``out_dir/log``, partitioned by kind (``standing`` rows and ``rejected``
    documents), with one checkpoint."""
    fetches = read_stream(spark, "feed_fetches", landing, fmt, options, min_partitions)
    return [write_predictions_stream(FD.ingest_log(fetches), f"{out_dir}/log",
                                     f"{out_dir}/_checkpoints/log",
                                     available_now=available_now, partition_by=("kind",))]


def ingested_rows(spark: SparkSession, out_dir: str) -> DataFrame:
    empty = spark.createDataFrame([], schemas.TABLES["feed_fetches"])
    log = spark.read.schema(FD.ingest_log(empty).schema).parquet(f"{out_dir}/log")
    return log.filter(F.col("kind") == "standing").select(*FD.STANDING_COLUMNS)


def publish_events_stream(spark: SparkSession, out_dir: str,
                          available_now: bool = True) -> list:
    """Publish every row that :func:`ingest_feed_stream` has committed to
    ``out_dir`` as one JSON event, a line each in ``out_dir/events``. The
    scoring stream reads that folder with ``fmt="text"``. Start the ingest
    first: it makes the log that this stream follows."""
    empty = spark.createDataFrame([], schemas.TABLES["feed_fetches"])
    log = spark.readStream.schema(FD.ingest_log(empty).schema).parquet(f"{out_dir}/log")
    events = FD.to_event_json(log.filter(F.col("kind") == "standing")).select("value")
    return [write_predictions_stream(events, f"{out_dir}/events", f"{out_dir}/_checkpoints/events",
                                     fmt="text", available_now=available_now)]


def ingest_standings_feed_stream(spark: SparkSession, data_dir: str, out_dir: str | None = None,
                                 landing: str | None = None) -> DataFrame:
    """Stream the landing records through the feed ingest, publish an event for
    each row, and return the rows committed to the sink."""
    out = output_dir(spark, "ingest-stream", out_dir)
    _run(ingest_feed_stream(spark, landing or table_path(data_dir, "feed_fetches"), out), True)
    _run(publish_events_stream(spark, out), True)
    return ingested_rows(spark, out)


SCORE_LOG_COLUMNS = ["msg_partition", "msg_offset", "msg_time", "received_at", "league_id",
                     "season", "name", "rank", "predicted_rank", "goals_for", "goals_against",
                     "win", "draw", "lose", "played", "reason", "value_text", "outcome"]


def score_log(records: DataFrame, model: M.RankModel) -> DataFrame:
    """Every record once, parsed once: scorable ones with their clamped
    prediction (``outcome`` ``scored``), the rest with their reason and text
    (``outcome`` ``rejected``)."""
    classified = E.classify_events(records)
    ok = F.col("reason").isNull()
    pred = F.when(ok, clamp_rank(model.prediction()))
    return (classified
            .withColumn("predicted_rank", pred)
            .withColumn("value_text", F.when(~ok, F.col("value_text")))
            .withColumn("outcome", F.when(ok, F.lit("scored")).otherwise(F.lit("rejected")))
            .select(*SCORE_LOG_COLUMNS))


def scoring_stream(spark: SparkSession, source: str, model_path: str, out_dir: str,
                   available_now: bool = True, fmt: str = "parquet",
                   options: dict | None = None, min_partitions: int | None = None) -> list:
    """Start the scoring stream: the saved model is loaded once and every
    record is appended once to ``out_dir/log``, partitioned by outcome, so
    predictions are ``outcome=scored`` and the quarantine ``outcome=rejected``
    (with key, reason and text). One query parses each record once; the file
    sink's commit log makes the output exactly-once across restarts. A broker
    source carries on past offsets it has already deleted
    (``failOnDataLoss=false`` unless ``options`` say otherwise)."""
    model = M.load_model(model_path)
    records = read_stream(spark, "standing_events", source, fmt, options, min_partitions)
    return [write_predictions_stream(score_log(records, model), f"{out_dir}/log",
                                     f"{out_dir}/_checkpoints/log",
                                     available_now=available_now, partition_by=("outcome",))]


def _score_output(spark: SparkSession, out_dir: str) -> DataFrame:
    empty = spark.createDataFrame([], schemas.TABLES["standing_events"])
    any_model = M.RankModel(tuple(M.FEATURES), 0.0, (0.0,) * len(M.FEATURES), 0)
    return spark.read.schema(score_log(empty, any_model).schema).parquet(f"{out_dir}/log")


def scored_output(spark: SparkSession, out_dir: str) -> DataFrame:
    log = _score_output(spark, out_dir)
    return log.filter(F.col("outcome") == "scored").select(
        "msg_partition", "msg_offset", "received_at", "league_id", "season", "name", "rank",
        "predicted_rank", "goals_for", "goals_against", "win", "draw", "lose")


def rejected_output(spark: SparkSession, out_dir: str) -> DataFrame:
    log = _score_output(spark, out_dir)
    return log.filter(F.col("outcome") == "rejected").select(
        "msg_partition", "msg_offset", "msg_time", "reason", "value_text")


def score_standing_stream(spark: SparkSession, data_dir: str, out_dir: str | None = None,
                          source: str | None = None, model_path: str | None = None) -> DataFrame:
    """Score the topic stream with the rank model and return the committed
    predictions. Without ``model_path`` the model is fitted on the history and
    saved first."""
    out = output_dir(spark, "score-stream", out_dir)
    if model_path is None:
        model_path = f"{out}/model"
        M.save_model(rank_fit(spark, data_dir).pipeline, model_path)
    _run(scoring_stream(spark, source or table_path(data_dir, "standing_events"),
                        model_path, out), True)
    return scored_output(spark, out)


def request_stream(spark: SparkSession, source: str, model: M.RankModel, out_dir: str,
                   seed: int = 0, available_now: bool = True) -> list:
    """Serve predict requests from a stream; seen request ids are operator
    state in the checkpoint, so a repeat arriving any time later adds nothing."""
    requests = read_stream(spark, "chat_requests", source)
    answered = W.predict_what_if(requests, model, seed)
    rejects = R.request_rejects(requests.filter(F.col("command") == "predict"))
    return [
        write_predictions_stream(answered, f"{out_dir}/predictions",
                                 f"{out_dir}/_checkpoints/predictions",
                                 available_now=available_now),
        write_predictions_stream(rejects, f"{out_dir}/rejects", f"{out_dir}/_checkpoints/rejects",
                                 available_now=available_now),
    ]


def score_request_stream(spark: SparkSession, data_dir: str, out_dir: str | None = None,
                         source: str | None = None, seed: int = 0) -> DataFrame:
    out = output_dir(spark, "request-stream", out_dir)
    _run(request_stream(spark, source or table_path(data_dir, "chat_requests"),
                        rank_fit(spark, data_dir).model, out, seed), True)
    return spark.read.parquet(f"{out}/predictions")


def watermarked_counts_stream(spark: SparkSession, source: str, out_dir: str,
                              window: str = "1 hour", delay: str = "1 day",
                              available_now: bool = True,
                              min_partitions: int | None = None) -> list:
    """Topic records per league in event-time windows of their ingest stamp.

    The watermark trails the largest stamp seen by ``delay``; a window is
    emitted once the watermark passes its end, and records arriving for a
    window already behind the watermark are dropped, so state stays bounded
    by the windows still open.
    """
    flat = E.flatten_events(read_stream(spark, "standing_events", source,
                                        min_partitions=min_partitions))
    counts = (flat.filter(F.col("received_at").isNotNull())
              .withWatermark("received_at", delay)
              .groupBy(F.window("received_at", window).alias("w"), "league_id")
              .agg(F.count(F.lit(1)).alias("records"))
              .select(F.col("w.start").alias("window_start"), F.col("w.end").alias("window_end"),
                      "league_id", "records"))
    return [write_predictions_stream(counts, f"{out_dir}/counts",
                                     f"{out_dir}/_checkpoints/counts",
                                     available_now=available_now)]


def watermarked_event_counts(spark: SparkSession, data_dir: str, out_dir: str | None = None,
                             source: str | None = None) -> DataFrame:
    out = output_dir(spark, "watermarked-counts", out_dir)
    _run(watermarked_counts_stream(spark, source or table_path(data_dir, "standing_events"),
                                   out),
         True)
    return spark.read.parquet(f"{out}/counts")
