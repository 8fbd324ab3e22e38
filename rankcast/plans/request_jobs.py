"""Jobs over chat-bot requests."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from rankcast.operators import monitors as MO
from rankcast.operators import requests as R
from rankcast.operators import whatif as W
from rankcast.operators import feed as FD
from rankcast.plans.common import append_run, materialize, output_dir, rank_model, table
from rankcast.plans.event_jobs import scored_events_batch
from rankcast.plans.feed_jobs import analyze
from rankcast.sources.sinks import write_table


def _requests(spark: SparkSession, data_dir: str) -> DataFrame:
    return table(spark, data_dir, "chat_requests")


def reject_bad_requests(spark: SparkSession, data_dir: str) -> DataFrame:
    return R.request_rejects(_requests(spark, data_dir))


def request_urls(spark: SparkSession, data_dir: str,
                 base: str = R.DEFAULT_BASE_URL) -> DataFrame:
    return R.request_urls(_requests(spark, data_dir), base)


def encode_what_if_envelopes(spark: SparkSession, data_dir: str) -> DataFrame:
    return R.encode_what_if(_requests(spark, data_dir))


def predict_what_if(spark: SparkSession, data_dir: str, seed: int = 0,
                    out_dir: str | None = None) -> DataFrame:
    """Predict requests scored and appended to the predictions sink; requests
    with a partial set of stats are recorded as rejects."""
    requests = _requests(spark, data_dir)
    result = W.predict_what_if(requests, rank_model(spark, data_dir), seed)
    out = output_dir(spark, "predict", out_dir)
    write_table(R.request_rejects(requests.filter(F.col("command") == "predict")),
                f"{out}/rejects", mode="append")
    return append_run(result, f"{out}/predictions")


def simulate_season(spark: SparkSession, data_dir: str, seed: int = 0,
                    out_dir: str | None = None) -> DataFrame:
    """A random season per current club of each simulate request, appended
    to the predictions sink."""
    result = W.simulate_season(_requests(spark, data_dir), table(spark, data_dir, "clubs"),
                               rank_model(spark, data_dir), seed)
    out = output_dir(spark, "simulate", out_dir)
    return append_run(result, f"{out}/predictions")


COMBINED = ["source", "league_id", "season", "name", "rank", "predicted_rank", "win", "draw",
            "lose", "goals_for", "goals_against"]


def combined_prediction_feed(spark: SparkSession, data_dir: str, seed: int = 0) -> DataFrame:
    """Predictions of the stream, analyze, predict and simulate jobs in one
    table, as a shared index holds them; nothing is deduplicated."""
    model = rank_model(spark, data_dir)
    requests = _requests(spark, data_dir)
    stream = scored_events_batch(spark, data_dir).withColumn("source", F.lit("stream"))
    fetches = table(spark, data_dir, "feed_fetches")
    rows = materialize(spark, FD.standing_rows(fetches))
    analyzed = analyze(requests, fetches, model, rows).withColumn("source", F.lit("analyze"))
    predicted = (W.predict_what_if(requests, model, seed, with_league=True)
                 .withColumn("rank", F.lit(None).cast("int"))
                 .withColumn("source", F.lit("predict")))
    simulated = (W.simulate_season(requests, table(spark, data_dir, "clubs"), model, seed)
                 .withColumn("rank", F.lit(None).cast("int"))
                 .withColumn("source", F.lit("simulate")))
    parts = [df.select(*COMBINED) for df in (stream, analyzed, predicted, simulated)]
    out = parts[0]
    for part in parts[1:]:
        out = out.unionByName(part)
    return out


def request_volume_by_day(spark: SparkSession, data_dir: str) -> DataFrame:
    return MO.request_volume(_requests(spark, data_dir))


def chat_sessions(spark: SparkSession, data_dir: str) -> DataFrame:
    return MO.chat_sessions(_requests(spark, data_dir))


def approx_top_requested_clubs(spark: SparkSession, data_dir: str) -> DataFrame:
    return MO.top_requested_clubs(_requests(spark, data_dir))


def simulated_position_odds(spark: SparkSession, data_dir: str, scenarios: int = 100,
                            seed: int = 0) -> DataFrame:
    """For each simulate request, how often each current club finishes
    champion, in the top four and in the bottom three when the predicted
    table of ``scenarios`` independently drawn seasons is ordered."""
    return W.simulated_position_odds(_requests(spark, data_dir), table(spark, data_dir, "clubs"),
                                     rank_model(spark, data_dir), scenarios, seed)
