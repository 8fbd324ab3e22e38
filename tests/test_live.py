"""Streams that work together: any order of arrival and any restart gives the same rows."""

import datetime as dt

import pytest
from pyspark.sql import functions as F

from rankcast.operators import refits
from rankcast.plans.common import rank_fit
from rankcast.plans.feed_jobs import analyze
from rankcast.sources.sinks import append_to_index, index_rows, read_batches, read_index
from rankcast.sources.tables import read_table
from rankcast.streaming import chat, live
from tests.compare import assert_same_rows
from tests.test_streams import stage


def test_live_feed_resumes_stream_by_stream(spark, sf001, workdir):
    out = f"{workdir}/live"
    for part in (2, 1):
        source = stage(spark, sf001, "feed_fetches", f"{workdir}/in", part, ["fetch_id"], parts=2)
        # The ingest runs on its own first, then all three streams do.
        for query in live.ingest_feed_stream(spark, source + "/*/*.parquet", out):
            query.awaitTermination()
        got = live.live_feed_predictions(spark, sf001, out, source + "/*/*.parquet")
    want = live.live_feed_predictions(spark, sf001)
    assert want.count() > 0
    assert_same_rows(got.collect(), want.collect())


def test_each_day_is_scored_by_the_model_of_its_morning(spark, workdir):
    # Made-up lines: ranks follow points exactly, and later lines follow another rule.
    ddl = "rank int, points int, goals_for int, goals_against int, win int, draw int, lose int"
    history = spark.createDataFrame([(k, 60 - 2 * k, 40, 40, 10, 10, 10) for k in range(1, 9)], ddl)
    late = spark.createDataFrame([("2024-08-02 00:00:00", 9, 10, 40, 40, 10, 10, 10), ("2024-08-02 00:00:01", 9, 11, 40, 40, 10, 10, 10),
                                  ("2024-08-04 12:00:00", None, 11, 40, 40, 10, 10, 10)], "landed_at string, " + ddl)
    late = late.withColumn("landed_at", F.to_timestamp("landed_at"))
    day = lambda text: (spark.sql(f"select datediff('{text}', '1970-01-01')").first()[0])
    versions = {r.day: r for r in refits.refit_versions(history, late).collect()}
    assert {d: r.n for d, r in versions.items()} == {0: 8, day("2024-08-02"): 9, day("2024-08-03"): 10}
    assert versions[0].w_points == pytest.approx(-0.5) and versions[0].w_win == 0
    # Saved versions stay when an older line turns up afterwards.
    refits.save_new_versions(history, late, f"{workdir}/models", day("2024-08-02"))
    more = late.unionByName(late.filter("rank = 9").withColumn("landed_at", F.lit("2024-07-01").cast("timestamp")))
    refits.save_new_versions(history, more, f"{workdir}/models", day("2024-08-03"))
    kept = {r.day: r.n for r in refits.stored_versions(spark, f"{workdir}/models").collect()}
    assert kept == {0: 8, day("2024-08-02"): 9, day("2024-08-03"): 12}


def test_refitting_stream_restarts(spark, sf001, workdir):
    history, additions = (read_table(spark, sf001, t) for t in ("standing_history", "history_additions"))
    for part in (1, 2, 3):
        source = stage(spark, sf001, "standing_events", f"{workdir}/in", part, ["msg_time", "msg_partition", "msg_offset"])
        for _ in range(part % 2 + 1):
            live.scoring_with_refits(spark, source + "/*/*.parquet", history, additions, f"{workdir}/out").awaitTermination()
    got = read_batches(spark, f"{workdir}/out/predictions").select(*live.REFIT_COLUMNS)
    assert_same_rows(got.collect(), live.streaming_rank_model_refresh(spark, sf001).collect())


@pytest.mark.parametrize("first", ["requests", "documents"])
def test_chat_answers_do_not_depend_on_arrival(spark, sf001, workdir, first):
    model, clubs, out = rank_fit(spark, sf001).model, read_table(spark, sf001, "clubs"), f"{workdir}/chat"

    def serve(commands=("analyze", "predict", "simulate")):
        chat.serve_chat(spark, f"{workdir}/requests/in/*/*.parquet", f"{workdir}/documents/in/*/*.parquet",
                        clubs, model, out, commands=commands).awaitTermination()

    def ask(part):
        stage(spark, sf001, "chat_requests", f"{workdir}/requests", part, ["request_id", "received_at"], parts=2)

    def land(part):
        stage(spark, sf001, "feed_fetches", f"{workdir}/documents", part, ["received_at", "fetch_id"], parts=2)

    steps = [ask, land] if first == "requests" else [land, ask]
    # The later half of each side lands first, so that standings replace answers.
    steps[0](2)
    steps[1](2)
    serve()
    for step in steps:
        step(1)
        serve()
    got = chat.chat_answers(spark, out).select(*chat.CHAT_COLUMNS)
    want = analyze(read_table(spark, sf001, "chat_requests"), read_table(spark, sf001, "feed_fetches"), model)
    columns = ["request_id", "season", "entry", "name", "predicted_rank"]
    assert_same_rows(got.filter("command = 'analyze'").select(*columns).collect(),
                     want.withColumn("entry", F.col("position").cast("long")).select(*columns).collect())
    assert_same_rows(got.collect(), chat.serve_chat_commands(spark, sf001).collect())
    refused = read_index(spark, f"{out}/index").filter("source = 'refused'")
    assert refused.count() == refused.select("request_id").distinct().count() > 0


def test_chat_batches_hold_standings_not_documents(spark, sf0001, workdir, monkeypatch):
    batches = []
    monkeypatch.setattr(chat, "start_batches", lambda df, *_: batches.append(df.schema))
    chat.serve_chat(spark, f"{sf0001}/chat_requests.parquet", f"{sf0001}/feed_fetches.parquet", read_table(spark, sf0001, "clubs"),
                    rank_fit(spark, sf0001).model, workdir)
    assert "name" in batches[0].simpleString() and "body" not in batches[0].simpleString()


def test_only_answers_given_twice_are_compared(spark, workdir):
    columns = "request_id long, season int, fetch_id long, entry long, received_at timestamp, name string"
    at = dt.datetime(2024, 5, 1)
    first = [(1, 2023, 7, 1, at, "kept"), (1, 2023, 7, 2, at, "kept"), (2, 2023, 7, 1, at, "old"), (2, 2023, 7, 2, at, "old"), (3, 2023, 7, 1, at, "kept")]
    second = [(2, 2023, 8, 1, at, "new"), (3, 2023, 7, 1, at, "kept")]
    for batch, rows in enumerate((first, second)):
        append_to_index(index_rows(spark.createDataFrame(rows, columns), "analyze"), f"{workdir}/index", "chat", batch)
    answers = chat.chat_answers(spark, workdir)
    planned = answers._jdf.queryExecution().executedPlan().toString()
    got = sorted((r.request_id, r.entry, r.name) for r in answers.collect())
    assert got == [(1, 1, "kept"), (1, 2, "kept"), (2, 1, "new"), (3, 1, "kept")]
    # The only exchange by answer is that of the few rows to compare.
    assert planned.count("Exchange hashpartitioning(source") == 1
