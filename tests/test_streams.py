"""Streams equal the batch jobs, and restarts neither lose nor repeat rows."""

import os

import pytest
from pyspark.sql import Window
from pyspark.sql import functions as F

from rankcast.operators import events as E
from rankcast.operators import feed as FD
from rankcast.operators import model as M
from rankcast.operators import monitors as MO
from rankcast.operators import whatif as W
from rankcast.plans.common import rank_fit
from rankcast.sources.tables import read_table
from rankcast.streaming import jobs as SJ
from rankcast.streaming import monitors as SM
from tests.compare import assert_same_rows


def stage(spark, data_dir, name, landing, part, order_by, parts=3):
    """Land part ``part`` of ``parts`` of a table (rows split in ``order_by``
    order) as a new file in ``landing/in`` and return that folder."""
    ranked = read_table(spark, data_dir, name).withColumn(
        "_part", F.ntile(parts).over(Window.orderBy(*order_by)))
    target = os.path.join(landing, "in")
    (ranked.filter(F.col("_part") == part).drop("_part").coalesce(1)
     .write.parquet(os.path.join(target, f"batch-{part:03d}")))
    return target


def test_ingest_stream_restarts_without_duplicates(spark, sf001, workdir):
    out = f"{workdir}/ingest"
    for part in (1, 2, 3):
        source = stage(spark, sf001, "feed_fetches", f"{workdir}/landing", part, ["fetch_id"])
        for q in SJ.ingest_feed_stream(spark, source + "/*/*.parquet", out):
            q.awaitTermination()
        # A restart with nothing new adds nothing.
        for q in SJ.ingest_feed_stream(spark, source + "/*/*.parquet", out):
            q.awaitTermination()
    got = SJ.ingested_rows(spark, out)
    want = FD.standing_rows(read_table(spark, sf001, "feed_fetches"))
    rejects = spark.read.parquet(f"{out}/log").filter("kind = 'rejected'")
    want_rejects = FD.feed_rejects(read_table(spark, sf001, "feed_fetches"))
    assert_same_rows(rejects.select(*want_rejects.columns).collect(), want_rejects.collect())
    assert got.count() == got.select("fetch_id", "group_no", "position").distinct().count()
    assert_same_rows(got.select(*FD.STANDING_COLUMNS).collect(), want.collect())


def test_request_stream_ignores_late_repeats(spark, sf001, workdir):
    model = rank_fit(spark, sf001).model
    out = f"{workdir}/requests"
    for part in (1, 2, 3):
        source = stage(spark, sf001, "chat_requests", f"{workdir}/landing", part,
                       ["received_at", "request_id"])
        for q in SJ.request_stream(spark, source + "/*/*.parquet", model, out):
            q.awaitTermination()
    # The same rows land again much later: nothing is added.
    again = f"{workdir}/landing/in/batch-999"
    read_table(spark, sf001, "chat_requests").filter("command = 'predict'").write.parquet(again)
    for q in SJ.request_stream(spark, f"{workdir}/landing/in/*/*.parquet", model, out):
        q.awaitTermination()
    got = spark.read.parquet(f"{out}/predictions")
    want = W.predict_what_if(read_table(spark, sf001, "chat_requests"), model)
    assert_same_rows(got.select(*want.columns).collect(), want.collect())


def test_ingested_documents_are_scored_through_their_events(spark, sf001, workdir):
    fit = rank_fit(spark, sf001)
    M.save_model(fit.pipeline, f"{workdir}/model")
    for part in (1, 2):
        source = stage(spark, sf001, "feed_fetches", f"{workdir}/landing", part, ["fetch_id"], parts=2)
        # Each stream is started anew for the second part, and once more with nothing new.
        for _ in range(part):
            for start in (lambda: SJ.ingest_feed_stream(spark, source + "/*/*.parquet", f"{workdir}/ingest"),
                          lambda: SJ.publish_events_stream(spark, f"{workdir}/ingest"),
                          lambda: SJ.scoring_stream(spark, f"{workdir}/ingest/events", f"{workdir}/model",
                                                    f"{workdir}/score", fmt="text")):
                for q in start():
                    q.awaitTermination()
    columns = ["league_id", "season", "name", "rank", "predicted_rank",
               "goals_for", "goals_against", "win", "draw", "lose"]
    rows = FD.standing_rows(read_table(spark, sf001, "feed_fetches"))
    want = M.score(rows.filter(F.col("name").isNotNull() & M.complete(M.FEATURES, None)), fit.model)
    got = SJ.scored_output(spark, f"{workdir}/score")
    assert want.count() > 0
    assert_same_rows(got.select(*columns).collect(), want.select(*columns).collect())


def test_compacted_changelog_gives_the_same_rows(spark, sf001, workdir):
    for part in (1, 2, 3):
        source = stage(spark, sf001, "chat_requests", f"{workdir}/landing", part, ["request_id"])
        SM.run_monitor(spark, "request_volume_by_day", source + "/*/*.parquet", f"{workdir}/out").awaitTermination()
        if part < 3:
            SM.compact(spark, "request_volume_by_day", f"{workdir}/out")
    read = SM.changes_since_snapshot(spark.read.parquet(f"{workdir}/out/changes"))
    assert {r.batch_id for r in read.select("batch_id").distinct().collect()} == {1, 2}
    want = MO.request_volume(read_table(spark, sf001, "chat_requests"))
    assert_same_rows(SM.monitor_result(spark, "request_volume_by_day", f"{workdir}/out").select(*want.columns).collect(), want.collect())


def test_watermarked_counts_are_those_of_closed_windows(spark, sf001):
    got = SJ.watermarked_event_counts(spark, sf001)
    stamped = (E.flatten_events(read_table(spark, sf001, "standing_events"))
               .filter("received_at is not null"))
    last = stamped.agg(F.max("received_at")).first()[0]
    start = F.date_trunc("hour", "received_at")
    want = (stamped.groupBy(start.alias("window_start"), "league_id")
            .agg(F.count(F.lit(1)).alias("records"))
            .withColumn("window_end", F.col("window_start") + F.expr("interval 1 hour"))
            .filter(F.col("window_end") <= F.lit(last) - F.expr("interval 1 day"))
            .select("window_start", "window_end", "league_id", "records"))
    assert want.count() > 0
    assert_same_rows(got.collect(), want.collect())
