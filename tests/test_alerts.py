"""Rank alerts over two runs, and what reconciling sets aside."""

import datetime as dt
from rankcast.plans.feed_jobs import club_rank_alerts
from rankcast.plans.history_jobs import reconcile_history_with_feed


def test_no_alert_is_sent_twice(spark, sf0001, workdir):
    first = club_rank_alerts(spark, sf0001, workdir).collect()
    again = club_rank_alerts(spark, sf0001, workdir).collect()
    outbox = spark.read.parquet(f"{workdir}/outbox").drop("run").collect()
    assert first and sorted(first) == sorted(again) == sorted(outbox)


def test_names_without_a_club_are_listed(spark, sf0001, workdir):
    reconcile_history_with_feed(spark, sf0001, workdir)
    unmatched = spark.read.parquet(f"{workdir}/unmatched")
    assert {"side", "league_id", "season", "name"} <= set(unmatched.columns)
    known = spark.read.parquet(f"{sf0001}/clubs.parquet").selectExpr("league_id", "trim(club_name) as name")
    single = known.groupBy("league_id", "name").count().where("count = 1")
    assert unmatched.join(single, ["league_id", "name"]).count() == 0
