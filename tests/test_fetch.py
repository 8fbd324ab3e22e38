"""Every league-season is asked for once; failures are tried again and recorded."""

import json
import os

from pyspark.sql import functions as F

from rankcast.operators import feed as FD
from rankcast.plans import feed_jobs
from rankcast.sources.fetch import answer_from, call_service, fetch_missing
from rankcast.sources.tables import read_table


def document(league, season):
    # A made-up standings document for the test.
    entry = {"rank": 1, "team": {"name": "Alder"}, "points": 9,
             "all": {"played": 3, "win": 3, "draw": 0, "lose": 0, "goals": {"for": 5, "against": 1}}}
    return json.dumps({"parameters": {"season": str(season)}, "response": [{"league": {"id": league, "standings": [[entry]]}}]})


def test_calls_are_counted_retried_and_landed_once(spark, workdir):
    calls = f"{workdir}/calls"
    os.makedirs(calls)

    def transport():
        def fetch(url):
            season = url[-4:]
            tries = len([f for f in os.listdir(calls) if f.startswith(season)])
            open(f"{calls}/{season}-{tries}", "w").close()
            if season == "2022" and tries == 0:
                return 503, None
            if season == "2023":
                return None, None
            return 200, document(135, season)
        return fetch

    targets = spark.createDataFrame([(135, s, f"https://x.test/s?league=135&season={s}") for s in (2021, 2021, 2022, 2023)],
                                    "league_id bigint, season int, url string")
    service = call_service(transport, partitions=2, pause_seconds=0.01)
    for run in (1, 2):
        ledger = fetch_missing(targets, service, f"{workdir}/ledger", attempts=2, calls_at_once=2)
        made = sorted(f[:4] for f in os.listdir(calls))
        assert made == ["2021", "2022", "2022"] + ["2023"] * 2 * run
        assert ledger.count() == len(made)
    rows = FD.standing_rows(ledger).collect()
    assert {(r.name, r.league_id, r.season, r.points) for r in rows} == {("Alder", 135, 2021, 9), ("Alder", 135, 2022, 9)}
    assert all(r.received_at is not None for r in rows)


def test_missing_standings_are_fetched_and_answered(spark, sf0001, workdir):
    missing = feed_jobs.missing_standings_for_requests(spark, sf0001)
    wanted = {(r.league_id, r.season): r.requests for r in missing.collect()}
    lost = min(wanted)
    documents = spark.createDataFrame([(*k, document(*k)) for k in wanted if k != lost], "league_id bigint, season int, body string")
    asked = []

    def service(targets):
        asked.extend((r.league_id, r.season) for r in targets.collect())
        return answer_from(documents)(targets)

    for _ in range(2):
        rows = feed_jobs.fetch_and_analyze(spark, sf0001, service, f"{workdir}/out")
        answers = {(r.league_id, r.season): r["n"] for r in rows.groupBy("league_id", "season").agg(F.count("*").alias("n")).collect()}
        assert answers == {k: n for k, n in wanted.items() if k != lost}
        assert sorted(asked) == sorted(wanted)
    errors = spark.read.parquet(f"{workdir}/out/index").filter("reason is not null")
    assert {(r.league_id, r.season, r.reason, r.detail) for r in errors.collect()} == {(*lost, "no_answer", "404")}
    assert read_table(spark, sf0001, "feed_fetches").count() > 0
