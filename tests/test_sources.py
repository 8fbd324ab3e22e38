"""Readers and writers: the history CSV, event publishing, table round trips."""

import json

from pyspark.sql import functions as F

from rankcast.operators import feed as FD
from rankcast.operators.history import load_history
from rankcast.sources.sinks import append_batch, read_batches, write_events, write_table
from rankcast.sources.tables import read_history_csv


def test_history_csv_with_odd_lines(spark, workdir):
    path = f"{workdir}/history.csv"
    # Made-up lines for the test: a two-digit season, a padded name, and no
    # final newline.
    with open(path, "w", encoding="utf-8") as handle:
        handle.write("Season,name,rank,points,for,against,win,draw,lose\n"
                     "017,Alder,1,80,70,30,25,5,8\n"
                     "2018, Birch Town,2,77,64,33,22,11,5")
    raw = read_history_csv(spark, path)
    assert raw.columns[:3] == ["season", "league_id", "name"]
    rows = load_history(raw).orderBy("rank").collect()
    assert [(r.season, r.name, r.league_id) for r in rows] == [(17, "Alder", 135),
                                                               (2018, "Birch Town", 135)]
    inferred = read_history_csv(spark, path, infer=True)
    assert "goals_for" in inferred.columns and inferred.count() == 2


def test_events_round_trip(spark, workdir):
    body = json.dumps({"parameters": {"season": "2021"}, "response": [{"league": {"id": 7, "standings": [[
        {"rank": 1, "team": {"name": 'Ñolö "Q"'}, "points": 9,
         "all": {"played": 3, "win": 3, "draw": 0, "lose": 0, "goals": {"for": 5, "against": 1}}}]]}}]})
    fetches = spark.createDataFrame([(1, "POST", "2024-08-01T10:00:00.000Z", "u", "ua", body)],
                                    "fetch_id bigint, method string, received_at string, url string, "
                                    "user_agent string, body string")
    rows = FD.standing_rows(fetches)
    write_table(rows, f"{workdir}/rows")
    back = spark.read.parquet(f"{workdir}/rows")
    assert back.collect() == rows.collect()
    write_events(FD.to_event_json(back), "text", path=f"{workdir}/events")
    event = json.loads(spark.read.text(f"{workdir}/events").first().value)
    standing = event["response"]["league"]["standings"]
    assert event["@timestamp"] == "2024-08-01T10:00:00.000Z"
    assert standing["team"]["name"] == 'Ñolö "Q"' and standing["all"]["goals"]["for"] == 5
    assert event["response"]["league"]["id"] == 7 and event["parameters"]["season"] == "2021"


def test_rows_of_one_micro_batch_are_read_by_several_tasks(spark, workdir):
    before = spark.conf.get("spark.sql.autoBroadcastJoinThreshold")
    spark.conf.set("spark.sql.autoBroadcastJoinThreshold", "-1")
    try:
        for rows in (5, 40):
            append_batch(spark.range(0, rows, 1, 4), workdir, 0)
        got = read_batches(spark, workdir).select("id", F.spark_partition_id().alias("task")).collect()
    finally:
        spark.conf.set("spark.sql.autoBroadcastJoinThreshold", before)
    assert sorted(r.id for r in got) == list(range(40))
    assert len({r.task for r in got}) > 1
