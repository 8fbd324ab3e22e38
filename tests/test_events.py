"""Topic record parsing and reject reasons on invented records."""

import datetime as dt
import json

from rankcast.operators import events as E

SCHEMA = ("topic string, msg_partition int, msg_offset bigint, msg_key binary, value binary, "
          "msg_time timestamp, timestamp_type int")
T0 = dt.datetime(2024, 8, 1, 10, 0, 0)


def record(offset, value):
    data = value.encode("utf-8") if isinstance(value, str) else value
    return ("t", 0, offset, None, bytearray(data) if data is not None else None, T0, 0)


def event(season="2021", ts="2024-08-01T09:59:59.123Z", **standing):
    base = {"rank": 3, "team": {"name": " Alder "}, "points": 50,
            "all": {"played": 38, "win": 14, "lose": 16, "draw": 8,
                    "goals": {"against": 40, "for": 45}}}
    base.update(standing)
    return json.dumps({"parameters": {"season": season}, "@timestamp": ts,
                       "response": {"league": {"id": 135, "standings": base}}})


def test_reasons_partition_every_record(spark):
    # Made-up records for the test, including deliberately broken JSON and
    # invalid UTF-8 bytes.
    records = spark.createDataFrame([
        record(1, event()),
        record(2, None),
        record(3, "{not json"),
        record(4, json.dumps({"response": {"league": {"standings": [1, 2]}}})),
        record(5, event(points="12")),
        record(6, event(season=" 2025 ", rank=0)),
        record(7, b"\xc3\x28"),
        record(8, event(season=2021, ts=None, extra="ignored")),
    ], SCHEMA)
    rejects = {r.msg_offset: r.reason for r in E.event_rejects(records).collect()}
    assert rejects == {2: "null_value", 3: "invalid_json", 4: "invalid_json", 5: "bad_field",
                       7: "invalid_json"}
    scored = {r.msg_offset for r in E.scorable_events(records).collect()}
    assert scored == {1, 6, 8}
    flat = {r.msg_offset: r for r in E.flatten_events(records).collect()}
    assert flat[1].name == "Alder" and flat[1].received_at == dt.datetime(2024, 8, 1, 9, 59, 59, 123000)
    assert flat[6].season == 2025 and flat[6].rank is None
    assert flat[8].season == 2021 and flat[8].received_at is None
    assert flat[5].points is None
