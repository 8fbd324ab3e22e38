"""Feed ingest on invented landing records, odd ones included."""

import json

from rankcast.operators import feed as FD
from rankcast.operators.requests import encode_what_if

SCHEMA = "fetch_id bigint, method string, received_at string, url string, user_agent string, body string"


def entry(rank, name, points=10, win=3, draw=1, lose=0, gf=5, ga=2):
    return {"rank": rank, "team": {"id": 1, "name": name, "logo": "x"}, "points": points,
            "form": "WWD", "all": {"played": win + draw + lose, "win": win, "draw": draw,
                                   "lose": lose, "goals": {"for": gf, "against": ga}}}


def envelope(responses, season="2021", errors=None):
    return json.dumps({"get": "standings", "parameters": {"league": "135", "season": season},
                       "errors": errors if errors is not None else [], "response": responses})


def landing(spark, rows):
    return spark.createDataFrame(rows, SCHEMA)


def test_groups_are_numbered_across_responses(spark):
    groups = [[entry(i, f"Club {g}{i}") for i in (1, 2, 3)] for g in "ab"]
    body = envelope([{"league": {"id": 135, "standings": groups}},
                     {"league": {"id": 135, "standings": groups}}])
    df = landing(spark, [(1, "POST", "2024-08-01T10:00:00.000Z", "u", "ua", body)])
    rows = FD.standing_rows(df).collect()
    assert sorted((r.group_no, r.position) for r in rows) == [(g, p) for g in (1, 2, 3, 4) for p in (1, 2, 3)]
    assert {r.season for r in rows} == {2021} and len({r.received_at for r in rows}) == 1


def test_methods_nulls_and_rejects(spark):
    # Made-up landing records for the test; record 5 is deliberately cut off.
    good = envelope([{"league": {"id": 135, "standings": [[entry(1, " Alder "), None,
                                                            entry(0, "Birch")]]}}])
    rows = [
        (1, "POST", "2024-08-01T10:00:00.000Z", "u", "ua", good),
        (2, "post", "2024-08-01T10:00:00.000Z", "u", "ua", good),
        (3, "GET", "2024-08-01T10:00:00.000Z", "u", "ua", good),
        (4, None, "2024-08-01T10:00:00.000Z", "u", "ua", good),
        (5, "POST", "junk", "u", "ua", good[:40]),
        (6, "POST", None, "u", "ua", envelope([], errors={"token": "bad key"})),
        (7, "POST", None, "u", "ua", envelope([])),
        (8, "POST", None, "u", "ua", json.dumps({"parameters": {"season": "2020"}, "response": None})),
    ]
    df = landing(spark, rows)
    out = FD.standing_rows(df).collect()
    assert {r.fetch_id for r in out} == {1}
    by_pos = {r.position: r for r in out}
    assert set(by_pos) == {1, 3}  # the null entry at position 2 gives no row
    assert by_pos[1].name == "Alder" and by_pos[3].rank is None
    reasons = {r.fetch_id: r.reason for r in FD.feed_rejects(df).collect()}
    assert reasons == {5: "invalid_json", 6: "api_error", 7: "empty_response", 8: "empty_response"}


def test_strict_counts(spark):
    odd = {"rank": 2, "team": {"name": "Cedar"}, "points": "12",
           "all": {"played": 3.5, "win": 1, "draw": 12.0, "lose": None, "goals": {}}}
    body = envelope([{"league": {"standings": [[odd]]}}], season=2020)
    r = FD.standing_rows(landing(spark, [(1, "POST", None, "u", "ua", body)])).first()
    assert (r.points, r.played, r.win, r.draw, r.lose, r.goals_for, r.goals_against) == \
        (None, None, 1, None, None, None, None)
    assert r.league_id is None and r.season == 2020 and r.rank == 2


def test_what_if_envelope_round_trip(spark):
    # Made-up requests for the test; names carry quotes, backslashes and accents.
    names = ['He said "hi"', "back\\slash", "Mégro Ñolö", "  spaced  "]
    reqs = spark.createDataFrame(
        [(i, 1, None, "predict", None, 2025, n, 10, 8, 20, 30, 40) for i, n in enumerate(names)],
        "request_id bigint, chat_id bigint, received_at timestamp, command string, league_id bigint,"
        " season int, club_name string, win int, draw int, lose int, goals_for int, goals_against int")
    bodies = encode_what_if(reqs)
    landed = bodies.selectExpr("request_id AS fetch_id", "'POST' AS method",
                               "'2024-08-01T10:00:00.000Z' AS received_at", "'u' AS url",
                               "'ua' AS user_agent", "body")
    rows = {r.fetch_id: r for r in FD.standing_rows(landed).collect()}
    assert [rows[i].name for i in range(4)] == [n.strip() for n in names]
    assert all(r.points == 38 and r.rank is None and r.season == 2025 for r in rows.values())
    parsed = json.loads(bodies.first().body)
    assert parsed["parameters"]["season"] == "2025"


def test_ingest_log_equals_rows_and_rejects(spark, sf001):
    from rankcast.sources.tables import read_table
    from tests.compare import assert_same_rows
    fetches = read_table(spark, sf001, "feed_fetches")
    log = FD.ingest_log(fetches).cache()
    rows = log.filter("kind = 'standing'").select(*FD.STANDING_COLUMNS)
    assert_same_rows(rows.collect(), FD.standing_rows(fetches).collect())
    rejects = log.filter("kind = 'rejected'").select("fetch_id", "received_at", "url", "reason", "body")
    assert_same_rows(rejects.collect(), FD.feed_rejects(fetches).collect())
    log.unpersist()


def test_ingest_job_writes_rows_events_and_rejects(spark, sf001, workdir):
    from rankcast.plans.feed_jobs import ingest_rejects, ingest_standings_feed
    from rankcast.sources.tables import read_table
    from tests.compare import assert_same_rows
    rows = ingest_standings_feed(spark, sf001, out_dir=f"{workdir}/ingest")
    fetches = read_table(spark, sf001, "feed_fetches")
    assert_same_rows(rows.collect(), FD.standing_rows(fetches).collect())
    assert_same_rows(ingest_rejects(spark, f"{workdir}/ingest").collect(),
                     FD.feed_rejects(fetches).collect())
    assert spark.read.text(f"{workdir}/ingest/events").count() == rows.count()
