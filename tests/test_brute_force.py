"""Operators checked against brute-force Python on invented rows."""

import datetime as dt
import random

import pytest

from rankcast.operators import history as H
from rankcast.operators import monitors as MO

REQ = ("request_id bigint, chat_id bigint, received_at timestamp, command string, league_id bigint, "
       "season int, club_name string, win int, draw int, lose int, goals_for int, goals_against int")
T0 = dt.datetime(2024, 8, 1, 0, 0)


def test_chat_sessions_match_brute_force(spark):
    rng = random.Random(9)
    rows, seen = [], []
    for i in range(800):
        chat = rng.choice([1, 1, 1, 2, 3])  # chat 1 is the busy one
        at = T0 + dt.timedelta(minutes=rng.choice([rng.randrange(0, 60 * 24 * 6), 30 * rng.randrange(0, 200)]))
        command = rng.choice(["analyze", "predict", "info"])
        rows.append((i, chat, at, command, None, None, None, None, None, None, None, None))
        if rng.random() < 0.05:
            rows.append(rows[-1])  # an exact repeat
    df = spark.createDataFrame(rows, REQ)
    got = sorted((r.chat_id, r.session_start, r.session_end, r.requests, tuple(r.commands))
                 for r in MO.chat_sessions(df).collect())
    want = []
    by_chat = {}
    for r in {x[0]: x for x in rows}.values():
        by_chat.setdefault(r[1], []).append(r)
    for chat, items in by_chat.items():
        items.sort(key=lambda r: (r[2], r[0]))
        session = [items[0]]
        for prev, cur in zip(items, items[1:]):
            if cur[2] - prev[2] >= dt.timedelta(minutes=30):
                want.append(session)
                session = []
            session.append(cur)
        want.append(session)
    want = sorted((s[0][1], s[0][2], s[-1][2], len(s), tuple(sorted({r[3] for r in s}))) for s in want)
    assert got == want


def test_order_breaks_match_brute_force(spark):
    rng = random.Random(3)
    rows = []
    for i in range(60):
        rows.append(("2020", 135, f"C{i % 25}", rng.randrange(1, 21), rng.choice([None, *range(20, 80)]),
                     1, 1, 1, 1, 1))
    rows += rows[:5]  # exact repeats count once
    raw = spark.createDataFrame(rows, "season string, league_id bigint, name string, rank int, "
                                "points int, goals_for int, goals_against int, win int, draw int, lose int")
    leagues = spark.createDataFrame([(135, "L", "X", 1, 20, 38, 2000, "u")],
                                    "league_id bigint, league_name string, country string, tier int, "
                                    "clubs_per_season int, games_per_club int, first_season int, logo_url string")
    got = H.season_table_audit(raw, leagues).first()
    distinct = set(rows)
    breaks = sum(1 for a in distinct for b in distinct
                 if a[4] is not None and b[4] is not None and a[3] > b[3] and a[4] > b[4])
    assert got.order_breaks == breaks
    assert got.lines == 65 and got.repeated_lines == 65 - len(distinct)
    assert got.missing_ranks == 20 - len({r[3] for r in distinct})
