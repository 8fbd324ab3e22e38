"""Chances in a running season, against every way the remaining games can end."""

from itertools import product

import numpy as np
import pytest

from rankcast.operators.race import place_chances, running_tables, title_race

ROWS = """fetch_id long, group_no int, position int, received_at timestamp, league_id long, season int, name string,
    points int, win int, draw int, lose int"""


def every_ending(points, win, draw, lose, left):
    """Top and bottom-three chances by going through all results of all remaining games."""
    clubs = len(points)
    top, bottom = np.zeros(clubs), np.zeros(clubs)
    games = [k for k in range(clubs) for _ in range(left[k])]
    for results in product((3, 1, 0), repeat=len(games)):
        final, chance = list(points), 1.0
        for k, gained in zip(games, results):
            final[k] += gained
            chance *= ({3: win, 1: draw, 0: lose}[gained][k] + 1) / (win[k] + draw[k] + lose[k] + 3)
        for k in range(clubs):
            top[k] += chance * (max(final) == final[k])
            bottom[k] += chance * (sum(p < final[k] for p in final) < 3)
    return top, bottom


@pytest.mark.parametrize("table", [
    ([7, 6, 4, 4, 1], [2, 2, 1, 1, 0], [1, 0, 1, 1, 1], [0, 1, 1, 1, 2], [2, 1, 2, 2, 1]),
    ([3, 3, 3, 3], [1, 1, 1, 1], [0] * 4, [0] * 4, [1, 1, 1, 1]),
    ([-6, 900, 4, 5, 5], [0, 3, 1, 1, 1], [0, 0, 1, 2, 2], [3, 0, 1, 0, 0], [3, 0, 1, 2, 1]),
    ([5], [1], [2], [0], [3]),
])
def test_chances_equal_all_endings(table):
    for got, want in zip(place_chances(*table), every_ending(*table)):
        np.testing.assert_allclose(got, want, atol=1e-12)


def test_tables_that_count(spark):
    def club(fetch, position, *record, league=1, group=1):
        return (fetch, group, position, None, league, 2024, f"club {position}", *record)

    rows = [club(1, 1, 3, 1, 0, 0), club(1, 2, 0, 0, 0, 1), club(1, 1, 9, 3, 0, 0, group=2),
            club(2, 1, 3, 1, 0, 0), club(2, 2, 0, 0, None, 1),
            club(3, 1, 3, 1, 0, 0), club(3, 2, 0, 0, 0, -1),
            club(4, 1, 6, 2, 0, 0), club(4, 2, 0, 0, 0, 2),
            club(5, 1, 3, 1, 0, 0, league=9), *[club(6, 1, 1, 0, 1, 0)] * 2]
    leagues = spark.createDataFrame([(1, 2)], "league_id long, games_per_club int")
    tables = running_tables(spark.createDataFrame(rows, ROWS), leagues)
    assert sorted(r.fetch_id for r in tables.where("not usable").collect()) == [2, 3]
    got = {(r.fetch_id, r.position): r for r in title_race(tables).collect()}
    assert sorted(got) == [(1, 1), (1, 2), (6, 1)]
    assert title_race(tables).where("fetch_id = 6").count() == 2
    first = got[1, 1]
    assert (first.name, first.games_left, first.expected_points) == ("club 1", 1, 3 + 7 / 4)
    # The second club draws level only if it wins and the first loses.
    assert abs(first.top_chance - 1) < 1e-12 and abs(got[1, 2].top_chance - 1 / 16) < 1e-12
    assert first.bottom_three_chance == got[1, 2].bottom_three_chance == 1
