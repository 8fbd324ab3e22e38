"""Approximate answers stay within their allowed error of the exact ones."""

import math

from rankcast.operators import events as E
from rankcast.operators import monitors as MO
from rankcast.sources.tables import read_table


def test_distinct_estimate_ignores_other_leagues(spark, sf001):
    flat = E.flatten_events(read_table(spark, sf001, "standing_events"))
    alone = MO.distinct_clubs_estimate(flat.filter("league_id = 135")).first().approx_names
    together = {r.league_id: r.approx_names for r in MO.distinct_clubs_estimate(flat).collect()}
    assert together[135] == alone
