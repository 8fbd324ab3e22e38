"""Drift of the scored standings from the training history."""

from datetime import datetime
from math import log

from rankcast.operators.drift import feature_drift, training_bins
from rankcast.operators.model import FEATURES

HISTORY = "rank int, " + ", ".join(f"{f} int" for f in FEATURES)
LIVE = "msg_time timestamp, league_id long, name string, " + ", ".join(f"{f} int" for f in FEATURES)


def test_bins_hold_equal_shares_and_bounds_belong_below(spark):
    history = spark.createDataFrame([(1, *[v] * 6) for v in range(1, 21)] + [(None, *[99] * 6)], HISTORY)
    row = training_bins(history).where("feature = 'points'").first()
    assert row.bounds == [2, 4, 6, 8, 10, 12, 14, 16, 18]
    assert row.p == [0.1] * 10
    assert (row.least, row.greatest) == (1, 20)


def test_drift_of_a_known_week(spark):
    history = spark.createDataFrame([(1, *[v] * 6) for v in range(1, 21)], HISTORY)
    monday, sunday = datetime(2024, 9, 2, 12), datetime(2024, 9, 8, 12)
    live = spark.createDataFrame([(monday, 1, "a", *[1] * 6), (sunday, 1, "b", *[30] * 6), (sunday, None, "c", *[5] * 6),
                                  (sunday, 1, "d", None, *[5] * 5)], LIVE)
    rows = feature_drift(live, history).collect()
    want = 2 * 0.4 * log(5) + 8 * (0.0001 - 0.1) * log(0.001)
    assert len(rows) == 6
    for row in rows:
        assert (str(row.week_start), row.rows, row.outside_share) == ("2024-09-02", 2, 0.5)
        assert abs(row.drift - want) < 1e-9


def test_one_value_only_and_no_history(spark):
    history = spark.createDataFrame([(1, *[7] * 6)] * 3, HISTORY)
    live = spark.createDataFrame([(datetime(2024, 9, 2, 12), 1, "a", *[7] * 6)], LIVE)
    assert [abs(r.drift) < 1e-12 for r in feature_drift(live, history).collect()] == [True] * 6
    assert feature_drift(live, history.limit(0)).count() == 0
