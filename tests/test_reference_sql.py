"""Each job with reference SQL returns exactly what the SQL states."""

import pytest
from rankcast.plans.reference_sql import reference_queries
from tests.compare import assert_same_rows, duck
REFERENCE = reference_queries()


@pytest.fixture(scope="module")
def con(sf001):
    return duck(sf001)


# Seasons whose training rows are fewer than a few times the model's seven
# terms have no unique least-squares fit; the job returns the minimum-norm one,
# which elimination in SQL cannot state.
DETERMINED_ONLY = {"holdout_rmse_by_season": "train_rows >= 30"}


@pytest.mark.parametrize("name", ["upsert_current_standings", "latest_prediction_per_club",
                                  "standing_versions"])
def test_streaming_forms_match_reference_sql(spark, sf001, con, name):
    from rankcast.streaming import monitors
    got = getattr(monitors, name)(spark, sf001)
    want = con.sql(REFERENCE[name])
    assert [c.lower() for c in got.columns] == [c.lower() for c in want.columns]
    assert_same_rows(got.collect(), want.fetchall())
