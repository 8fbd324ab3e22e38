"""Results do not depend on partitioning or arrival order."""

import pytest
from rankcast.plans import history_jobs, request_jobs
from tests.compare import assert_same_rows


@pytest.mark.parametrize("job", [request_jobs.predict_what_if, request_jobs.simulate_season,
                                 request_jobs.chat_sessions, history_jobs.season_table_audit])
def test_same_rows_at_any_partition_count(spark, sf001, job):
    results = []
    before = spark.conf.get("spark.sql.shuffle.partitions")
    try:
        for n in ("1", "7"):
            spark.conf.set("spark.sql.shuffle.partitions", n)
            results.append(job(spark, sf001).collect())
    finally:
        spark.conf.set("spark.sql.shuffle.partitions", before)
    assert_same_rows(results[0], results[1], rel=1e-12, abs_tol=1e-12)
