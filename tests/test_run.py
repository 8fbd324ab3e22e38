"""The command-line runner finds jobs by name."""

import pytest

from rankcast import run
from rankcast.plans import history_jobs
from rankcast.streaming import monitors


def test_finds_batch_and_streaming_jobs():
    assert run.find_job("points_deductions") is history_jobs.points_deductions
    assert run.find_job("upsert_current_standings") is monitors.upsert_current_standings
    with pytest.raises(SystemExit):
        run.find_job("no_such_job")
