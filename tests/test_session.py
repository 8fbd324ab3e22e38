"""Shared folders come from the session's settings."""

from rankcast.session import checkpoint_root, new_work_dir


def test_work_dirs_live_under_the_checkpoint_root(spark):
    root = checkpoint_root(spark)
    first, second = new_work_dir(spark, "job"), new_work_dir(spark, "job")
    assert first.startswith(root) and second.startswith(root) and first != second
    assert spark.sparkContext.getCheckpointDir()
