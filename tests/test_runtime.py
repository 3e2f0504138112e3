"""Session helpers: scratch folders."""

from __future__ import annotations

from featurekiln.runtime import checkpoint_root, new_work_dir


def test_work_dirs_live_under_the_checkpoint_root(spark):
    root = checkpoint_root(spark)
    first, second = new_work_dir(spark, "job"), new_work_dir(spark, "job")
    assert first.startswith(root.rstrip("/") + "/featurekiln/job-") and first != second
