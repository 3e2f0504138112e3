"""The command-line runner."""

from __future__ import annotations

from featurekiln.__main__ import available, main


def test_runner_lists_every_job_and_writes_results(spark, data_root, tmp_path):
    names = available()
    assert {"build_daily_features", "export_online", "stream_window_counts", "snapshot_coverage"} <= set(names)
    assert "read_table" not in names
    out = tmp_path / "serving"
    assert main(["serving_view", f"{data_root}/sf0.001", "--show", "0", "--out", str(out)]) == 0
    assert spark.read.parquet(str(out)).count() > 0
