"""Command line entry."""

from __future__ import annotations

import os

import pytest

from sensorstream.__main__ import REPORTS, main


def test_report_writes_parquet(spark, small_dir, scratch_dir):
    out = os.path.join(scratch_dir, "status")
    assert main(["report", "status_report", "--data", small_dir, "--out", out]) == 0
    assert spark.read.parquet(out).count() == REPORTS["status_report"](spark, small_dir).count()


def test_monitor_drains_landed_topics(spark, small_dir, scratch_dir):
    args = ["monitor", "--landed", small_dir, "--checkpoints", f"{scratch_dir}/cp", "--output", f"{scratch_dir}/out",
            "--drain"]
    assert main(args) == 0
    assert sorted(os.listdir(f"{scratch_dir}/cp")) == ["combined_status", "humidity_alert", "temperature_alert"]


def test_monitor_needs_output_unless_fresh():
    with pytest.raises(SystemExit):
        main(["monitor", "--kafka", "broker:9092", "--checkpoints", "/unused"])


def test_hot_key_arguments():
    from sensorstream.__main__ import _hot_keys

    assert _hot_keys(["GD-0001:8", "a:b:2"]) == [("GD-0001", 8), ("a:b", 2)]
