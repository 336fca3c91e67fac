"""The command-line runner finds every job and writes a result."""

from __future__ import annotations

import tempfile

from comparing import data_dir
from landfall import cli


def test_run_writes_output(spark):
    out = tempfile.mkdtemp(prefix="cli-", dir="/tmp") + "/result"
    assert cli.main(["weather_daily_extremes", "--root", data_dir("sf0.001"), "--out", out]) == 0
    assert spark.read.parquet(out).count() > 0
