"""The command line finds every job and runs one."""

from __future__ import annotations

import os

from blockcast import cli


def test_jobs_are_found():
    names = cli.jobs()
    for n in ("naive_last_day_mae", "compose_time", "star_load_flat", "streaming_hourly_ingest",
              "traffic_quantile_forecast", "parse_listing", "meter_outages"):
        assert n in names
    assert cli.main(["--list"]) == 0


def test_run_writes_output(spark, sf0001, scratch):
    out = os.path.join(scratch, "cli-out")
    assert cli.main(["naive_last_day_mae", sf0001, "--out", out]) == 0
    assert spark.read.parquet(out).count() > 0
