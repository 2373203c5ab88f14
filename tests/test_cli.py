"""The command line lists the jobs and runs one."""

from __future__ import annotations

import os
import tempfile

from tests.conftest import data_root
from tillroll.__main__ import job_names, main


def test_lists_every_job(capsys):
    assert main(["--list"]) == 0
    listed = capsys.readouterr().out.split()
    assert listed == job_names()
    assert {"monthly_revenue", "purchase_sequence", "store_load", "monthly_revenue_stream"} <= set(listed)


def test_runs_a_job_into_parquet(spark):
    out = tempfile.mkdtemp(prefix="cli-") + "/range"
    assert main(["order_date_range", os.path.join(data_root(), "sf0.001"), "--out", out]) == 0
    row = spark.read.parquet(out).first()
    assert row.first_order_date <= row.last_order_date
