"""The command line runs jobs and rebuilds."""

import os

from martforge.__main__ import job_names, main


def test_job_list_covers_the_jobs():
    names = job_names()
    assert "monthly_growth" in names and "rebuild_star_schema" in names and "_file_lines" not in names


def test_run_writes_a_job_result(spark, sf001, scratch, capsys):
    out = os.path.join(scratch, "growth")
    assert main(["run", "monthly_growth", sf001, "--out", out], spark=spark) == 0
    assert spark.read.parquet(out).count() == 36
    assert main(["run", "staging_counts", sf001], spark=spark) == 0
    assert "total_stg_orders" in capsys.readouterr().out


def test_rebuild_and_resume(spark, sf001, scratch, capsys):
    root = os.path.join(scratch, "model")
    assert main(["rebuild", sf001, root], spark=spark) == 0
    assert main(["rebuild", sf001, root, "--resume"], spark=spark) == 0
    assert "customer_kpis" in capsys.readouterr().out
