"""The command line runs a job and prints its rows."""

from __future__ import annotations

from tillroll.__main__ import main


def test_run_prints_the_job_rows(spark, small_dir, capsys):
    assert main(["run", "stores_by_country", small_dir, "--rows", "3"]) == 0
    out = capsys.readouterr().out
    assert "total_no_stores" in out and "GB" in out
