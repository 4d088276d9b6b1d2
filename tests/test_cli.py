"""The command-line entry."""

import pytest

from attrition.__main__ import jobs, main
from tests.support import tables


def test_lists_jobs(capsys):
    assert main(["--list"]) == 0
    listed = capsys.readouterr().out.split()
    assert "churn_training_job" in listed and "drift_monitor_stream" in listed and listed == sorted(listed)
    assert all(callable(f) for f in jobs().values())


def test_runs_a_job_into_a_folder(spark, tmp_path):
    out = str(tmp_path / "balance")
    assert main(["label_balance", tables("sf0.001"), "--out", out]) == 0
    rows = spark.read.parquet(out).collect()
    assert {r["label"] for r in rows} == {0, 1}


def test_unknown_job_fails():
    with pytest.raises(SystemExit):
        main(["no_such_job", "/nowhere"])
