"""The job catalogue and the command line."""

from __future__ import annotations

import inspect

import pytest

from eventide.__main__ import main
from eventide.jobs import JOBS, PASSED
from eventide.sinks.scans import record_scan


def test_every_job_takes_spark_and_folder():
    for name, fn in JOBS.items():
        params = list(inspect.signature(fn).parameters)
        assert params[:2] == ["spark", "folder"], name
        assert fn.__name__ == name


def test_list(capsys):
    main(["--list"])
    assert set(capsys.readouterr().out.split()) == set(JOBS)


def test_job_writes_output(spark, sf, tmp_path):
    out = tmp_path / "producers"
    JOBS["events_by_producer"](spark, sf).write.parquet(str(out))
    assert spark.read.parquet(str(out)).count() > 0


@pytest.mark.parametrize("name", sorted(JOBS))
def test_job_runs_on_odd_tables(spark, odd, name):
    df = JOBS[name](spark, odd)
    df.write.format("noop").mode("overwrite").save()
    assert df.columns


def test_scans_share_one_table_and_keep_text_ids(spark, tmp_path):
    results = spark.createDataFrame([("t", "rows", "pass", 3.0)],
                                    "table_name string, check_name string, outcome string, observed_value double")
    for scan_id in ("007", "2026-03-01"):
        rows = record_scan(spark, results, scan_id, "2026-03-09T00:05:00Z", str(tmp_path / "scans")).collect()
        assert [(r.scan_id, r.check_name, r.observed_value) for r in rows] == [(scan_id, "t: rows", 3.0)]


def test_failed_check_is_no_pass(spark):
    for outcome in ("pass", "fail"):
        made = spark.createDataFrame([("pass",), (outcome,)], "outcome string")
        assert PASSED["quality_scan"](made) == (outcome == "pass")
