"""The command line runs a job over a tables folder and writes its result."""

from __future__ import annotations

from conftest import as_bag
from tripline.__main__ import main
from tripline.plans import jobs


def test_job_writes_its_result(spark, data_root, tmp_path):
    out = str(tmp_path / "top")
    assert main(["job", "top_revenue_zones", "--tables", f"{data_root}/sf0.001", "--output", out]) == 0
    expected = jobs.top_revenue_zones(spark, f"{data_root}/sf0.001").collect()
    assert as_bag(spark.read.parquet(out).collect()) == as_bag(expected)


def test_unknown_job_is_refused(spark, data_root):
    assert main(["job", "no_such_job", "--tables", f"{data_root}/sf0.001"]) == 2
