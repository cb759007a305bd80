"""The command line runs a job by name and writes its result."""

from mercato.__main__ import jobs, main
from tests.conftest import data_dir


def test_every_plan_is_runnable_by_name():
    names = jobs()
    assert {"overall_kpis", "rfm_summary", "clean_catalog_export", "full_refresh_run", "null_profile"} <= set(names)


def test_writes_the_result(spark, tmp_path):
    out = str(tmp_path / "out")
    assert main(["payment_methods", data_dir("sf0.01"), "--out", out]) == 0
    assert spark.read.parquet(out).count() == 4
