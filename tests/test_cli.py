"""The command-line runner: job lookup and a job written to Parquet."""

import os

import pytest

from tillroll.__main__ import main, resolve
from tillroll.plans import marts


def test_resolve_finds_plan_functions():
    assert resolve("marts.product_sales_mart") is marts.product_sales_mart
    for bad in ["marts", "nosuch.job", "marts.nosuch", "marts._write_mart"]:
        with pytest.raises(SystemExit):
            resolve(bad)


def test_job_written_as_parquet(spark, sf001, scratch):
    out = os.path.join(scratch, "cli-daily-revenue")
    assert main(["analytics.daily_order_revenue", sf001, "--output", out]) == 0
    written = spark.read.parquet(out)
    expected = resolve("analytics.daily_order_revenue")(spark, sf001)
    assert written.columns == expected.columns
    assert sorted(map(tuple, written.collect())) == sorted(map(tuple, expected.collect()))
    with pytest.raises(Exception):
        main(["analytics.daily_order_revenue", sf001, "--output", out])
    assert main(["analytics.daily_order_revenue", sf001, "--output", out, "--replace"]) == 0
