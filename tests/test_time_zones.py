"""Results do not depend on the session time zone; timestamps in the feeds carry no zone."""

from __future__ import annotations

import pytest
from pyspark.sql import functions as F

from loanlens import jobs
from loanlens.functions.periods import micros_since_epoch

from .compare import assert_same_rows
from .conftest import data_dir


@pytest.fixture
def new_york(spark):
    before = spark.conf.get("spark.sql.session.timeZone")
    spark.conf.set("spark.sql.session.timeZone", "America/New_York")
    yield
    spark.conf.set("spark.sql.session.timeZone", before)


def test_microseconds_ignore_daylight_saving(spark, new_york):
    df = spark.createDataFrame([("2024-03-10 02:30:00.5",), ("2024-03-10 03:10:00",), ("1969-12-31 23:59:59.25",)], "s string")
    got = [r[0] for r in df.select(micros_since_epoch(F.col("s").cast("timestamp_ntz"))).collect()]
    assert got == [1710037800500000, 1710040200000000, -750000]


@pytest.mark.parametrize("name", ["late_snapshot_arrivals", "merge_loan_revisions", "monthly_delinquency", "worst_months"])
def test_same_result_in_any_session_zone(spark, name):
    utc = getattr(jobs, name)(spark, data_dir("odd")).collect()
    before = spark.conf.get("spark.sql.session.timeZone")
    spark.conf.set("spark.sql.session.timeZone", "America/New_York")
    try:
        other = getattr(jobs, name)(spark, data_dir("odd")).collect()
    finally:
        spark.conf.set("spark.sql.session.timeZone", before)
    assert_same_rows(other, utc, name)
