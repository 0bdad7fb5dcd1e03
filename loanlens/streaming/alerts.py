"""Streaming reports over arriving snapshots: NPA alerts, and arrivals per day.

Each micro-batch is aggregated on its own and kept in its own partition; reading
the report combines the batches. A late or restated row counts whenever it
arrives, there is no growing streaming state, and a replayed micro-batch
replaces its first attempt.
"""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import LongType, StringType, StructField, StructType, TimestampNTZType

from ..batches import read_batches, write_batch
from ..functions import ladder
from ..functions.periods import micros_since_epoch, year_month
from .history import snapshot_stream, start_batches

LATE_AFTER_DAYS = 30
ALERT_SCHEMA = StructType([
    StructField("loan_id", StringType()),
    StructField("first_npa_month", StringType()),
    StructField("alert_loaded_at", TimestampNTZType()),
])
ARRIVAL_SCHEMA = StructType([
    StructField("window_start", TimestampNTZType()),
    StructField("branch_id", StringType()),
    StructField("rows", LongType()),
    StructField("late_rows", LongType()),
])


def npa_alerts(snapshots: DataFrame) -> DataFrame:
    """Per loan that ever shows DPD 91 or more: first such month and first load time."""
    return (
        snapshots.filter(ladder.is_npa("dpd"))
        .withColumn("year_month", year_month("due_date"))
        .groupBy("loan_id")
        .agg(F.min("year_month").alias("first_npa_month"), F.min("loaded_at").alias("alert_loaded_at"))
    )


def late_flag(due_date: str = "due_date", loaded_at: str = "loaded_at", days: int = LATE_AFTER_DAYS):
    month_end = F.add_months(F.trunc(due_date, "month"), 1).cast("timestamp_ntz")
    return micros_since_epoch(loaded_at) - micros_since_epoch(month_end) > days * 86_400_000_000


def arrivals_by_day(snapshots: DataFrame) -> DataFrame:
    """Rows and late rows per calendar day of loading and branch."""
    return (
        snapshots.withColumn("_late", late_flag())
        .groupBy(F.window("loaded_at", "1 day").alias("w"), "branch_id")
        .agg(F.count(F.lit(1)).alias("rows"), F.count_if("_late").alias("late_rows"))
        .select(F.col("w.start").alias("window_start"), "branch_id", "rows", "late_rows")
    )


def _first_alerts(rows: DataFrame) -> DataFrame:
    return rows.groupBy("loan_id").agg(F.min("first_npa_month").alias("first_npa_month"), F.min("alert_loaded_at").alias("alert_loaded_at"))


def _summed_arrivals(rows: DataFrame) -> DataFrame:
    return rows.groupBy("window_start", "branch_id").agg(F.sum("rows").alias("rows"), F.sum("late_rows").alias("late_rows"))


def _alerts_path(root: str) -> str:
    return os.path.join(root, "npa_alerts")


def _arrivals_path(root: str) -> str:
    return os.path.join(root, "arrivals_by_day")


def start_npa_alerts(spark: SparkSession, source: str, root: str, files_per_batch: int | None = None, available_now: bool = True):
    return start_batches(snapshot_stream(spark, source, files_per_batch), os.path.join(root, "_checkpoint_npa_alerts"), available_now,
                         lambda batch, batch_id: write_batch(npa_alerts(batch), _alerts_path(root), batch_id))


def read_npa_alerts(spark: SparkSession, root: str) -> DataFrame:
    return _first_alerts(read_batches(spark, _alerts_path(root), ALERT_SCHEMA))


def start_arrivals_by_day(spark: SparkSession, source: str, root: str, files_per_batch: int | None = None, available_now: bool = True):
    return start_batches(snapshot_stream(spark, source, files_per_batch), os.path.join(root, "_checkpoint_arrivals"), available_now,
                         lambda batch, batch_id: write_batch(arrivals_by_day(batch), _arrivals_path(root), batch_id))


def read_arrivals_by_day(spark: SparkSession, root: str) -> DataFrame:
    return _summed_arrivals(read_batches(spark, _arrivals_path(root), ARRIVAL_SCHEMA))
