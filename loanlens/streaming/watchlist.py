"""The SMA-2 watchlist, kept current per loan as snapshots stream in.

Each micro-batch is reduced to loan-month versions: per loan and due month the
latest load time seen, the fingerprint, DPD and branch of the row loaded then,
and whether different rows were. Versions are kept in a partition per batch and
combined when the list is read (the later load wins; different fingerprints at
equal load times are a conflict, which is never hidden). A loan is listed when
its latest valid month (no conflicting versions, DPD present) is at 61-90 DPD,
so a restatement or a later month out of that range removes it.
"""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import BinaryType, BooleanType, IntegerType, LongType, StringType, StructField, StructType

from ..batches import read_batches, write_batch
from ..functions import ladder
from ..functions.periods import micros_since_epoch, year_month
from ..operators.spread import spread_by
from ..sources import schemas
from .history import snapshot_stream, start_batches

STATE_SCHEMA = StructType([
    StructField("loan_id", StringType()),
    StructField("year_month", StringType()),
    StructField("loaded", LongType()),
    StructField("fingerprint", BinaryType()),
    StructField("conflict", BooleanType()),
    StructField("dpd", IntegerType()),
    StructField("branch_id", StringType()),
])


def loan_month_versions(snapshots: DataFrame) -> DataFrame:
    """Per loan and due month of `snapshots`: latest load, its row's fingerprint, DPD and branch, and whether other rows share it."""
    row = F.struct(*[f.name for f in schemas.LOAN_MONTHS.fields])
    rows = snapshots.select(
        "loan_id", year_month("due_date").alias("year_month"), micros_since_epoch("loaded_at").alias("loaded"),
        F.unhex(F.sha2(F.to_json(row), 256)).alias("fingerprint"), F.lit(False).alias("conflict"), "dpd", "branch_id",
    )
    return combine_versions(spread_by(rows, "loan_id", "year_month"))


def combine_versions(rows: DataFrame) -> DataFrame:
    """One version per loan and month from those of single rows or of several batches."""
    found = rows.groupBy("loan_id", "year_month").agg(
        F.max(F.struct("loaded", "fingerprint", "dpd", "branch_id")).alias("last"),
        F.min(F.struct((-F.col("loaded")).alias("k"), "fingerprint")).alias("lowest"),
        F.max(F.struct("loaded", "conflict")).alias("known"),
    )
    conflict = F.col("known.conflict") | (F.col("last.fingerprint") != F.col("lowest.fingerprint"))
    return found.select("loan_id", "year_month", "last.loaded", "last.fingerprint", conflict.alias("conflict"), "last.dpd", "last.branch_id")


def watchlist_from_state(state: DataFrame) -> DataFrame:
    """Loans whose latest valid month is at 61-90 DPD, from loan-month versions."""
    valid = state.filter(~F.col("conflict") & F.col("dpd").isNotNull())
    latest = valid.groupBy("loan_id").agg(F.max_by(F.struct("year_month", "dpd", "branch_id"), "year_month").alias("_l"))
    return latest.select(
        "loan_id", F.col("_l.year_month").alias("year_month"), F.col("_l.dpd").alias("dpd"), F.col("_l.branch_id").alias("branch_id")
    ).filter(ladder.is_sma2("dpd"))


def _path(root: str) -> str:
    return os.path.join(root, "loan_month_versions")


def apply_batch(batch: DataFrame, batch_id: int, root: str) -> None:
    write_batch(loan_month_versions(batch), _path(root), batch_id)


def start_sma2_watchlist(spark: SparkSession, source: str, root: str, files_per_batch: int | None = None, available_now: bool = True):
    return start_batches(snapshot_stream(spark, source, files_per_batch), os.path.join(root, "_checkpoint_watchlist"), available_now,
                         lambda batch, batch_id: apply_batch(batch, batch_id, root))


def read_sma2_watchlist(spark: SparkSession, root: str) -> DataFrame:
    """Loans on the list: latest valid month at 61-90 DPD, with urgency."""
    days = ladder.days_to_npa("dpd")
    # one exchange by loan serves the versions of its months and its latest month
    state = combine_versions(spread_by(read_batches(spark, _path(root), STATE_SCHEMA), "loan_id"))
    return watchlist_from_state(state).select(
        "loan_id", "year_month", "dpd", days.alias("days_to_npa"), ladder.urgency_tier(days).alias("urgency_tier"), "branch_id"
    )
