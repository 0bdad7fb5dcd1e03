"""Stage the monthly snapshots into a loan-by-month history.

One row per loan and due month (`year_month`, the due date as `yyyy-MM`).
Exact redeliveries count once; the row loaded last wins, so a restatement
replaces the earlier figures of its own month only. Months whose latest rows
disagree, and winners without a DPD, are quarantined. Product and status
labels are written in canonical spelling where they match; other text stays
as read.
"""

from __future__ import annotations

from collections.abc import Callable
from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import BooleanType, StringType, StructField, StructType

from ..functions.labels import label_key, status_or_as_read
from ..functions.periods import year_month
from ..sources import schemas
from .latest import latest_versions
from .reference import product_lookup
from .spread import partitions_for, spread_by
from .staging import without_nan

SNAPSHOT_COLUMNS = [f.name for f in schemas.LOAN_MONTHS.fields]
HISTORY_COLUMNS = list(schemas.HISTORY_COLUMNS)


@dataclass
class StagedHistory:
    judged: DataFrame
    """The latest rows per loan and month with `reason` (NULL if accepted)."""

    @property
    def accepted(self) -> DataFrame:
        """One row per loan and month, in history column order."""
        return self.judged.filter(F.col("reason").isNull()).select(*HISTORY_COLUMNS)

    @property
    def rejected(self) -> DataFrame:
        return self.judged.filter(F.col("reason").isNotNull()).select(*HISTORY_COLUMNS, "reason")


class PublishedHistory(StagedHistory):
    """A staged history read from its table, where folders separate accepted rows and months."""

    @property
    def accepted(self) -> DataFrame:
        return self.judged.filter("accepted").select(*HISTORY_COLUMNS)


def conform_labels(df: DataFrame, products: DataFrame) -> DataFrame:
    """Canonical product and status spelling; unmatched text, and text of rows in conflict, stays as read."""
    lookup = product_lookup(products).select("_product_key", "_canonical_product")
    settled = ~F.col("_conflict")
    return (
        df.withColumn("_product_key", label_key("product_type"))
        .join(lookup, "_product_key", "left")
        .withColumn("product_type", F.coalesce(F.when(settled, F.col("_canonical_product")), "product_type"))
        .withColumn("loan_status", F.when(settled, status_or_as_read("loan_status")).otherwise(F.col("loan_status")))
        .drop("_product_key", "_canonical_product")
    )


def by_loan_month(rows: DataFrame) -> DataFrame:
    """Rows hash-partitioned by loan and month."""
    return spread_by(rows, "loan_id", "year_month")


def by_month(rows: DataFrame) -> DataFrame:
    """Rows range-partitioned by month and loan, for a write partitioned by month.

    Each task then writes a few month folders, and a large month still spreads
    over many tasks instead of landing in one.
    """
    return rows.repartitionByRange(partitions_for(rows), "year_month", "loan_id")


def latest_snapshots(loan_months: DataFrame, place: Callable[[DataFrame], DataFrame] = by_loan_month) -> DataFrame:
    """The distinct rows loaded last for each loan and month, with year_month and `_conflict`.

    `place` partitions the raw rows so that those of a loan and month meet in one task; they stay there.
    """
    raw = without_nan(loan_months.select(*SNAPSHOT_COLUMNS)).withColumn("year_month", year_month("due_date"))
    return latest_versions(place(raw), ["loan_id", "year_month"], "loaded_at").latest


def stage_history(loan_months: DataFrame, products: DataFrame, place: Callable[[DataFrame], DataFrame] = by_loan_month) -> StagedHistory:
    reason = F.when(F.col("_conflict"), F.lit("conflicting_latest_versions")).when(F.col("dpd").isNull(), F.lit("null_dpd"))
    judged = conform_labels(latest_snapshots(loan_months, place), products).withColumn("reason", reason)
    return StagedHistory(judged.select(*HISTORY_COLUMNS, "reason"))


def write_history(loan_months: DataFrame, products: DataFrame, path: str) -> None:
    """Stage the snapshots and write accepted and rejected rows in one pass, partitioned by outcome and month."""
    rows = stage_history(loan_months, products, by_month).judged.withColumn("accepted", F.col("reason").isNull())
    rows.write.partitionBy("accepted", "year_month").parquet(path)


def read_history(spark: SparkSession, path: str) -> StagedHistory:
    schema = StructType([*schemas.LOAN_MONTHS.fields, StructField("reason", StringType()), StructField("accepted", BooleanType()),
                         StructField("year_month", StringType())])
    return PublishedHistory(spark.read.schema(schema).parquet(path))
