"""The loan-by-month history, maintained continuously from arriving snapshots.

Every micro-batch is reduced to the rows loaded last for each loan and month,
ties included, and kept in its own partition. Reading the history applies the
staging rules to the combined batches: the latest load wins, copies count
once, conflicting or DPD-less months are quarantined. A late row therefore
corrects its own month however late it arrives, and no watermark drops
anything. Monthly delinquency is computed from the history as it stands.
"""

from __future__ import annotations

import os
from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ..batches import read_batches, write_batch
from ..functions.exact import money_sum, money_sum_or_zero, pct
from ..operators.history import SNAPSHOT_COLUMNS, latest_snapshots, stage_history
from ..sources import schemas


#: Most bytes of arrived files that one micro-batch takes. Large arrivals in many files then need few batches.
BATCH_BYTES = 512 * 1024**2


def snapshot_stream(spark: SparkSession, source: str, files_per_batch: int | None = None) -> DataFrame:
    """The snapshot files under `source` as a stream, read with the declared schema.

    A micro-batch takes `files_per_batch` files, or up to `BATCH_BYTES` of them if that is None.
    """
    reader = spark.readStream.schema(schemas.LOAN_MONTHS)
    bound = ("maxFilesPerTrigger", files_per_batch) if files_per_batch else ("maxBytesPerTrigger", BATCH_BYTES)
    return reader.option(*bound).parquet(source)


def start_batches(stream: DataFrame, checkpoint: str, available_now: bool, apply: Callable[[DataFrame, int], None]):
    """Run `apply` on every micro-batch: all that have arrived, or one a minute from now on."""
    writer = stream.writeStream.foreachBatch(apply).option("checkpointLocation", checkpoint)
    return (writer.trigger(availableNow=True) if available_now else writer.trigger(processingTime="1 minute")).start()


def monthly_delinquency(history: DataFrame) -> DataFrame:
    """Per history month: loan-months, delinquent ones, delinquency rate and value-based PAR."""
    d = F.col("dpd")
    return history.groupBy("year_month").agg(
        F.count(F.lit(1)).cast("bigint").alias("loan_months"),
        F.count_if(d > 0).cast("bigint").alias("delinquent"),
        money_sum("loan_amount").alias("_exposure"),
        money_sum_or_zero(F.when(d > 0, F.col("loan_amount"))).alias("_at_risk"),
    ).select(
        "year_month", "loan_months", "delinquent",
        pct("delinquent", "loan_months", 2).alias("delinquency_rate_pct"),
        pct("_at_risk", "_exposure", 2).alias("par_pct"),
    )


def _latest(rows: DataFrame) -> DataFrame:
    return latest_snapshots(rows).select(*SNAPSHOT_COLUMNS)


def _path(root: str) -> str:
    return os.path.join(root, "snapshots")


def apply_batch(batch: DataFrame, batch_id: int, root: str) -> None:
    write_batch(_latest(batch), _path(root), batch_id)


def read_history(spark: SparkSession, root: str, products: DataFrame) -> DataFrame:
    """Accepted loan-months of the maintained history, in history column order."""
    return stage_history(read_batches(spark, _path(root), schemas.LOAN_MONTHS), products).accepted


def start_history_stream(spark: SparkSession, source: str, root: str, files_per_batch: int | None = None, available_now: bool = True):
    """Start the stream that maintains the history under `root`."""
    return start_batches(snapshot_stream(spark, source, files_per_batch), os.path.join(root, "_checkpoint"), available_now,
                         lambda batch, batch_id: apply_batch(batch, batch_id, root))


def read_monthly_delinquency(spark: SparkSession, root: str, products: DataFrame) -> DataFrame:
    """Per-month delinquency of the maintained history."""
    return monthly_delinquency(read_history(spark, root, products))
