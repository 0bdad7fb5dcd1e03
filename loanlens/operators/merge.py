"""Merge loan extract versions into the fact table, batch by batch.

Each extract row is judged on its own (NaN is NULL, labels canonical, the
load rules of the staged book); rejected rows never reach the fact. A batch
holds the rows of one extract period, reduced to the latest accepted version
per loan, in a partition of its own. Reading the fact reduces all batches by
the same rule: the latest version of a loan wins, and distinct versions that
share its latest extract time hold the loan out of the fact until a later one
resolves it. The result does not depend on the size of batches, and applying
one again changes nothing.

Each batch also holds one row without a loan, which notes the number and a
checksum of its period's rows. A later run applies new periods, and those
whose rows have changed or gone since; a changed period replaces its batch.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import BooleanType, StringType, StructField, StructType

from ..batches import read_batches, write_batch
from ..functions.periods import micros_since_epoch
from ..sources import schemas
from ..workspace import written
from .staging import BOOK_COLUMNS, judge_book_rows, without_nan
from .star import fact_loan_payments

DEFAULT_BATCH_DAYS = 31
#: Noted for an applied period that has no accepted rows any more.
GONE = "0"
STATE_SCHEMA = StructType([*schemas.LOAN_BOOK.fields, StructField("conflict", BooleanType()), StructField("period", StringType())])


def batch_of(ts_col: str, batch_days: int):
    """Batch number of an extract time: whole `batch_days` periods since 1970-01-01."""
    return F.floor(F.datediff(F.to_date(F.col(ts_col)), F.lit("1970-01-01").cast("date")) / F.lit(batch_days)).cast("long")


def accepted_rows(loan_book: DataFrame, products: DataFrame, branches: DataFrame) -> DataFrame:
    """Every extract row that passes the load rules on its own, with canonical labels."""
    judged = judge_book_rows(without_nan(loan_book.select(*BOOK_COLUMNS)), products, branches)
    return judged.filter(F.col("reason").isNull()).select(*BOOK_COLUMNS)


def latest_per_loan(rows: DataFrame) -> DataFrame:
    """One row per loan: its latest version, and whether distinct versions share that time.

    `rows` are extract rows, or earlier results of this function with their
    `conflict`. A partial aggregate per loan keeps the smallest and largest
    full row at the latest time, so memory per loan is constant.
    """
    if "conflict" not in rows.columns:
        rows = rows.withColumn("conflict", F.lit(False))
    body = F.struct(*[F.col(c) for c in [*BOOK_COLUMNS, "conflict"] if c not in ("loan_id", "extract_ts")])
    ts_key = micros_since_epoch("extract_ts")
    agg = rows.groupBy("loan_id").agg(
        F.max(F.struct(ts_key.alias("k"), body.alias("row"))).alias("_hi"),
        F.min(F.struct((-ts_key).alias("k"), body.alias("row"))).alias("_lo"),
        F.max("extract_ts").alias("extract_ts"),
    )
    conflict = ~F.col("_hi.row").eqNullSafe(F.col("_lo.row")) | F.col("_hi.row.conflict")
    return agg.select(
        *[F.col(c) if c in ("loan_id", "extract_ts") else F.col(f"_hi.row.{c}").alias(c) for c in BOOK_COLUMNS],
        conflict.alias("conflict"),
    )


def merge_in_batches(
    spark: SparkSession,
    loan_book: DataFrame,
    products: DataFrame,
    branches: DataFrame,
    root: str,
    batch_days: int = DEFAULT_BATCH_DAYS,
    max_batches: int | None = None,
) -> int:
    """Apply every new or changed batch in extract order; returns the batches applied now.

    `max_batches` stops early (as a crash or a scheduled window would); a later
    call resumes where this one stopped. Batches of one fact keep their length.
    """
    rows = written(accepted_rows(loan_book, products, branches).withColumn("_batch", batch_of("extract_ts", batch_days)), "accepted_versions")
    checksum = F.sum(F.xxhash64(*BOOK_COLUMNS).cast("decimal(38,0)"))
    now = {r["_batch"]: f"{r.n}:{r.checksum}" for r in rows.groupBy("_batch").agg(F.count(F.lit(1)).alias("n"), checksum.alias("checksum")).collect()}
    applied = {r.batch: r.period for r in read_batches(spark, root, STATE_SCHEMA).filter("loan_id IS NULL").select("batch", "period").collect()}
    due = sorted(k for k in now.keys() | applied.keys() if applied.get(k) != now.get(k, GONE))[:max_batches]
    for k in due:
        note = spark.createDataFrame([(now.get(k, GONE),)], "period string")
        write_batch(latest_per_loan(rows.filter(F.col("_batch") == k)).unionByName(note, allowMissingColumns=True).select(*STATE_SCHEMA.fieldNames()), root, k)
    return len(due)


def merged_fact(spark: SparkSession, root: str, products: DataFrame) -> DataFrame:
    """Fact rows of every loan with an accepted, unconflicted latest version."""
    versions = read_batches(spark, root, STATE_SCHEMA).filter("loan_id IS NOT NULL")
    return fact_loan_payments(latest_per_loan(versions).filter(~F.col("conflict")).select(*BOOK_COLUMNS), products)
