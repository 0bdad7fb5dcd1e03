"""Stage the raw loan extract into a clean book: one valid row per loan.

Steps: NaN becomes NULL; product and status labels are matched ignoring case
and surrounding blanks and written in canonical spelling; per loan the latest
extract wins (exact resends count once, conflicting latest versions are
quarantined); the winner is then checked against the rules the star schema
relies on, and a failing winner is quarantined with its reason rather than
falling back to an older version.
"""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import BooleanType, StringType, StructField, StructType

from ..functions.exact import nan_to_null
from ..functions.labels import canonical_status, label_key
from ..sources import schemas
from .latest import latest_versions
from .reference import bounded, product_lookup

BOOK_COLUMNS = [f.name for f in schemas.LOAN_BOOK.fields]
DOUBLE_COLUMNS = ("loan_amount", "interest_rate", "emi_amount", "amount_paid")
# Columns the star schema needs filled; the rest may be NULL.
OPTIONAL_COLUMNS = ("interest_rate", "tenure_months", "payment_date", "branch_name")
CALENDAR_START, CALENDAR_END = "2022-01-01", "2024-12-31"


@dataclass
class StagedBook:
    judged: DataFrame
    """The latest rows of each loan with canonical labels and `reason` (NULL if accepted)."""

    @property
    def accepted(self) -> DataFrame:
        """One row per accepted loan: 21 source columns and extract_ts."""
        return self.judged.filter(F.col("reason").isNull()).select(*BOOK_COLUMNS)

    @property
    def rejected(self) -> DataFrame:
        """Rejected rows with the source columns as read and a `reason`."""
        return self.judged.filter(F.col("reason").isNotNull()).select(
            *[F.col(f"_raw_{c}").alias(c) if c in ("product_type", "loan_status") else F.col(c) for c in BOOK_COLUMNS],
            "reason",
        )


def without_nan(df: DataFrame, cols=DOUBLE_COLUMNS) -> DataFrame:
    return df.withColumns({c: nan_to_null(c) for c in cols if c in df.columns})


def book_rules(cols: list[str]) -> list[tuple[str, str]]:
    """(reason, failing SQL condition) in the order reasons are reported.

    Conditions read the raw text columns and the lookup flags `_product_id`,
    `_status` and `_branch_known` added by `judge_book_rows`.
    """
    checks = [(f"null_{c}", f"`{c}` IS NULL") for c in cols if c not in OPTIONAL_COLUMNS]
    calendar = f"BETWEEN DATE'{CALENDAR_START}' AND DATE'{CALENDAR_END}'"
    checks += [
        ("unknown_product", "_product_id IS NULL"),
        ("unknown_status", "_status IS NULL"),
        ("unknown_branch", "_branch_known IS NULL"),
        ("disbursement_date_out_of_range", f"NOT (disbursement_date {calendar})"),
        ("due_date_out_of_range", f"NOT (due_date {calendar})"),
    ]
    checks += [(f"too_long_{c}", f"length(`{c}`) > {most}") for c, most in schemas.MAX_LENGTH.items() if c in cols]
    return checks


def first_failure(checks: list[tuple[str, str]]) -> Column:
    """The reason of the first failing check, or NULL; one SQL expression."""
    arms = " ".join(f"WHEN {cond} THEN '{reason}'" for reason, cond in checks)
    return F.expr(f"CASE {arms} END")


def judge_book_rows(rows: DataFrame, products: DataFrame, branches: DataFrame) -> DataFrame:
    """`rows` with canonical labels and the first failed load rule as `reason` (NULL if valid).

    The raw product and status text are kept as `_raw_product_type` and
    `_raw_loan_status` for the quarantine.
    """
    lookup = product_lookup(products).select(
        "_product_key", F.col("product_id").alias("_product_id"), "_canonical_product"
    )
    known_branches = bounded(branches.select("branch_id", F.lit(True).alias("_branch_known")).dropDuplicates(["branch_id"]))
    judged = (
        rows.withColumn("_product_key", label_key("product_type"))
        .join(lookup, "_product_key", "left")
        .join(known_branches, "branch_id", "left")
        .withColumn("_status", canonical_status("loan_status"))
    )
    rules = book_rules(BOOK_COLUMNS)
    if "_conflict" in rows.columns:
        rules = [("conflicting_latest_versions", "_conflict"), *rules]
    return judged.withColumn("reason", first_failure(rules)).select(
        *[c for c in BOOK_COLUMNS if c not in ("product_type", "loan_status")],
        F.col("_canonical_product").alias("product_type"),
        F.col("_status").alias("loan_status"),
        F.col("product_type").alias("_raw_product_type"),
        F.col("loan_status").alias("_raw_loan_status"),
        "reason",
    )


def stage_book(loan_book: DataFrame, products: DataFrame, branches: DataFrame) -> StagedBook:
    raw = without_nan(loan_book.select(*BOOK_COLUMNS))
    versions = latest_versions(raw, ["loan_id"], "extract_ts")
    return StagedBook(judge_book_rows(versions.latest, products, branches))


def write_staged_book(staged: StagedBook, path: str) -> None:
    """Write accepted and rejected rows in one pass, in a folder for each."""
    staged.judged.withColumn("accepted", F.col("reason").isNull()).write.partitionBy("accepted").parquet(path)


def read_staged_book(spark: SparkSession, path: str) -> StagedBook:
    """The written book; reading accepted rows touches neither the rejected ones nor unused columns."""
    schema = StructType([*schemas.LOAN_BOOK.fields, *(StructField(c, StringType()) for c in ("_raw_product_type", "_raw_loan_status", "reason")),
                         StructField("accepted", BooleanType())])
    rows = spark.read.schema(schema).parquet(path)
    return PublishedBook(rows)


class PublishedBook(StagedBook):
    """A staged book read from its table, where a folder separates accepted rows."""

    @property
    def accepted(self) -> DataFrame:
        return self.judged.filter("accepted").select(*BOOK_COLUMNS)


def quarantine_summary(staged: StagedBook) -> DataFrame:
    """Rejected extract rows and loans per rejection reason."""
    return staged.rejected.groupBy("reason").agg(
        F.count(F.lit(1)).cast("bigint").alias("rejected_rows"),
        F.count_distinct("loan_id").cast("bigint").alias("loans"),
    )
