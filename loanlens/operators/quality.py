"""Data-quality checks on the raw loan extract, returned as data.

Every check reads the extract as delivered, resends included. NaN counts as
NULL and labels compare ignoring case and surrounding blanks. All global
checks come from a single aggregate over one scan (`check_counters`). The full
run reads the extract twice: once for all counters, grouped by product, and
once for repeated loan ids.
Rule rows have the shape (check_id, rule, rows_checked, violations, passed).
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ..functions.exact import pct
from ..functions.labels import canonical_status, label_key
from ..functions.ladder import BUCKETS, LADDER, TARGET_MIX
from ..sources import schemas
from ..workspace import written
from .reference import product_lookup
from .staging import without_nan

SOURCE_COLUMNS = schemas.LOAN_FIELDS
NULLABLE = ("payment_date",)
DATE_LOW, DATE_HIGH = "2022-01-01", "2023-12-31"
DPD_HIGHEST = 365
CHECKS_RUN = 8

# (check_id, rule) of the global rules after V1 and V2, in report order.
GLOBAL_RULES = (
    ("V3", "npa_dpd_below_91"),
    ("V3", "written_off_dpd_below_91"),
    ("V3", "closed_dpd_above_0"),
    ("V4", "unpaid_with_amount"),
    ("V4", "paid_without_amount"),
    ("V5", "disbursement_in_range"),
    ("V6", "dpd_negative"),
    ("V6", "dpd_above_365"),
)


# SQL condition of each global rule, over a `_status` column of canonical statuses;
# a NULL operand is no violation.
_VIOLATION_SQL = {
    "npa_dpd_below_91": "_status = 'NPA' AND dpd < 91",
    "written_off_dpd_below_91": "_status = 'Written-Off' AND dpd < 91",
    "closed_dpd_above_0": "_status = 'Closed' AND dpd > 0",
    "unpaid_with_amount": "payment_date IS NULL AND amount_paid > 0",
    "paid_without_amount": "payment_date IS NOT NULL AND amount_paid = 0",
    "disbursement_in_range": f"NOT (disbursement_date BETWEEN DATE'{DATE_LOW}' AND DATE'{DATE_HIGH}')",
    "dpd_negative": "dpd < 0",
    "dpd_above_365": f"dpd > {DPD_HIGHEST}",
}


def _counts() -> list[str]:
    """SQL aggregates of the global checks that need no grouping by loan."""
    aggs = ["count(1) AS rows_read"]
    aggs += [f"count_if(`{c}` IS NULL) AS `null_{c}`" for c in SOURCE_COLUMNS]
    aggs += [f"count_if({_VIOLATION_SQL[rule]}) AS `{rule}`" for _, rule in GLOBAL_RULES]
    aggs += ["min(disbursement_date) AS earliest_date", "max(disbursement_date) AS latest_date"]
    for i, (_, lo, hi) in enumerate(LADDER):
        cond = f"dpd >= {lo}" if hi is None else f"dpd BETWEEN {lo} AND {hi}"
        aggs.append(f"count_if({cond}) AS bucket_{i}")
    return aggs


def check_counters(loan_book: DataFrame) -> DataFrame:
    """One row with every global counter of the quality run."""
    raw = without_nan(loan_book).withColumn("_status", canonical_status("loan_status"))
    return raw.agg(*[F.expr(a) for a in [*_counts(), "count(DISTINCT loan_id) AS distinct_loans"]])


def counters_by_product(loan_book: DataFrame, products: DataFrame) -> DataFrame:
    """Global counters and amount checks per known product, and in one row for all other rows."""
    lookup = product_lookup(products).select("_product_key", F.col("_canonical_product").alias("product"), "min_amount", "max_amount")
    raw = without_nan(loan_book).withColumns({"_status": canonical_status("loan_status"), "_product_key": label_key("product_type")})
    outside = "count_if(loan_amount < min_amount OR loan_amount > max_amount) AS amount_outside"
    return raw.join(lookup, "_product_key", "left").groupBy("product").agg(*[F.expr(a) for a in [*_counts(), outside]])


def totals(counters: DataFrame) -> DataFrame:
    """`counters_by_product` over all products, in one row."""
    whole = {"earliest_date": F.min, "latest_date": F.max}
    return counters.agg(*[whole[c](c).alias(c) if c in whole else F.coalesce(F.sum(c), F.lit(0)).alias(c) for c in counters.columns if c != "product"])


def _rule_rows(counters: DataFrame, rows: list[tuple[str, str, str]]) -> DataFrame:
    """(check_id, rule, counter column) -> rule rows."""
    pairs = ", ".join(f"'{cid}', '{rule}', `{col}`" for cid, rule, col in rows)
    out = counters.selectExpr("rows_read", f"stack({len(rows)}, {pairs}) as (check_id, rule, violations)")
    return out.select(
        "check_id", "rule", F.col("rows_read").cast("bigint").alias("rows_checked"),
        F.col("violations").cast("bigint").alias("violations"),
    )


def _passed(df: DataFrame, always=None) -> DataFrame:
    ok = F.col("violations") == 0
    return df.withColumn("passed", ok if always is None else ok | always)


def dq_nulls(counters: DataFrame) -> DataFrame:
    rows = _rule_rows(counters, [("V1", c, f"null_{c}") for c in SOURCE_COLUMNS])
    return _passed(rows, F.col("rule").isin(*NULLABLE))


def dq_duplicate_keys(counters: DataFrame) -> DataFrame:
    c = counters.withColumn("dup", F.col("rows_read") - F.col("distinct_loans"))
    return _passed(_rule_rows(c, [("V2", "duplicate_loan_id", "dup")]))


def _global(counters: DataFrame, check_id: str) -> DataFrame:
    return _passed(_rule_rows(counters, [(cid, r, r) for cid, r in GLOBAL_RULES if cid == check_id]))


def dq_status_dpd(counters: DataFrame) -> DataFrame:
    return _global(counters, "V3")


def dq_payment(counters: DataFrame) -> DataFrame:
    return _global(counters, "V4")


def dq_date_range(counters: DataFrame) -> DataFrame:
    rows = _global(counters, "V5")
    return rows.crossJoin(counters.select("earliest_date", "latest_date"))


def dq_dpd_range(counters: DataFrame) -> DataFrame:
    return _global(counters, "V6")


def dq_bucket_mix(counters: DataFrame) -> DataFrame:
    """Count and share of every bucket beside its target share; never fails."""
    pairs = ", ".join(f"'{b}', `bucket_{i}`, {t}D" for i, (b, t) in enumerate(zip(BUCKETS, TARGET_MIX)))
    out = counters.selectExpr("rows_read", f"stack({len(BUCKETS)}, {pairs}) as (dpd_bucket, loan_count, target_pct)")
    return out.select(
        "dpd_bucket",
        F.col("loan_count").cast("bigint").alias("loan_count"),
        pct("loan_count", "rows_read", 1).alias("share_pct"),
        F.col("target_pct").cast("double").alias("target_pct"),
    )


def dq_amount_range(loan_book: DataFrame, products: DataFrame) -> DataFrame:
    """Per product of the product list: amounts outside its inclusive bounds."""
    lookup = product_lookup(products)
    raw = without_nan(loan_book.select("product_type", "loan_amount")).withColumn("_product_key", label_key("product_type"))
    amount = F.col("loan_amount")
    per_product = (
        raw.join(lookup.select("_product_key", "min_amount", "max_amount"), "_product_key", "inner")
        .groupBy("_product_key")
        .agg(
            F.count(F.lit(1)).alias("rows_checked"),
            F.count_if((amount < F.col("min_amount")) | (amount > F.col("max_amount"))).alias("violations"),
            F.min(amount).alias("min_seen"),
            F.max(amount).alias("max_seen"),
        )
    )
    return (
        lookup.select("_product_key", F.col("_canonical_product").alias("rule"))
        .join(per_product, "_product_key", "left")
        .select(
            F.lit("V8").alias("check_id"),
            "rule",
            F.coalesce("rows_checked", F.lit(0)).cast("bigint").alias("rows_checked"),
            F.coalesce("violations", F.lit(0)).cast("bigint").alias("violations"),
            (F.coalesce("violations", F.lit(0)) == 0).alias("passed"),
            "min_seen",
            "max_seen",
        )
    )


RULE_COLUMNS = ("check_id", "rule", "rows_checked", "violations", "passed")


def validate_loan_book(loan_book: DataFrame, products: DataFrame, counters: DataFrame | None = None) -> DataFrame:
    """All 35 rule rows of the quality run (V1-V6 and V8; V7 is a profile).

    `counters` are those of `counters_by_product` where they exist already.
    """
    if counters is None:
        counters = written(counters_by_product(loan_book, products), "quality_counters")
    everywhere = [("V1", c, f"null_{c}") for c in SOURCE_COLUMNS] + [(check, rule, rule) for check, rule in GLOBAL_RULES]
    repeats = loan_book.groupBy("loan_id").agg(F.count(F.lit(1)).alias("n")).agg(
        F.coalesce(F.sum("n"), F.lit(0)).alias("rows_read"),
        F.coalesce(F.sum(F.when(F.col("loan_id").isNull(), F.col("n")).otherwise(F.col("n") - 1)), F.lit(0)).alias("dup"))
    amounts = product_lookup(products).select(F.col("_canonical_product").alias("product")).join(counters, "product", "left").select(
        F.lit("V8").alias("check_id"), F.col("product").alias("rule"), F.coalesce("rows_read", F.lit(0)).cast("bigint").alias("rows_checked"),
        F.coalesce("amount_outside", F.lit(0)).cast("bigint").alias("violations"))
    rows = _rule_rows(totals(counters), everywhere).unionByName(_rule_rows(repeats, [("V2", "duplicate_loan_id", "dup")])).unionByName(amounts)
    return _passed(rows, (F.col("check_id") == "V1") & F.col("rule").isin(*NULLABLE)).select(*RULE_COLUMNS)


def dq_summary(rule_rows: DataFrame) -> DataFrame:
    """Rows validated, checks run, failed rules and the verdict, in one row."""
    return rule_rows.agg(F.max("rows_checked").alias("rows_validated"), F.count_if(~F.col("passed")).cast("bigint").alias("issues")).select(
        "rows_validated",
        F.lit(CHECKS_RUN).cast("int").alias("checks_run"),
        "issues",
        F.when(F.col("issues") == 0, F.lit("PASSED")).otherwise(F.lit("FAILED")).alias("verdict"),
    )


def duplicate_loan_ids(loan_book: DataFrame) -> DataFrame:
    """Loan ids delivered more than once, with their row counts."""
    return (
        loan_book.groupBy("loan_id")
        .agg(F.count(F.lit(1)).alias("occurrences"))
        .filter(F.col("occurrences") >= 2)
    )


def branch_reference_check(loan_book: DataFrame, branches: DataFrame) -> DataFrame:
    """Keyed (branch_id, branch_name) pairs that are unknown or misnamed.

    The extract is first reduced to its distinct pairs with counts (a partial
    aggregate), so only that small set meets the branch list.
    """
    from .reference import bounded

    pairs = loan_book.groupBy("branch_id", "branch_name").agg(F.count(F.lit(1)).alias("row_count"))
    master = bounded(branches.select("branch_id", F.col("branch_name").alias("_master_name")))
    issue = (
        F.when(F.col("_master_name").isNull(), F.lit("unknown_branch"))
        .when(F.col("branch_name").isNull(), F.lit("name_missing"))
        .when(F.col("branch_name") != F.col("_master_name"), F.lit("name_mismatch"))
    )
    return (
        pairs.join(master, pairs.branch_id.eqNullSafe(master.branch_id), "left")
        .select(pairs.branch_id, "branch_name", issue.alias("issue"), F.col("row_count").cast("bigint"))
        .filter(F.col("issue").isNotNull())
    )


def unknown_product_rows(loan_book: DataFrame, products: DataFrame) -> DataFrame:
    """Product texts that match no known product, with row and loan counts."""
    keys = product_lookup(products).select("_product_key")
    raw = loan_book.select("product_type", "loan_id").withColumn("_product_key", label_key("product_type"))
    unmatched = raw.join(keys, "_product_key", "left_anti")
    return unmatched.groupBy("product_type").agg(
        F.count(F.lit(1)).cast("bigint").alias("row_count"),
        F.count_distinct("loan_id").cast("bigint").alias("loan_count"),
    )
