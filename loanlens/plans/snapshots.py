"""Views of the monthly snapshots: raw-feed audits and history analytics."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from ..functions import ladder
from ..functions.exact import as_double, money, money_sum, nan_to_null, pct
from ..functions.labels import canonical_status, label_key
from ..functions.periods import micros_since_epoch, months_between_labels, year_month
from ..operators.reference import bounded, product_lookup
from ..operators.spread import spread_by
from ..operators.staging import without_nan

CALENDAR_START, CALENDAR_END = "2022-01-01", "2024-12-31"
LATE_AFTER_DAYS = 30
_DAY_US = 86_400_000_000

# Audit rules of the raw snapshots, in report order.
HISTORY_RULES = (
    "exact_duplicates", "restated_loan_months", "tied_versions", "null_dpd", "negative_dpd",
    "negative_payment", "unknown_product", "unknown_branch", "unknown_status", "outside_calendar", "orphan_loans",
)

# Loan terms that the book and the history should agree on.
RECONCILED = ("customer_id", "product_type", "branch_id", "disbursement_date", "loan_amount", "emi_amount")


def _delay_us(loan_months: DataFrame):
    """Microseconds from the first day of the month after the due month to loading."""
    month_end = F.add_months(F.trunc("due_date", "month"), 1).cast("timestamp_ntz")
    return micros_since_epoch("loaded_at") - micros_since_epoch(month_end)


def history_integrity(loan_months: DataFrame, loan_book: DataFrame, products: DataFrame, branches: DataFrame) -> DataFrame:
    """One violation count per audit rule of the raw snapshots, present at 0.

    The snapshots are hash-partitioned once by loan and month; counting copies,
    versions per load time and versions per month all group by supersets of
    that key, so they run inside those partitions without another exchange.
    """
    raw = without_nan(loan_months).withColumn("year_month", year_month("due_date"))
    cols = loan_months.columns
    by_loan_month = raw.repartition("loan_id", "year_month")
    distinct_rows = by_loan_month.groupBy("loan_id", "year_month", *[c for c in cols if c != "loan_id"]).agg(
        F.count(F.lit(1)).alias("_copies")
    )
    per_ts = distinct_rows.groupBy("loan_id", "year_month", "loaded_at").agg(
        F.count(F.lit(1)).alias("_at_ts"), F.sum(F.col("_copies") - 1).alias("_dups")
    )
    per_month = per_ts.groupBy("loan_id", "year_month").agg(
        F.sum("_at_ts").alias("_versions"), F.max_by("_at_ts", "loaded_at").alias("_at_latest"), F.sum("_dups").alias("_dups")
    )
    version_counts = per_month.agg(
        F.coalesce(F.sum("_dups"), F.lit(0)).alias("exact_duplicates"),
        F.count_if(F.col("_versions") >= 2).alias("restated_loan_months"),
        F.count_if(F.col("_at_latest") >= 2).alias("tied_versions"),
    )

    keys = product_lookup(products).select("_product_key", F.lit(True).alias("_known_product"))
    known = bounded(branches.select("branch_id", F.lit(True).alias("_known_branch")).dropDuplicates(["branch_id"]))
    judged = raw.withColumn("_product_key", label_key("product_type")).join(keys, "_product_key", "left").join(known, "branch_id", "left")
    in_calendar = F.col("due_date").between(F.lit(CALENDAR_START).cast("date"), F.lit(CALENDAR_END).cast("date"))
    row_counts = judged.agg(
        F.count_if(F.col("dpd").isNull()).alias("null_dpd"),
        F.count_if(F.col("dpd") < 0).alias("negative_dpd"),
        F.count_if(F.col("amount_paid") < 0).alias("negative_payment"),
        F.count_if(F.col("_known_product").isNull()).alias("unknown_product"),
        F.count_if(F.col("_known_branch").isNull()).alias("unknown_branch"),
        F.count_if(canonical_status("loan_status").isNull()).alias("unknown_status"),
        F.count_if(~in_calendar).alias("outside_calendar"),
    )
    orphans = (
        raw.select("loan_id").distinct()
        .join(loan_book.select("loan_id").distinct(), "loan_id", "left_anti")
        .agg(F.count(F.lit(1)).alias("orphan_loans"))
    )
    one = version_counts.crossJoin(row_counts).crossJoin(orphans)
    pairs = ", ".join(f"'{r}', `{r}`" for r in HISTORY_RULES)
    return one.selectExpr(f"stack({len(HISTORY_RULES)}, {pairs}) as (rule, violations)").select(
        "rule", F.coalesce(F.col("violations"), F.lit(0)).cast("bigint").alias("violations")
    )


def reconcile(book: DataFrame, history: DataFrame) -> DataFrame:
    """Loans that only the book or only the history holds, and loan terms that differ from the loan's latest month.

    One row per loan and difference, with both values as text. NULL differs
    from any value but not from NULL; NaN counts as NULL.
    """
    terms = F.struct(
        "customer_id", "product_type", "branch_id", F.col("disbursement_date").cast("string").alias("disbursement_date"),
        *[money(nan_to_null(c)).cast("string").alias(c) for c in ("loan_amount", "emi_amount")],
    )
    latest = history.groupBy("loan_id").agg(F.max(F.struct("year_month", terms.alias("terms"))).alias("_latest"))
    both = book.select("loan_id", terms.alias("_book")).join(latest.select("loan_id", F.col("_latest.terms").alias("_history")), "loan_id", "full")

    def row(difference: str, book_value: Column, history_value: Column) -> Column:
        return F.struct(F.lit(difference).alias("difference"), book_value.alias("book_value"), history_value.alias("history_value"))

    none = F.lit(None).cast("string")
    pairs = F.array(*[row(c, F.col(f"_book.{c}"), F.col(f"_history.{c}")) for c in RECONCILED])
    found = (
        F.when(F.col("_book").isNull(), F.array(row("missing_in_book", none, none)))
        .when(F.col("_history").isNull(), F.array(row("missing_in_history", none, none)))
        .otherwise(F.filter(pairs, lambda p: ~p.book_value.eqNullSafe(p.history_value)))
    )
    return both.select("loan_id", F.inline(found))


def late_snapshot_arrivals(loan_months: DataFrame, late_after_days: int = LATE_AFTER_DAYS) -> DataFrame:
    """Per due month: rows, rows loaded more than `late_after_days` after month end, longest delay."""
    delay = _delay_us(loan_months)
    return (
        loan_months.withColumn("year_month", year_month("due_date"))
        .withColumn("_delay", delay)
        .groupBy("year_month")
        .agg(
            F.count(F.lit(1)).cast("bigint").alias("rows"),
            F.count_if(F.col("_delay") > late_after_days * _DAY_US).cast("bigint").alias("late_rows"),
            F.max("_delay").alias("_max_delay"),
        )
        .select(
            "year_month", "rows", "late_rows", pct("late_rows", "rows", 2).alias("late_pct"),
            F.floor(F.col("_max_delay") / F.lit(_DAY_US)).cast("int").alias("max_delay_days"),
        )
        .orderBy("year_month")
    )


def snapshot_restatements(loan_months: DataFrame) -> DataFrame:
    """Per due month: restated loan-months, and how many changed DPD or amount paid.

    One exchange by loan and month serves both the removal of exact copies and
    the per-loan-month version counts.
    """
    raw = without_nan(loan_months).withColumn("year_month", year_month("due_date"))
    distinct_rows = raw.repartition("loan_id", "year_month").dropDuplicates(raw.columns)
    # two or more distinct non-NULL values exactly when the smallest and largest differ
    per_loan_month = distinct_rows.groupBy("loan_id", "year_month").agg(
        F.count(F.lit(1)).alias("_versions"),
        (F.min("dpd") != F.max("dpd")).alias("_dpd_changed"),
        (F.min("amount_paid") != F.max("amount_paid")).alias("_paid_changed"),
    )
    return (
        per_loan_month.filter(F.col("_versions") >= 2)
        .groupBy("year_month")
        .agg(
            F.count(F.lit(1)).cast("bigint").alias("restated_loan_months"),
            F.count_if(F.col("_dpd_changed")).cast("bigint").alias("dpd_changed"),
            F.count_if(F.col("_paid_changed")).cast("bigint").alias("paid_changed"),
        )
        .orderBy("year_month")
    )


def monthly_bucket_distribution(history: DataFrame) -> DataFrame:
    """Per history month and bucket: loan-months, exact exposure and share of the month."""
    cells = history.groupBy("year_month", ladder.dpd_bucket("dpd").alias("dpd_bucket"), ladder.bucket_rank("dpd").alias("_rank")).agg(
        F.count(F.lit(1)).cast("bigint").alias("loan_count"), money_sum("loan_amount").alias("_exposure")
    )
    month = Window.partitionBy("year_month")
    return cells.select(
        "year_month", "dpd_bucket", "loan_count", as_double("_exposure").alias("total_exposure"),
        pct("loan_count", F.sum("loan_count").over(month), 1).alias("share_pct"), "_rank",
    ).orderBy("year_month", F.col("_rank").asc_nulls_last()).drop("_rank")


def loan_state_as_of(history: DataFrame, as_of_month: str | None = None) -> DataFrame:
    """Each loan's latest known state at or before `as_of_month` (default: latest month)."""
    if as_of_month is None:
        as_of = history.agg(F.max("year_month").alias("_as_of"))
    else:
        as_of = history.sparkSession.createDataFrame([(as_of_month,)], "_as_of string")
    known = history.crossJoin(F.broadcast(as_of)).filter(F.col("year_month") <= F.col("_as_of"))
    latest = known.groupBy("loan_id", "_as_of").agg(
        F.max(F.struct("year_month", "dpd", "amount_paid", "loan_status")).alias("_s")
    )
    return latest.select(
        "loan_id",
        F.col("_s.year_month").alias("year_month"),
        F.col("_s.dpd").alias("dpd"),
        ladder.dpd_bucket("_s.dpd").alias("dpd_bucket"),
        F.col("_s.amount_paid").alias("amount_paid"),
        F.col("_s.loan_status").alias("loan_status"),
        months_between_labels("_as_of", "_s.year_month").alias("months_since_update"),
    )


def vintage_curve(history: DataFrame, by: tuple[str, ...] = ()) -> DataFrame:
    """Delinquency by disbursement vintage and months on book, within each group of the `by` columns."""
    v = history.withColumn("vintage", year_month("disbursement_date")).withColumn(
        "months_on_book", months_between_labels("year_month", "vintage")
    )
    return (
        v.groupBy(*by, "vintage", "months_on_book")
        .agg(
            F.count(F.lit(1)).cast("bigint").alias("loan_months"),
            F.count_if(F.col("dpd") > 30).cast("bigint").alias("dpd30_plus"),
            F.count_if(ladder.is_npa("dpd")).cast("bigint").alias("dpd90_plus"),
        )
        .select(
            *by, "vintage", "months_on_book", "loan_months", "dpd30_plus", "dpd90_plus",
            pct("dpd30_plus", "loan_months", 2).alias("dpd30_rate_pct"),
            pct("dpd90_plus", "loan_months", 2).alias("dpd90_rate_pct"),
        )
        .orderBy(*by, "vintage", "months_on_book")
    )


def delinquency_episodes(history: DataFrame) -> DataFrame:
    """Every run of a loan's consecutive observed months with DPD above 0, and whether it was cured.

    Months missing from the history do not end a run. One exchange by loan
    serves the window and the grouping.
    """
    months = Window.partitionBy("loan_id").orderBy("year_month")
    return (
        spread_by(history.select("loan_id", "year_month", "dpd"), "loan_id")
        .withColumn("_months_paid_up", F.count_if(F.col("dpd") <= 0).over(months))
        .withColumn("_followed", F.lead(F.lit(True), 1, False).over(months))
        .filter(ladder.is_delinquent("dpd"))
        .groupBy("loan_id", "_months_paid_up")
        .agg(
            F.min("year_month").alias("start_month"),
            F.max("year_month").alias("end_month"),
            F.count(F.lit(1)).alias("observed_months"),
            F.max("dpd").alias("peak_dpd"),
            F.bool_or(ladder.is_npa("dpd")).alias("reached_npa"),
            F.when(F.bool_and("_followed"), "Cured").otherwise("Open").alias("outcome"),
        )
        .drop("_months_paid_up")
    )


def approx_distinct_customers_by_branch(history: DataFrame, rsd: float = 0.01) -> DataFrame:
    """HyperLogLog estimate of distinct customers per branch (relative error `rsd`)."""
    return history.groupBy("branch_id").agg(
        F.approx_count_distinct("customer_id", rsd).cast("double").alias("estimated_customers")
    ).orderBy(F.col("branch_id").asc_nulls_last())


def approx_dpd_quantiles_by_product(history: DataFrame, accuracy: int = 10_000) -> DataFrame:
    """Approximate median, 90th and 99th percentile DPD per product (rank error n / accuracy)."""
    q = F.percentile_approx("dpd", [0.5, 0.9, 0.99], accuracy)
    return (
        history.groupBy("product_type")
        .agg(q.alias("_q"))
        .select(
            "product_type",
            F.col("_q")[0].cast("int").alias("dpd_p50"),
            F.col("_q")[1].cast("int").alias("dpd_p90"),
            F.col("_q")[2].cast("int").alias("dpd_p99"),
        )
        .orderBy("product_type")
    )
