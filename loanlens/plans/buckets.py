"""Per-loan tags and the bucket-level views of the staged book."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from ..functions import ladder
from ..functions.exact import as_double, mean, money_sum, pct, round_money
from ..functions.instalment import annuity_emi, first_due_date
from ..functions.periods import date_id, year_month, year_quarter, yyyymm


def classify_dpd(book: DataFrame) -> DataFrame:
    """Every loan with its DPD bucket and rank; negative DPD has neither."""
    return book.select("loan_id", "dpd", ladder.dpd_bucket("dpd").alias("dpd_bucket"), ladder.bucket_rank("dpd").alias("bucket_rank"))


def risk_tier_action(book: DataFrame) -> DataFrame:
    """Every loan with its risk tier and the collection action it calls for."""
    return book.select("loan_id", "dpd", ladder.risk_tier("dpd").alias("risk_tier"), ladder.action_required("dpd").alias("action_required"))


def period_keys(book: DataFrame) -> DataFrame:
    """Period labels and integer keys of each loan's due date."""
    return book.select(
        "loan_id",
        "due_date",
        year_month("due_date").alias("year_month"),
        year_quarter("due_date").alias("year_quarter"),
        yyyymm("due_date").alias("yyyymm"),
        date_id("due_date").alias("date_id"),
    )


def emi_amount(book: DataFrame) -> DataFrame:
    """Each loan's annuity instalment recomputed from principal, rate and tenure."""
    return book.select("loan_id", annuity_emi("loan_amount", "interest_rate", "tenure_months").alias("emi_computed"))


def emi_mismatch_check(book: DataFrame, tolerance: str = "0.01") -> DataFrame:
    """Loans whose keyed EMI differs from the annuity by more than `tolerance`."""
    x = book.select("loan_id", "emi_amount", annuity_emi("loan_amount", "interest_rate", "tenure_months").alias("emi_computed"))
    diff = F.col("emi_amount") - F.col("emi_computed")
    exact = F.col("emi_amount").cast("decimal(24,6)") - F.col("emi_computed").cast("decimal(24,6)")
    return x.filter(F.col("emi_computed").isNotNull() & (F.abs(exact) > F.lit(tolerance).cast("decimal(24,6)"))).select(
        "loan_id", "emi_amount", "emi_computed", diff.alias("difference")
    )


def repayment_fields(book: DataFrame) -> DataFrame:
    """Due date, payment date and amount paid implied by disbursement, DPD and EMI.

    A loan at DPD 0 paid its full EMI on the due date or up to two days early;
    the day is drawn from a hash of the loan id, so it is stable across runs.
    """
    due = first_due_date("disbursement_date")
    early = F.pmod(F.xxhash64("loan_id"), F.lit(3)).cast("int")
    on_time = F.col("dpd") == 0
    return book.select(
        "loan_id",
        due.alias("derived_due_date"),
        F.when(on_time, F.date_sub(due, early)).alias("derived_payment_date"),
        F.when(on_time, F.col("emi_amount")).otherwise(F.lit(0.0)).alias("derived_amount_paid"),
    )


def dpd_bucket_summary(book: DataFrame) -> DataFrame:
    """Loans, exposure, DPD statistics and shares per bucket; negative DPD is `Unknown`."""
    unknown_rank = len(ladder.BUCKETS) + 1
    per_bucket = (
        book.groupBy(
            ladder.dpd_bucket("dpd", otherwise="Unknown").alias("dpd_bucket"),
            ladder.bucket_rank("dpd", otherwise=unknown_rank).alias("_rank"),
        )
        .agg(
            F.count(F.lit(1)).alias("loan_count"),
            money_sum("loan_amount").alias("_exposure"),
            F.sum("dpd").alias("_dpd_sum"),
            F.min("dpd").alias("min_dpd"),
            F.max("dpd").alias("max_dpd"),
        )
    )
    whole = Window.partitionBy()
    return per_bucket.select(
        "dpd_bucket",
        F.col("loan_count").cast("bigint"),
        as_double("_exposure").alias("total_exposure"),
        mean("_dpd_sum", "loan_count", 1).alias("avg_dpd"),
        pct("loan_count", F.sum("loan_count").over(whole), 1).alias("portfolio_share_pct"),
        pct("_exposure", F.sum("_exposure").over(whole), 1).alias("exposure_share_pct"),
        "min_dpd",
        "max_dpd",
        "_rank",
    ).orderBy("_rank").drop("_rank")


def dpd_by_product(book: DataFrame) -> DataFrame:
    """Loan count and exposure per product and bucket."""
    return (
        book.groupBy("product_type", ladder.dpd_bucket("dpd").alias("dpd_bucket"), ladder.bucket_rank("dpd").alias("_rank"))
        .agg(F.count(F.lit(1)).cast("bigint").alias("loan_count"), money_sum("loan_amount").alias("_exposure"))
        .orderBy("product_type", F.col("_rank").asc_nulls_last())
        .select("product_type", "dpd_bucket", "loan_count", round_money("_exposure", 0).alias("total_exposure"))
    )


def npa_by_branch_product(book: DataFrame, branches: DataFrame) -> DataFrame:
    """Non-performing loans (DPD 91 or more) per branch and product."""
    from ..operators.reference import with_branch

    npa = with_branch(book.filter(ladder.is_npa("dpd")), branches, "branch_name", "region")
    return (
        npa.groupBy("branch_name", "region", "product_type")
        .agg(
            F.count(F.lit(1)).cast("bigint").alias("npa_loan_count"),
            money_sum("loan_amount").alias("_exposure"),
            F.sum("dpd").alias("_dpd_sum"),
        )
        .orderBy(F.col("_exposure").desc(), "branch_name", "product_type")
        .select(
            "branch_name", "region", "product_type", "npa_loan_count",
            round_money("_exposure", 0).alias("npa_exposure"),
            mean("_dpd_sum", "npa_loan_count", 0).alias("avg_dpd_in_npa"),
        )
    )


def portfolio_risk_summary(book: DataFrame) -> DataFrame:
    """Loans, exposure, mean DPD and shares per risk tier, with its required action."""
    per_tier = book.groupBy(
        ladder.risk_tier("dpd").alias("risk_tier"), ladder.action_required("dpd").alias("action_required")
    ).agg(
        F.count(F.lit(1)).alias("loan_count"),
        money_sum("loan_amount").alias("_exposure"),
        F.sum("dpd").alias("_dpd_sum"),
    )
    whole = Window.partitionBy()
    return per_tier.select(
        "risk_tier",
        F.col("loan_count").cast("bigint"),
        round_money("_exposure", 0).alias("total_exposure"),
        mean("_dpd_sum", "loan_count", 1).alias("avg_dpd"),
        pct("loan_count", F.sum("loan_count").over(whole), 1).alias("portfolio_share_pct"),
        pct("_exposure", F.sum("_exposure").over(whole), 1).alias("exposure_share_pct"),
        "action_required",
    ).orderBy(F.col("risk_tier").asc_nulls_last())


def book_profile(book: DataFrame) -> DataFrame:
    """Size, value, NPA count, mean DPD and bucket counts of the staged book."""
    d = F.col("dpd")
    row = book.agg(
        F.count(F.lit(1)).alias("total_loans"),
        money_sum("loan_amount").alias("_value"),
        F.count_if(ladder.is_npa(d)).alias("npa_count"),
        F.sum(d).alias("_dpd_sum"),
        F.sum(F.when(d > 0, d)).alias("_overdue_sum"),
        F.count_if(d > 0).alias("_overdue"),
        F.count_if(d == 0).alias("current_count"),
        F.count_if(d.between(1, 30)).alias("sma0_count"),
        F.count_if(d.between(31, 60)).alias("sma1_count"),
        F.count_if(d.between(61, 90)).alias("sma2_count"),
    )
    return row.select(
        F.col("total_loans").cast("bigint"),
        F.coalesce(as_double("_value"), F.lit(0.0)).alias("portfolio_value"),
        F.col("npa_count").cast("bigint"),
        mean("_dpd_sum", "total_loans", 1).alias("avg_dpd"),
        mean("_overdue_sum", "_overdue", 1).alias("avg_dpd_overdue"),
        F.col("current_count").cast("bigint"),
        F.col("sma0_count").cast("bigint"),
        F.col("sma1_count").cast("bigint"),
        F.col("sma2_count").cast("bigint"),
    )

