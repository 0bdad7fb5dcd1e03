"""Runnable jobs: each takes a SparkSession and a folder of input tables.

`data_dir` holds loan_book, loan_months, branch_master and product_master as
Parquet. Report jobs return a lazy DataFrame; publishing jobs write their
tables under the session's work folder (see `workspace`) and return what they
wrote, read back. Every job reads whole tables.
"""

from __future__ import annotations


from pyspark.sql import DataFrame, SparkSession

from . import workspace
from .operators import customer_history, published, quality, staging, star
from .plans import (
    agents, buckets, collections, concentration, customers, delinquency, early_warning, kpis, npa_entry, provision, report_pack, reported, rollrates, schedule, snapshots,
    waterfall,
)
from .sources import loan_csv
from .sources.tables import LoanTables


def _tables(spark: SparkSession, data_dir: str) -> LoanTables:
    return LoanTables(spark, data_dir)


# ---- staging and publication -------------------------------------------------

def ingest_loan_extract(spark: SparkSession, data_dir: str) -> DataFrame:
    """Stage the raw extract: latest valid version per loan; rejects go to quarantine."""
    t = _tables(spark, data_dir)
    return published.staged_book(t, refresh=True).accepted


def quarantine_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rejected extract rows and loans per reason, as the ingest job would quarantine them."""
    t = _tables(spark, data_dir)
    return staging.quarantine_summary(published.staged_book(t))


def export_loan_csv(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write the staged book as CSV in the source layout and read it back."""
    t = _tables(spark, data_dir)
    path = workspace.table_path(spark, data_dir, "loan_data_csv")
    loan_csv.write_loans_csv(t.book, path)
    return loan_csv.read_loans_csv(spark, path)


def _star(spark: SparkSession, t: LoanTables) -> star.Star:
    return star.build_star(spark, t.book, t.products, t.branches)


def load_star_schema(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build, audit and publish the star; return row counts of the published tables."""
    t = _tables(spark, data_dir)
    root = workspace.table_path(spark, data_dir, "star")
    star.publish_star(spark, _star(spark, t), root)
    return star.table_row_counts(star.published_star(spark, root))


def merge_loan_revisions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Upsert the extract into the fact batch by batch; resumes after a stop."""
    from .operators import merge

    t = _tables(spark, data_dir)
    root = workspace.table_path(spark, data_dir, "fact_merge")
    merge.merge_in_batches(spark, t.loan_book, t.products, t.branches, root)
    return merge.merged_fact(spark, root, t.products)


def publish_loan_history(spark: SparkSession, data_dir: str) -> DataFrame:
    """Stage the snapshots into the loan-by-month history, partitioned by month."""
    t = _tables(spark, data_dir)
    return published.staged_history(t, refresh=True).accepted


def synthetic_loan_book(spark: SparkSession, data_dir: str) -> DataFrame:
    """A valid synthetic 21-column book with one loan per distinct loan_id of loan_book."""
    from .operators.synthetic import synthetic_loans

    t = _tables(spark, data_dir)
    return synthetic_loans(t.loan_book.select("loan_id"), t.products, t.branches)


def refresh_dashboard_measures(spark: SparkSession, data_dir: str) -> DataFrame:
    """Publish the star, then refresh the dashboard's fifteen measures from it."""
    from .plans.dashboard import dashboard_measures

    root = workspace.table_path(spark, data_dir, "star")
    load_star_schema(spark, data_dir).collect()
    path = workspace.table_path(spark, data_dir, "dashboard_measures")
    dashboard_measures(star.published_star(spark, root).fact_loan_payments).write.mode("overwrite").parquet(path)
    return spark.read.parquet(path)


def publish_report_pack(spark: SparkSession, data_dir: str) -> DataFrame:
    """Nightly run: load the star and the history, then write every portfolio report as a table of its own."""
    t = _tables(spark, data_dir)
    root = workspace.table_path(spark, data_dir, "star")
    star.publish_star(spark, _star(spark, t), root)
    history = published.staged_history(t, refresh=True).accepted
    return report_pack.publish(star.published_star(spark, root), history, workspace.table_path(spark, data_dir, "reports"))


# ---- star schema -------------------------------------------------------------

def dim_customer(spark: SparkSession, data_dir: str) -> DataFrame:
    return star.dim_customer(_tables(spark, data_dir).book)


def dim_customer_history(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write the customer dimension with validity periods, from every version of the extract."""
    t = _tables(spark, data_dir)
    return workspace.written(customer_history.dim_customer_history(t.loan_book, t.products, t.branches), "dim_customer_history")


def dim_product(spark: SparkSession, data_dir: str) -> DataFrame:
    return star.dim_product(_tables(spark, data_dir).products)


def dim_branch(spark: SparkSession, data_dir: str) -> DataFrame:
    return star.dim_branch(_tables(spark, data_dir).branches)


def fact_loan_payments(spark: SparkSession, data_dir: str) -> DataFrame:
    t = _tables(spark, data_dir)
    return star.fact_loan_payments(t.book, t.products)


def _star_of_published(spark: SparkSession, t: LoanTables) -> star.Star:
    return star.build_star(spark, t.book, t.products, t.branches, t.customers)


def star_integrity(spark: SparkSession, data_dir: str) -> DataFrame:
    return star.star_integrity(_star_of_published(spark, _tables(spark, data_dir)))


def table_row_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    t = _tables(spark, data_dir)
    return star.table_row_counts(_star(spark, t), staging=t.book)


def star_wide(spark: SparkSession, data_dir: str) -> DataFrame:
    return star.star_wide(_star_of_published(spark, _tables(spark, data_dir)))


# ---- per-loan derivations ----------------------------------------------------

def classify_dpd(spark: SparkSession, data_dir: str) -> DataFrame:
    return buckets.classify_dpd(_tables(spark, data_dir).book)


def risk_tier_action(spark: SparkSession, data_dir: str) -> DataFrame:
    return buckets.risk_tier_action(_tables(spark, data_dir).book)


def npa_urgency(spark: SparkSession, data_dir: str) -> DataFrame:
    return early_warning.npa_urgency(_tables(spark, data_dir).book)


def period_keys(spark: SparkSession, data_dir: str) -> DataFrame:
    return buckets.period_keys(_tables(spark, data_dir).book)


def emi_amount(spark: SparkSession, data_dir: str) -> DataFrame:
    return buckets.emi_amount(_tables(spark, data_dir).book)


def repayment_fields(spark: SparkSession, data_dir: str) -> DataFrame:
    return buckets.repayment_fields(_tables(spark, data_dir).book)


def emi_mismatch_check(spark: SparkSession, data_dir: str) -> DataFrame:
    return buckets.emi_mismatch_check(_tables(spark, data_dir).book)


def repayment_schedule(spark: SparkSession, data_dir: str) -> DataFrame:
    return schedule.repayment_schedule(_tables(spark, data_dir).book)


def bucket_transitions(spark: SparkSession, data_dir: str) -> DataFrame:
    return rollrates.transitions_view(_tables(spark, data_dir).history)


# ---- data quality ------------------------------------------------------------

def _counters(spark: SparkSession, data_dir: str) -> DataFrame:
    return quality.check_counters(_tables(spark, data_dir).loan_book)


def dq_nulls(spark: SparkSession, data_dir: str) -> DataFrame:
    return quality.dq_nulls(_counters(spark, data_dir))


def dq_duplicate_keys(spark: SparkSession, data_dir: str) -> DataFrame:
    return quality.dq_duplicate_keys(_counters(spark, data_dir))


def duplicate_loan_ids(spark: SparkSession, data_dir: str) -> DataFrame:
    return quality.duplicate_loan_ids(_tables(spark, data_dir).loan_book)


def dq_status_dpd(spark: SparkSession, data_dir: str) -> DataFrame:
    return quality.dq_status_dpd(_counters(spark, data_dir))


def dq_payment(spark: SparkSession, data_dir: str) -> DataFrame:
    return quality.dq_payment(_counters(spark, data_dir))


def dq_date_range(spark: SparkSession, data_dir: str) -> DataFrame:
    return quality.dq_date_range(_counters(spark, data_dir))


def dq_dpd_range(spark: SparkSession, data_dir: str) -> DataFrame:
    return quality.dq_dpd_range(_counters(spark, data_dir))


def dq_bucket_mix(spark: SparkSession, data_dir: str) -> DataFrame:
    return quality.dq_bucket_mix(_counters(spark, data_dir))


def dq_amount_range(spark: SparkSession, data_dir: str) -> DataFrame:
    t = _tables(spark, data_dir)
    return quality.dq_amount_range(t.loan_book, t.products)


def validate_loan_book(spark: SparkSession, data_dir: str) -> DataFrame:
    """Run every check in one job; write the rule report and the bucket-mix profile."""
    t = _tables(spark, data_dir)
    report_path = workspace.table_path(spark, data_dir, "quality_rules")
    counters = workspace.written(quality.counters_by_product(t.loan_book, t.products), "quality_counters")
    quality.validate_loan_book(t.loan_book, t.products, counters).write.mode("overwrite").parquet(report_path)
    quality.dq_bucket_mix(quality.totals(counters)).write.mode("overwrite").parquet(workspace.table_path(spark, data_dir, "quality_bucket_mix"))
    return spark.read.parquet(report_path)


def dq_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    t = _tables(spark, data_dir)
    return quality.dq_summary(quality.validate_loan_book(t.loan_book, t.products))


def book_profile(spark: SparkSession, data_dir: str) -> DataFrame:
    return buckets.book_profile(_tables(spark, data_dir).book)


def branch_reference_check(spark: SparkSession, data_dir: str) -> DataFrame:
    t = _tables(spark, data_dir)
    return quality.branch_reference_check(t.loan_book, t.branches)


def unknown_product_rows(spark: SparkSession, data_dir: str) -> DataFrame:
    t = _tables(spark, data_dir)
    return quality.unknown_product_rows(t.loan_book, t.products)


def customer_attribute_conflicts(spark: SparkSession, data_dir: str) -> DataFrame:
    return customers.customer_attribute_conflicts(_tables(spark, data_dir).book)


def customer_exposure_profile(spark: SparkSession, data_dir: str) -> DataFrame:
    return customers.customer_exposure_profile(_tables(spark, data_dir).book)


def history_integrity(spark: SparkSession, data_dir: str) -> DataFrame:
    """Audit the raw snapshots and write the audit as a table."""
    t = _tables(spark, data_dir)
    path = workspace.table_path(spark, data_dir, "history_audit")
    snapshots.history_integrity(t.loan_months, t.loan_book, t.products, t.branches).write.mode("overwrite").parquet(path)
    return spark.read.parquet(path)


def reconcile_book_with_history(spark: SparkSession, data_dir: str) -> DataFrame:
    """Loans missing from the staged book or history, and terms on which the two disagree."""
    t = _tables(spark, data_dir)
    return snapshots.reconcile(t.book, t.history)


def late_snapshot_arrivals(spark: SparkSession, data_dir: str) -> DataFrame:
    return snapshots.late_snapshot_arrivals(_tables(spark, data_dir).loan_months)


def snapshot_restatements(spark: SparkSession, data_dir: str) -> DataFrame:
    return snapshots.snapshot_restatements(_tables(spark, data_dir).loan_months)


# ---- book reports ------------------------------------------------------------

def dpd_bucket_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    return buckets.dpd_bucket_summary(_tables(spark, data_dir).book)


def dpd_by_product(spark: SparkSession, data_dir: str) -> DataFrame:
    return buckets.dpd_by_product(_tables(spark, data_dir).book)


def npa_by_branch_product(spark: SparkSession, data_dir: str) -> DataFrame:
    t = _tables(spark, data_dir)
    return buckets.npa_by_branch_product(t.book, t.branches)


def monthly_delinquency(spark: SparkSession, data_dir: str) -> DataFrame:
    return delinquency.monthly_delinquency(_tables(spark, data_dir).book)


def quarterly_delinquency(spark: SparkSession, data_dir: str) -> DataFrame:
    return delinquency.quarterly_delinquency(_tables(spark, data_dir).book)


def worst_months(spark: SparkSession, data_dir: str) -> DataFrame:
    return delinquency.worst_months(_tables(spark, data_dir).book)


def branch_efficiency(spark: SparkSession, data_dir: str) -> DataFrame:
    t = _tables(spark, data_dir)
    return collections.branch_efficiency(t.book, t.branches)


def branch_product_efficiency(spark: SparkSession, data_dir: str) -> DataFrame:
    t = _tables(spark, data_dir)
    return collections.branch_product_efficiency(t.book, t.branches)


def region_rollup(spark: SparkSession, data_dir: str) -> DataFrame:
    t = _tables(spark, data_dir)
    return collections.region_rollup(t.book, t.branches)


def agent_quartiles(spark: SparkSession, data_dir: str) -> DataFrame:
    t = _tables(spark, data_dir)
    return agents.agent_quartiles(t.book, t.branches)


def agent_within_branch(spark: SparkSession, data_dir: str) -> DataFrame:
    t = _tables(spark, data_dir)
    return agents.agent_within_branch(t.book, t.branches)


def top_agents(spark: SparkSession, data_dir: str) -> DataFrame:
    t = _tables(spark, data_dir)
    return agents.top_agents(t.book, t.branches)


def bottom_agents(spark: SparkSession, data_dir: str) -> DataFrame:
    t = _tables(spark, data_dir)
    return agents.bottom_agents(t.book, t.branches)


def npa_watchlist(spark: SparkSession, data_dir: str) -> DataFrame:
    t = _tables(spark, data_dir)
    return early_warning.npa_watchlist(t.book, t.customers, t.products, t.branches)


def sma2_by_branch(spark: SparkSession, data_dir: str) -> DataFrame:
    t = _tables(spark, data_dir)
    return early_warning.sma2_by_branch(t.book, t.branches)


def sma2_by_product(spark: SparkSession, data_dir: str) -> DataFrame:
    t = _tables(spark, data_dir)
    return early_warning.sma2_by_product(t.book, t.products)


def portfolio_risk_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    return buckets.portfolio_risk_summary(_tables(spark, data_dir).book)


def portfolio_kpis(spark: SparkSession, data_dir: str) -> DataFrame:
    return kpis.portfolio_kpis(_tables(spark, data_dir).book)


def portfolio_kpis_by_product(spark: SparkSession, data_dir: str) -> DataFrame:
    return kpis.portfolio_kpis(_tables(spark, data_dir).book, by=("product_type",))


def exposure_concentration(spark: SparkSession, data_dir: str) -> DataFrame:
    return concentration.exposure_concentration(_tables(spark, data_dir).book)


# ---- history reports ---------------------------------------------------------

def roll_rate_movements(spark: SparkSession, data_dir: str) -> DataFrame:
    return rollrates.roll_rate_movements(_tables(spark, data_dir).history)


def roll_rate_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    return rollrates.roll_rate_summary(_tables(spark, data_dir).history)


def roll_rate_matrix(spark: SparkSession, data_dir: str) -> DataFrame:
    return rollrates.roll_rate_matrix(_tables(spark, data_dir).history)


def roll_rate_matrix_by_month(spark: SparkSession, data_dir: str) -> DataFrame:
    return rollrates.roll_rate_matrix_by_month(_tables(spark, data_dir).history)


def roll_rate_matrix_by_quarter(spark: SparkSession, data_dir: str) -> DataFrame:
    return rollrates.roll_rate_matrix_by_quarter(_tables(spark, data_dir).history)


def agent_cure_rate(spark: SparkSession, data_dir: str) -> DataFrame:
    return rollrates.agent_cure_rate(_tables(spark, data_dir).history)


def cure_rate_by_branch(spark: SparkSession, data_dir: str) -> DataFrame:
    t = _tables(spark, data_dir)
    return rollrates.cure_rate_by_branch(t.history, t.branches)


def branch_roll_rate_matrix(spark: SparkSession, data_dir: str) -> DataFrame:
    return rollrates.branch_roll_rate_matrix(_tables(spark, data_dir).history)


def agent_monthly_collections(spark: SparkSession, data_dir: str) -> DataFrame:
    return collections.agent_monthly_collections(_tables(spark, data_dir).history)


def npa_flow_by_product(spark: SparkSession, data_dir: str) -> DataFrame:
    return rollrates.npa_flow_by_product(_tables(spark, data_dir).history)


def first_npa_month(spark: SparkSession, data_dir: str) -> DataFrame:
    return rollrates.first_npa_month(_tables(spark, data_dir).history)


def portfolio_kpis_by_month(spark: SparkSession, data_dir: str) -> DataFrame:
    return kpis.portfolio_kpis(_tables(spark, data_dir).history, by=("year_month",))


def monthly_bucket_distribution(spark: SparkSession, data_dir: str) -> DataFrame:
    return snapshots.monthly_bucket_distribution(_tables(spark, data_dir).history)


def monthly_collection_trend(spark: SparkSession, data_dir: str) -> DataFrame:
    t = _tables(spark, data_dir)
    return collections.monthly_collection_trend(t.history, t.branches)


def bucket_mix_projection(spark: SparkSession, data_dir: str) -> DataFrame:
    t = _tables(spark, data_dir)
    return rollrates.bucket_mix_projection(spark, t.history, t.book)


def roll_rate_steady_state(spark: SparkSession, data_dir: str) -> DataFrame:
    t = _tables(spark, data_dir)
    return rollrates.roll_rate_steady_state(spark, t.history, t.book)


def expected_loss_provision(spark: SparkSession, data_dir: str) -> DataFrame:
    """Loss to provide for over the next twelve months, per product and bucket."""
    t = _tables(spark, data_dir)
    return provision.expected_loss(spark, t.history, t.book)


def provision_backtest(spark: SparkSession, data_dir: str) -> DataFrame:
    """The loss provision of every past month beside the losses that followed."""
    return provision.backtest(spark, _tables(spark, data_dir).history)


def delinquency_as_reported(spark: SparkSession, data_dir: str) -> DataFrame:
    """Each month's delinquency as it was known at every later month end."""
    return reported.delinquency_as_reported(_tables(spark, data_dir).loan_months)


def approx_distinct_customers_by_branch(spark: SparkSession, data_dir: str) -> DataFrame:
    return snapshots.approx_distinct_customers_by_branch(_tables(spark, data_dir).history)


def approx_dpd_quantiles_by_product(spark: SparkSession, data_dir: str) -> DataFrame:
    return snapshots.approx_dpd_quantiles_by_product(_tables(spark, data_dir).history)


def loan_state_as_of(spark: SparkSession, data_dir: str) -> DataFrame:
    return snapshots.loan_state_as_of(_tables(spark, data_dir).history)


def vintage_curve(spark: SparkSession, data_dir: str) -> DataFrame:
    return snapshots.vintage_curve(_tables(spark, data_dir).history)


def product_vintage_curve(spark: SparkSession, data_dir: str) -> DataFrame:
    """The vintage curve per product, to compare underwriting."""
    return snapshots.vintage_curve(_tables(spark, data_dir).history, by=("product_type",))


def delinquency_episodes(spark: SparkSession, data_dir: str) -> DataFrame:
    return snapshots.delinquency_episodes(_tables(spark, data_dir).history)


def payment_waterfall(spark: SparkSession, data_dir: str) -> DataFrame:
    """DPD recomputed from each loan's payments, beside the keyed one."""
    return waterfall.payment_waterfall(_tables(spark, data_dir).history)


def paths_to_npa(spark: SparkSession, data_dir: str) -> DataFrame:
    return npa_entry.paths_to_npa(_tables(spark, data_dir).history)


def npa_survival_curve(spark: SparkSession, data_dir: str) -> DataFrame:
    return npa_entry.npa_survival_curve(_tables(spark, data_dir).history)


def npa_movement_statement(spark: SparkSession, data_dir: str) -> DataFrame:
    return npa_entry.npa_movement_statement(_tables(spark, data_dir).history)


# ---- model -------------------------------------------------------------------

def npa_entry_model(spark: SparkSession, data_dir: str) -> DataFrame:
    """Score performing loans' chance of NPA entry; write held-out quality as a table."""
    from .plans.model import npa_entry_model as fit

    fitted = fit(_tables(spark, data_dir).history)
    fitted.quality.write.mode("overwrite").parquet(workspace.table_path(spark, data_dir, "npa_entry_model_quality"))
    return fitted.scores
