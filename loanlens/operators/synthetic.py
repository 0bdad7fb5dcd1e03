"""Synthetic loan books for tests and load trials.

Expands a table of loan keys into a valid 21-column book. Every value is
drawn from a hash of (seed, field name, loan id), so a rerun or a different
partitioning gives the same rows, and the job is a single projection with no
shuffle. Reference lists (products, branches) are small and broadcast after a
size check; products are picked by index in product_id order.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from ..functions.instalment import annuity_emi
from ..sources.schemas import LOAN_FIELDS
from .reference import bounded

# Share of loans per DPD band, percent: Current, 1-30, 31-60, 61-90, 91-180.
BUCKET_WEIGHTS = (55, 20, 12, 8, 5)
# (lowest dpd, number of dpd values) of each band.
BUCKET_DPD = ((0, 1), (1, 30), (31, 30), (61, 30), (91, 90))
CLOSED_SHARE_AT_CURRENT = 15
MALE_SHARE = 55
TENURES = (12, 24, 36, 48, 60)
AGENTS = 15
DISBURSED_FROM, DISBURSED_DAYS = "2022-01-01", 730
# Invented name parts; names are built as syllable pairs.
FIRST_PARTS = ("Ar", "Be", "Ca", "Da", "El", "Fa", "Ga", "Ha", "Il", "Jo", "Ka", "Le")
SECOND_PARTS = ("ran", "vel", "min", "sha", "dor", "lia", "ten", "ria")
LAST_NAMES = ("Voss", "Marek", "Ilton", "Quade", "Brenn", "Soler", "Tavi", "Orlan", "Pell", "Yarde")


def _draw(seed: str, field: str, key: Column, modulus: int) -> Column:
    """A value in [0, modulus) that depends only on seed, field and key."""
    return F.pmod(F.xxhash64(F.lit(seed), F.lit(field), key), F.lit(modulus)).cast("int")


def _pick(values, index: Column) -> Column:
    return F.element_at(F.array(*[F.lit(v) for v in values]), index + 1)


def synthetic_loans(keys: DataFrame, products: DataFrame, branches: DataFrame, seed: str = "") -> DataFrame:
    """One valid synthetic loan per distinct `loan_id` of `keys`."""
    k = F.col("loan_id")
    prods = products.select(
        (F.row_number().over(Window.orderBy("product_id")) - 1).alias("_p"),
        "product_type", "min_amount", "max_amount",
    )
    n_products = prods.count()
    branch_list = branches.filter(F.col("branch_id").between("BR-01", "BR-10")).select(
        (F.row_number().over(Window.orderBy("branch_id")) - 1).alias("_b"),
        "branch_id", "branch_name", F.col("city").alias("_branch_city"),
    )
    n_branches = branch_list.count()
    u = _draw(seed, "bucket", k, 100)
    band = F.when(u < 55, 0).when(u < 75, 1).when(u < 87, 2).when(u < 95, 3).otherwise(4)
    lo = _pick([lo for lo, _ in BUCKET_DPD], band)
    width = _pick([w for _, w in BUCKET_DPD], band)
    v = _draw(seed, "dpd", k, 2**31 - 1)
    dpd = (lo + F.pmod(v, width)).cast("int")
    base = (
        keys.select("loan_id").distinct()
        .withColumn("_p", _draw(seed, "product", k, max(n_products, 1)))
        .withColumn("_b", _draw(seed, "branch", k, max(n_branches, 1)))
        .join(bounded(prods), "_p")
        .join(bounded(branch_list), "_b")
        .withColumn("dpd", dpd)
    )
    steps = ((F.col("max_amount") - F.col("min_amount")) / 1000).cast("long") + 1
    amount = F.col("min_amount") + 1000 * F.pmod(F.xxhash64(F.lit(seed), F.lit("amount"), k), steps)
    rate = (80 + _draw(seed, "rate", k, 161)) / F.lit(10.0)
    tenure = _pick(TENURES, _draw(seed, "tenure", k, len(TENURES)))
    disbursed = F.date_add(F.lit(DISBURSED_FROM).cast("date"), _draw(seed, "disbursed", k, DISBURSED_DAYS))
    due = F.date_add(disbursed, 30)
    on_time = F.col("dpd") == 0
    w = _draw(seed, "status", k, 100)
    status = (
        F.when(on_time & (w < CLOSED_SHARE_AT_CURRENT), "Closed")
        .when(F.col("dpd") >= 91, F.when(w < 50, "NPA").otherwise("Written-Off"))
        .otherwise("Active")
    )
    first = F.concat(_pick(FIRST_PARTS, _draw(seed, "first1", k, len(FIRST_PARTS))), _pick(SECOND_PARTS, _draw(seed, "first2", k, len(SECOND_PARTS))))
    last = _pick(LAST_NAMES, _draw(seed, "last", k, len(LAST_NAMES)))
    agent_no = 1 + _draw(seed, "agent", k, AGENTS)
    book = (
        base.withColumn("loan_amount", amount.cast("double"))
        .withColumn("interest_rate", rate)
        .withColumn("tenure_months", tenure.cast("int"))
        .withColumn("disbursement_date", disbursed)
        .withColumn("due_date", due)
        .withColumn("emi_amount", annuity_emi("loan_amount", "interest_rate", "tenure_months"))
        .withColumn("payment_date", F.when(on_time, F.date_sub(due, _draw(seed, "early", k, 3))))
        .withColumn("amount_paid", F.when(on_time, F.col("emi_amount")).otherwise(F.lit(0.0)))
        .withColumn("customer_id", F.format_string("CUST-%010d", _draw(seed, "customer", k, 1_000_000_000)))
        .withColumn("customer_name", F.concat_ws(" ", first, last))
        .withColumn("age", (22 + _draw(seed, "age", k, 44)).cast("int"))
        .withColumn("gender", F.when(_draw(seed, "gender", k, 100) < MALE_SHARE, "Male").otherwise("Female"))
        .withColumn("city", F.col("_branch_city"))
        .withColumn("agent_id", F.format_string("AGT-%03d", agent_no))
        .withColumn("agent_name", F.format_string("Agent %02d", agent_no))
        .withColumn("loan_status", status)
    )
    return book.select(*LOAN_FIELDS)
