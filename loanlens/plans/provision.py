"""Expected credit loss from observed roll rates."""

from __future__ import annotations

import numpy as np
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from ..functions import ladder
from ..functions.exact import as_double, money_sum, money_sum_or_zero
from ..functions.periods import months_between_labels
from ..operators.spread import spread_by
from ..operators.transitions import bucket_transitions
from .rollrates import shares_of_moves, transition_matrix

#: Statuses of loans that can still lose money: closed ones owe nothing, written-off ones are lost already.
AT_RISK = ("Active", "NPA")


def npa_probabilities(history: DataFrame, months: int) -> list[float]:
    """Chance, per bucket in ladder order, of having turned non-performing `months` steps ahead. NPA is never left."""
    return _npa_chances(transition_matrix(history), months)


def _npa_chances(matrix: np.ndarray, months: int) -> list[float]:
    matrix[-1] = np.eye(len(matrix))[-1]
    return np.linalg.matrix_power(matrix, months)[:, -1].tolist()


def expected_loss(spark: SparkSession, history: DataFrame, book: DataFrame, months: int = 12) -> DataFrame:
    """Loans at risk per product and bucket, their exposure and the loss expected within `months`.

    Negative DPD has no bucket and hence no expected loss.
    """
    chances = spark.createDataFrame(list(zip(ladder.BUCKETS, npa_probabilities(history, months))), "dpd_bucket string, npa_probability double")
    per_bucket = (
        book.filter(F.col("loan_status").isin(*AT_RISK))
        .groupBy("product_type", ladder.dpd_bucket("dpd").alias("dpd_bucket"))
        .agg(F.count(F.lit(1)).alias("loans"), as_double(money_sum("loan_amount")).alias("exposure"))
    )
    return per_bucket.join(F.broadcast(chances), "dpd_bucket", "left").select(
        "product_type", "dpd_bucket", "loans", "exposure", "npa_probability",
        (F.lit(float(ladder.NPA_LOSS_RATE)) * F.col("npa_probability") * F.col("exposure")).alias("expected_loss"),
    )


def npa_probabilities_by_month(history: DataFrame, months: int) -> list[tuple[str, str, float]]:
    """Month, bucket and `npa_probabilities` as they were known in that month, for every month of the history.

    The moves are counted on the cluster; at most 25 numbers a month are collected.
    """
    moves = (bucket_transitions(history).filter(F.col("current_rank").isNotNull())
             .groupBy("year_month", "prior_rank", "current_rank").agg(F.count(F.lit(1)).alias("n")).collect())
    by_month: dict[str, list] = {r.year_month: [] for r in history.select("year_month").distinct().collect() if r.year_month}
    for r in moves:
        by_month[r.year_month].append(r)
    counts, known = np.zeros((len(ladder.BUCKETS), len(ladder.BUCKETS))), []
    for month in sorted(by_month):
        for r in by_month[month]:
            counts[r.prior_rank - 1, r.current_rank - 1] += r.n
        known += [(month, *chance) for chance in zip(ladder.BUCKETS, _npa_chances(shares_of_moves(counts), months))]
    return known


def backtest(spark: SparkSession, history: DataFrame, months: int = 12) -> DataFrame:
    """Defaults and losses forecast in each past month for the next `months`, beside those that followed.

    Tested are performing active loans that are still observed `months` or more
    later; forecasts use no month after their own.
    """
    month = months_between_labels("year_month", F.lit("1970-01"))
    loan = Window.partitionBy("loan_id")
    months_of_loans = history.select("loan_id", "year_month", "dpd", "loan_status", "loan_amount", month.alias("month"))
    followed = spread_by(months_of_loans, "loan_id").select(
        "*", F.max("month").over(loan).alias("last_month"),
        F.max(ladder.is_npa("dpd")).over(loan.orderBy("month").rangeBetween(1, months)).alias("defaults"))
    defaults = F.coalesce("defaults", F.lit(False))
    tested = (
        followed.filter((F.col("loan_status") == "Active") & F.col("dpd").between(0, ladder.NPA_DPD - 1) & (F.col("last_month") >= F.col("month") + months))
        .groupBy(F.col("year_month").alias("origin_month"), ladder.dpd_bucket("dpd").alias("dpd_bucket"))
        .agg(F.count(F.lit(1)).alias("loans"), as_double(money_sum_or_zero("loan_amount")).alias("exposure"), F.count_if(defaults).alias("actual_npa_loans"),
             as_double(money_sum_or_zero(F.when(defaults, F.col("loan_amount")))).alias("defaulted"))
    )
    chances = spark.createDataFrame(npa_probabilities_by_month(history, months), "origin_month string, dpd_bucket string, chance double")
    loss_rate = F.lit(float(ladder.NPA_LOSS_RATE))
    return tested.join(F.broadcast(chances), ["origin_month", "dpd_bucket"]).select(
        "origin_month", "dpd_bucket", "loans", "exposure", (F.col("chance") * F.col("loans")).alias("expected_npa_loans"), "actual_npa_loans",
        (loss_rate * F.col("chance") * F.col("exposure")).alias("expected_loss"), (loss_rate * F.col("defaulted")).alias("actual_loss"),
    ).orderBy("origin_month", ladder.rank_of_bucket("dpd_bucket"))
