"""Roll rates: how loans move between DPD buckets from month to month.

All views start from `bucket_transitions` (one window over loans) and
aggregate; shares within a from-bucket are taken over the aggregated cells.
The projection and the steady state apply the observed five-by-five
transition matrix; the matrix is aggregated on the cluster and only its at
most 25 cells reach the driver.
"""

from __future__ import annotations

import numpy as np
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from ..functions import ladder
from ..functions.exact import money_sum, pct, round_money
from ..functions.periods import month_start, year_quarter
from ..operators.reference import branch_lookup
from ..operators.transitions import bucket_transitions


def transitions_view(history: DataFrame) -> DataFrame:
    """Each loan-month paired with the loan's previous observed month."""
    return bucket_transitions(history).select(
        "loan_id", "year_month", "prior_year_month", "prior_bucket", "current_bucket", "movement_type"
    )


def roll_rate_movements(history: DataFrame) -> DataFrame:
    """One row per transition, with the later month's amount and DPD."""
    return bucket_transitions(history).select(
        "loan_id", "year_month", "loan_amount", "dpd", "prior_bucket", "current_bucket", "movement_type"
    )


def roll_rate_summary(history: DataFrame) -> DataFrame:
    """Transition count and exposure per later month and movement type."""
    return summary_of(bucket_transitions(history))


def summary_of(movements: DataFrame) -> DataFrame:
    """`roll_rate_summary` of movements found earlier."""
    return (
        movements.groupBy("year_month", "movement_type")
        .agg(F.count(F.lit(1)).cast("bigint").alias("loan_count"), money_sum("loan_amount").alias("_exposure"))
        .select("year_month", "movement_type", "loan_count", round_money("_exposure", 0).alias("total_exposure"))
        .orderBy("year_month", "movement_type")
    )


def _matrix(t: DataFrame, *by: str) -> DataFrame:
    cells = t.groupBy(*by, F.col("prior_bucket").alias("from_bucket"), F.col("current_bucket").alias("to_bucket")).agg(
        F.count(F.lit(1)).cast("bigint").alias("loan_count")
    )
    per_from = Window.partitionBy(*by, "from_bucket")
    return cells.withColumn("transition_pct", pct("loan_count", F.sum("loan_count").over(per_from), 1))


def roll_rate_matrix(history: DataFrame) -> DataFrame:
    """From/to bucket counts over all months as a share of the from-bucket."""
    return matrix_of(bucket_transitions(history))


def matrix_of(movements: DataFrame) -> DataFrame:
    """`roll_rate_matrix` of movements found earlier."""
    return _matrix(movements).orderBy("from_bucket", F.col("to_bucket").asc_nulls_first())


def roll_rate_matrix_by_month(history: DataFrame) -> DataFrame:
    """The transition matrix per later month, for roll-rate trends."""
    return _matrix(bucket_transitions(history), "year_month").select(
        "year_month", "from_bucket", "to_bucket", "loan_count", "transition_pct"
    ).orderBy("year_month", "from_bucket", F.col("to_bucket").asc_nulls_first())


def roll_rate_matrix_by_quarter(history: DataFrame) -> DataFrame:
    """The monthly transitions pooled by the quarter of their later month, steadier for small books."""
    t = bucket_transitions(history).withColumn("year_quarter", year_quarter(month_start("year_month")))
    return _matrix(t, "year_quarter").orderBy("year_quarter", "from_bucket", F.col("to_bucket").asc_nulls_first())


def _cures(history: DataFrame, by: str) -> DataFrame:
    t = bucket_transitions(history, keep=(by,)).filter(F.col("prior_rank") >= 2)
    return t.groupBy(by).agg(
        F.count(F.lit(1)).cast("bigint").alias("delinquent_transitions"),
        F.count_if(F.col("current_rank") < F.col("prior_rank")).cast("bigint").alias("cured_transitions"),
    )


def agent_cure_rate(history: DataFrame) -> DataFrame:
    """Per agent of the later month, the share of delinquent loan-months that improve; unassigned months are one row."""
    names = history.groupBy(F.col("agent_id").alias("_agent")).agg(F.max("agent_name").alias("agent_name"))
    return (
        _cures(history, "agent_id")
        .join(names, F.col("agent_id").eqNullSafe(F.col("_agent")))
        .select(
            "agent_id", "agent_name", "delinquent_transitions", "cured_transitions",
            pct("cured_transitions", "delinquent_transitions", 2).alias("cure_rate_pct"),
        )
        .orderBy(F.col("agent_id").asc_nulls_last())
    )


def cure_rate_by_branch(history: DataFrame, branches: DataFrame) -> DataFrame:
    """Per branch, the share of delinquent loan-months that improve by the next observed month."""
    per_branch = _cures(history, "branch_id")
    names = branch_lookup(branches, "branch_name", "region")
    return (
        per_branch.join(names, "branch_id", "left")
        .select(
            "branch_id", "branch_name", "region", "delinquent_transitions", "cured_transitions",
            pct("cured_transitions", "delinquent_transitions", 2).alias("cure_rate_pct"),
        )
        .orderBy(F.col("branch_id").asc_nulls_last())
    )


def npa_flow_by_product(history: DataFrame) -> DataFrame:
    """Per product and month, the share of SMA-2 loans that are NPA at the next observed month."""
    t = bucket_transitions(history, keep=("product_type",)).filter(F.col("prior_bucket") == "SMA-2")
    return (
        t.groupBy("product_type", "year_month")
        .agg(
            F.count(F.lit(1)).cast("bigint").alias("sma2_transitions"),
            F.count_if(F.col("current_bucket") == "NPA").cast("bigint").alias("to_npa"),
        )
        .withColumn("flow_rate_pct", pct("to_npa", "sma2_transitions", 2))
        .orderBy("product_type", "year_month")
    )


def first_npa_month(history: DataFrame) -> DataFrame:
    """First month each loan turns non-performing, months it took and its DPD then."""
    npa = F.when(ladder.is_npa("dpd"), F.struct("year_month", "dpd"))
    from ..functions.periods import months_between_labels

    return (
        history.groupBy("loan_id")
        .agg(F.min("year_month").alias("_first_month"), F.min(npa).alias("_npa"))
        .filter(F.col("_npa").isNotNull())
        .select(
            "loan_id",
            F.col("_npa.year_month").alias("first_npa_month"),
            months_between_labels("_npa.year_month", "_first_month").alias("months_to_npa"),
            F.col("_npa.dpd").alias("dpd_at_entry"),
        )
    )


def transition_matrix(history: DataFrame) -> np.ndarray:
    """Row-stochastic 5x5 matrix of observed moves; a bucket never left keeps its loans.

    It is aggregated on the cluster; at most 25 numbers are collected.
    """
    cells = (
        bucket_transitions(history)
        .filter(F.col("current_rank").isNotNull())
        .groupBy("prior_rank", "current_rank")
        .agg(F.count(F.lit(1)).alias("n"))
        .collect()
    )
    counts = np.zeros((len(ladder.BUCKETS), len(ladder.BUCKETS)))
    for r in cells:
        counts[r["prior_rank"] - 1, r["current_rank"] - 1] = r["n"]
    return shares_of_moves(counts)


def shares_of_moves(counts: np.ndarray) -> np.ndarray:
    """Counts of moves between buckets as shares of the bucket left."""
    matrix = np.eye(len(counts))
    totals = counts.sum(axis=1)
    matrix[totals > 0] = counts[totals > 0] / totals[totals > 0, None]
    return matrix


def _matrix_and_start(history: DataFrame, book: DataFrame) -> tuple[np.ndarray, np.ndarray]:
    """The transition matrix and the book's bucket shares."""
    n = len(ladder.BUCKETS)
    mix = book.filter(F.col("dpd") >= 0).groupBy(ladder.bucket_rank("dpd").alias("rank")).agg(F.count(F.lit(1)).alias("n")).collect()
    start = np.zeros(n)
    for r in mix:
        start[r["rank"] - 1] = r["n"]
    if start.sum() > 0:
        start = start / start.sum()
    return transition_matrix(history), start


def bucket_mix_projection(spark: SparkSession, history: DataFrame, book: DataFrame, steps: int = 12) -> DataFrame:
    """Bucket mix projected `steps` months ahead: v(t) = v(t-1) M."""
    matrix, v = _matrix_and_start(history, book)
    rows = []
    for step in range(1, steps + 1):
        v = v @ matrix
        rows += [(step, b, float(v[i])) for i, b in enumerate(ladder.BUCKETS)]
    return spark.createDataFrame(rows, "step int, dpd_bucket string, share double")


def roll_rate_steady_state(spark: SparkSession, history: DataFrame, book: DataFrame, tol: float = 1e-12, max_steps: int = 1_000_000) -> DataFrame:
    """Long-run bucket mix: the limit of v(t) = v(t-1) M from the book's mix."""
    matrix, v = _matrix_and_start(history, book)
    for _ in range(max_steps):
        nxt = v @ matrix
        if np.max(np.abs(nxt - v)) <= tol:
            v = nxt
            break
        v = nxt
    else:
        raise ArithmeticError(f"the bucket mix still changes after {max_steps} months")
    return spark.createDataFrame([(b, float(v[i])) for i, b in enumerate(ladder.BUCKETS)], "dpd_bucket string, share double")


def branch_roll_rate_matrix(history: DataFrame) -> DataFrame:
    """The transition matrix per branch of the later month, to compare collection teams."""
    return _matrix(bucket_transitions(history, keep=("branch_id",)), "branch_id").select(
        "branch_id", "from_bucket", "to_bucket", "loan_count", "transition_pct"
    ).orderBy(F.col("branch_id").asc_nulls_last(), "from_bucket", F.col("to_bucket").asc_nulls_first())
