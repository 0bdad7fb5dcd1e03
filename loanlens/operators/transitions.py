"""Bucket movements between a loan's consecutive observed months.

Each month of a loan but its first is paired with the previous month present
in the history, gaps included, and the move between their DPD buckets is
classified. The window is partitioned by loan, so work spreads over loans and
no customer or branch concentrates it, and a larger history gets more tasks.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from ..functions.ladder import bucket_rank, dpd_bucket
from .spread import spread_by

MOVEMENTS = ("New NPA", "Cured", "Stable", "Rolled")


def movement_type(prior_bucket: Column, current_bucket: Column, prior_rank: Column, current_rank: Column) -> Column:
    """First match: entered NPA; improved; unchanged; worsened; no current bucket counts as Stable."""
    return (
        F.when((current_bucket == "NPA") & (prior_bucket != "NPA"), F.lit("New NPA"))
        .when(current_rank < prior_rank, F.lit("Cured"))
        .when(current_rank == prior_rank, F.lit("Stable"))
        .when(current_rank > prior_rank, F.lit("Rolled"))
        .otherwise(F.lit("Stable"))
    )


def bucket_transitions(history: DataFrame, keep: tuple[str, ...] = ()) -> DataFrame:
    """One row per loan-month with a previous observed month whose bucket is known.

    Columns: loan_id, year_month, prior_year_month, prior_dpd, dpd, loan_amount,
    prior_bucket, current_bucket, prior_rank, current_rank, movement_type, and
    any `keep` columns of the later month.
    """
    w = Window.partitionBy("loan_id").orderBy("year_month")
    cols = ["loan_id", "year_month", "dpd", "loan_amount", *[c for c in keep if c not in ("loan_id", "year_month", "dpd", "loan_amount")]]
    paired = (
        spread_by(history.select(*cols), "loan_id")
        .withColumn("prior_year_month", F.lag("year_month").over(w))
        .withColumn("prior_dpd", F.lag("dpd").over(w))
        .filter(F.col("prior_year_month").isNotNull())
        .withColumn("prior_bucket", dpd_bucket("prior_dpd"))
        .filter(F.col("prior_bucket").isNotNull())
        .withColumn("current_bucket", dpd_bucket("dpd"))
        .withColumn("prior_rank", bucket_rank("prior_dpd"))
        .withColumn("current_rank", bucket_rank("dpd"))
    )
    return paired.withColumn(
        "movement_type",
        movement_type(F.col("prior_bucket"), F.col("current_bucket"), F.col("prior_rank"), F.col("current_rank")),
    )
