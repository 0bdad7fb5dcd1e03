"""How each month's delinquency figures moved as late and restated snapshots arrived."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from ..functions import ladder
from ..functions.exact import money, pct
from ..functions.periods import months_between_labels, year_month
from ..operators.history import SNAPSHOT_COLUMNS
from ..operators.latest import latest_versions
from ..operators.spread import spread_by
from ..operators.staging import without_nan


def delinquency_as_reported(loan_months: DataFrame) -> DataFrame:
    """Delinquency and PAR of every due month, as known at the end of each later month.

    `months_after` counts month ends from the one after the due month to the
    first by which everything had arrived. A loan's month is turned into the
    changes it made to the figures, each at the month end that first saw it,
    so the history is read once and not once per month end.
    """
    seen = F.greatest(months_between_labels(year_month("loaded_at"), "year_month"), F.lit(1))
    loads = without_nan(loan_months.select(*SNAPSHOT_COLUMNS)).withColumn("year_month", year_month("due_date")).withColumn("months_after", seen)
    # one exchange serves the versions per month end and the changes between them
    loads = latest_versions(spread_by(loads, "loan_id", "year_month"), ["loan_id", "year_month", "months_after"], "loaded_at").latest
    counts = ~F.col("_conflict") & F.col("dpd").isNotNull()
    late = counts & ladder.is_delinquent("dpd")
    figures = {"loan_months": counts.cast("long"), "delinquent": late.cast("long"),
               "exposure": F.when(counts, money("loan_amount")), "at_risk": F.when(late, money("loan_amount"))}
    known = loads.groupBy("loan_id", "year_month", "months_after").agg(*(F.coalesce(F.max(f), F.lit(0)).alias(name) for name, f in figures.items()))
    loan = Window.partitionBy("loan_id", "year_month").orderBy("months_after")
    changes = known.select("year_month", "months_after", *((F.col(f) - F.lag(f, 1, 0).over(loan)).alias(f) for f in figures))
    changes = changes.groupBy("year_month", "months_after").agg(*(F.sum(f).alias(f) for f in figures))

    last = loan_months.agg(year_month(F.max("loaded_at"))).scalar()
    ends = changes.groupBy("year_month").agg(F.greatest(months_between_labels(last, "year_month"), F.lit(1)).alias("last")).select(
        "year_month", F.explode(F.sequence(F.lit(1), "last")).alias("months_after"))
    so_far = Window.partitionBy("year_month").orderBy("months_after")
    reported = ends.join(changes, ["year_month", "months_after"], "left").select("year_month", "months_after", *(F.sum(f).over(so_far).alias(f) for f in figures))
    return reported.filter("loan_months > 0").select(
        "year_month", "months_after", "loan_months", "delinquent",
        pct("delinquent", "loan_months", 2).alias("delinquency_rate_pct"), pct("at_risk", "exposure", 2).alias("par_pct"),
    ).orderBy("year_month", "months_after")
