"""How and when loans turn non-performing: routes, survival, and the stock with its flows."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from ..functions import ladder
from ..functions.exact import mean, money, pct
from ..functions.periods import months_between_labels, year_month
from ..operators.spread import spread_by

LINES = ("opening", "new", "returned", "upgraded", "closed", "written_off", "closing")


def paths_to_npa(history: DataFrame) -> DataFrame:
    """Buckets passed between a loan's last current month and its first NPA month, with loans and mean length.

    A loan has at most one row per calendar month, so its months fit in a list.
    """
    bucket = F.when(F.col("dpd") <= 0, ladder.BUCKETS[0]).otherwise(ladder.dpd_bucket("dpd"))
    loans = (
        history.groupBy("loan_id").agg(F.array_sort(F.collect_list(F.struct("year_month", bucket.alias("bucket")))).alias("m"))
        .withColumn("npa", F.expr("array_position(m.bucket, 'NPA')")).filter("npa > 0")
        .withColumn("before", F.expr("slice(m, 1, int(npa) - 1)"))
        # an array's last 'Current' is the first one of its reverse
        .withColumn("back", F.expr("array_position(reverse(before.bucket), 'Current')"))
        .withColumn("route", F.expr("slice(m, int(if(back > 0, npa - back, 1)), int(if(back > 0, back + 1, npa)))"))
    )
    steps = "transform(filter(route, (s, k) -> k = 0 OR s.bucket <> route[k - 1].bucket), s -> s.bucket)"
    routes = loans.select(F.expr(f"array_join({steps}, ' > ')").alias("path"),
                          months_between_labels(F.expr("element_at(route, -1).year_month"), F.expr("route[0].year_month")).alias("months"))
    per_path = routes.groupBy("path").agg(F.count(F.lit(1)).alias("loans"), F.sum("months").alias("_months"))
    return per_path.select("path", "loans", pct("loans", F.sum("loans").over(Window.partitionBy()), 1).alias("loans_pct"),
                           mean("_months", "loans", 1).alias("avg_months")).orderBy(F.desc("loans"), "path")


def npa_survival_curve(history: DataFrame) -> DataFrame:
    """Kaplan-Meier curve of NPA entry per disbursement vintage.

    A loan is at risk from its first history month to its NPA entry, or to its
    last history month where it leaves observation. Loans are counted per
    vintage and length first, so the windows run over few rows.
    """
    first_npa = F.min(F.when(ladder.is_npa("dpd"), F.col("year_month")))
    loans = history.groupBy("loan_id").agg(
        year_month(F.min("disbursement_date")).alias("vintage"), F.min("year_month").alias("start"), F.max("year_month").alias("last"), first_npa.alias("npa"))
    ends = loans.groupBy("vintage", months_between_labels(F.coalesce("npa", "last"), "start").alias("months_observed")).agg(
        F.count(F.lit(1)).alias("ending"), F.count("npa").alias("npa_entries"))

    # months at which no loan's observation ends belong to the curve as well
    months = ends.groupBy("vintage").agg(F.max("months_observed").alias("most")).select("vintage", F.explode(F.sequence(F.lit(0), "most")).alias("months_observed"))
    grid = months.select("*", F.lit(0).alias("ending"), F.lit(0).alias("npa_entries")).unionByName(ends).groupBy("vintage", "months_observed").agg(
        F.sum("ending").alias("ending"), F.sum("npa_entries").alias("npa_entries"))
    month = Window.partitionBy("vintage").orderBy("months_observed")
    on = month.rowsBetween(Window.currentRow, Window.unboundedFollowing)
    curve = grid.withColumn("at_risk", F.sum("ending").over(on)).withColumn("_kept", F.collect_list(1 - F.col("npa_entries") / F.col("at_risk")).over(month))
    survival = F.aggregate("_kept", F.lit(1.0), lambda product, kept: product * kept) * 100
    return curve.select("vintage", "months_observed", "at_risk", "npa_entries", survival.alias("survival_pct")).orderBy("vintage", "months_observed")


def npa_movement_statement(history: DataFrame) -> DataFrame:
    """Opening and closing stock of non-performing loans per month, and the flows between them.

    A loan stays in or out of the stock until its next history month. It always
    counts with the first loan amount of its history, so exposures reconcile.
    """
    months = Window.partitionBy("loan_id").orderBy("year_month")
    gone = F.coalesce(F.col("loan_status").isin("Closed", "Written-Off"), F.lit(False))
    amount = F.first("loan_amount", ignorenulls=True).over(months.rowsBetween(Window.unboundedPreceding, Window.unboundedFollowing))
    history = spread_by(history.select("loan_id", "year_month", "loan_status", "dpd", "loan_amount"), "loan_id")
    loans = history.select("loan_id", "year_month", "loan_status", (ladder.is_npa("dpd") & ~gone).alias("inside"), F.coalesce(money(amount), F.lit(0)).alias("amount"))
    earlier = months.rowsBetween(Window.unboundedPreceding, -1)
    moves = loans.withColumns({"was": F.lag("inside", 1, False).over(months), "ever": F.coalesce(F.max("inside").over(earlier), F.lit(False))})
    left = F.when(F.col("loan_status") == "Written-Off", "written_off").when(F.col("loan_status") == "Closed", "closed").otherwise("upgraded")
    line = F.when(F.col("inside") & ~F.col("ever"), "new").when(F.col("inside") & ~F.col("was"), "returned").when(~F.col("inside") & F.col("was"), left)
    per_month = moves.withColumn("line", line).groupBy("year_month").agg(*[
        F.sum(F.when(F.col("line") == name, value).otherwise(0)).alias(f"{name}_{what}")
        for name in LINES[1:-1] for what, value in (("loans", F.lit(1)), ("exposure", F.col("amount")))])
    so_far = Window.orderBy("year_month")
    change = lambda what: sum((-F.col(f"{n}_{what}") for n in LINES[3:-1]), F.col(f"new_{what}") + F.col(f"returned_{what}"))
    stock = per_month.withColumns({f"closing_{what}": F.sum(change(what)).over(so_far) for what in ("loans", "exposure")})
    stock = stock.withColumns({f"opening_{what}": F.col(f"closing_{what}") - change(what) for what in ("loans", "exposure")})
    rows = F.array(*[F.struct(F.lit(n).alias("line"), F.col(f"{n}_loans").cast("bigint").alias("loans"), F.col(f"{n}_exposure").cast("double").alias("exposure")) for n in LINES])
    return stock.select("year_month", F.inline(rows))
