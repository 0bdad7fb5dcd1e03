"""How much of the book its largest customers owe."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from ..functions.exact import money_sum_or_zero, pct
from ..workspace import written


def exposure_concentration(book: DataFrame) -> DataFrame:
    """Exposure of the largest 1%, 2% and so on to 100% of customers.

    Customers are sorted over range partitions. Only the partitions' totals are
    added up in one place; each customer's rank and running exposure follow from
    its partition's total and its own place there.
    """
    customers = book.groupBy("customer_id").agg(money_sum_or_zero("loan_amount").alias("exposure"))
    ranked = written(customers.repartitionByRange(F.desc("exposure"), "customer_id").sortWithinPartitions(F.desc("exposure"), "customer_id")
                     .withColumn("row", F.monotonically_increasing_id()).withColumn("part", F.shiftright("row", 33)), "customers_by_exposure")
    before = Window.orderBy("part").rowsBetween(Window.unboundedPreceding, -1)
    parts = ranked.groupBy("part").agg(F.count(F.lit(1)).alias("n"), F.sum("exposure").alias("sum")).select(
        "part", F.coalesce(F.sum("n").over(before), F.lit(0)).alias("n_before"), F.coalesce(F.sum("sum").over(before), F.lit(0)).alias("sum_before"))
    book_total = ranked.agg(F.count(F.lit(1)).alias("all_customers"), F.sum("exposure").alias("all_exposure"))

    within = Window.partitionBy("part").orderBy("row")
    running = ranked.withColumns({"rank": F.row_number().over(within), "running": F.sum("exposure").over(within)}).join(parts, "part").select(
        (F.col("rank") + F.col("n_before")).alias("customers"), (F.col("running") + F.col("sum_before")).alias("_sum"), F.col("exposure").alias("smallest"))
    wanted = book_total.select("*", F.explode(F.sequence(F.lit(1), F.lit(100))).alias("top_pct")).withColumn(
        "customers", F.expr("(top_pct * all_customers + 99) div 100"))
    return running.join(F.broadcast(wanted), "customers").select(
        "top_pct", "customers", F.col("_sum").cast("double").alias("exposure"), F.col("smallest").cast("double").alias("smallest_exposure"),
        pct("_sum", "all_exposure", 2).alias("exposure_share_pct")).orderBy("top_pct")
