"""The customer dimension with validity periods.

At any time a customer has the attributes of its lowest loan id in the staged
book of that time. Every extract version of a loan is therefore turned into the
period in which it was the loan's accepted state. A customer's periods are then
the lower envelope of its loans' periods: at each moment, the loan with the
lowest id.

The envelope of several envelopes is that of all their periods. Customers are
first worked through in shares of their loans, so one that holds a large part
of the book is spread over many tasks.
"""

from __future__ import annotations

import heapq
from collections.abc import Iterator

import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from .staging import BOOK_COLUMNS, judge_book_rows, without_nan

ATTRIBUTES = ("customer_name", "age", "gender", "city")
#: Parts into which the loans of each customer are divided first.
SHARES = 64
PERIOD = "customer_id string, share int, loan_id string, customer_name string, age int, gender string, city string, valid_from timestamp_ntz, valid_to timestamp_ntz"


def loan_periods(loan_book: DataFrame, products: DataFrame, branches: DataFrame) -> DataFrame:
    """When each accepted version was its loan's state in the staged book: the loan, its customer's attributes and the period."""
    rows = without_nan(loan_book.select(*BOOK_COLUMNS)).repartition("loan_id").dropDuplicates(BOOK_COLUMNS)
    versions = rows.withColumn("_conflict", F.count(F.lit(1)).over(Window.partitionBy("loan_id", "extract_ts")) > 1)
    judged = judge_book_rows(versions, products, branches)
    # rows in conflict share their time and are all rejected; one of them ends the period before
    times = judged.groupBy("loan_id", "extract_ts").agg(F.first(F.struct("reason", "customer_id", *ATTRIBUTES)).alias("v"))
    until = F.lead("extract_ts").over(Window.partitionBy("loan_id").orderBy("extract_ts"))
    return times.withColumn("valid_to", until).filter("v.reason IS NULL").select(
        "v.customer_id", "loan_id", *[f"v.{a}" for a in ATTRIBUTES], F.col("extract_ts").alias("valid_from"), "valid_to")


def _envelopes(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Lowest loan at each moment per customer and share, from periods sorted by both and by their start."""
    key, start, waiting, found = None, None, [], []

    def settle(until) -> None:
        """Write out what is known up to `until`; `waiting` holds the loans whose periods have begun."""
        nonlocal start
        while waiting and (until is None or start < until):
            row = waiting[0][-1]
            end = row["valid_to"]
            if end is not None and end <= start:
                heapq.heappop(waiting)
                continue
            stop = until if end is None or (until is not None and until < end) else end
            last = found[-1] if found else None
            same = ("customer_id", "share", "loan_id", *ATTRIBUTES)
            if last and last["valid_to"] == start and all(last[c] == row[c] for c in same):
                last["valid_to"] = stop
            else:
                found.append({**row, "valid_from": start, "valid_to": stop})
            if stop is None:
                return
            start = stop

    for batch in batches:
        for n, row in enumerate(batch.to_pylist()):
            if (row["customer_id"], row["share"]) != key:
                settle(None)
                key, waiting[:] = (row["customer_id"], row["share"]), []
                start = row["valid_from"]
            settle(row["valid_from"])
            start = row["valid_from"]
            heapq.heappush(waiting, (row["loan_id"].encode(), row["valid_from"], n, row))
        if len(found) > 1:
            yield pa.RecordBatch.from_pylist(found[:-1], schema=batch.schema)
            del found[:-1]
        schema = batch.schema
    settle(None)
    if found:
        yield pa.RecordBatch.from_pylist(found, schema=schema)


def _lowest_loans(periods: DataFrame) -> DataFrame:
    columns = [c.split()[0] for c in PERIOD.split(", ")]
    ordered = periods.select(*columns).repartition("customer_id", "share").sortWithinPartitions("customer_id", "share", "valid_from")
    return ordered.mapInArrow(_envelopes, PERIOD)


def dim_customer_history(loan_book: DataFrame, products: DataFrame, branches: DataFrame) -> DataFrame:
    """One row per customer and longest unbroken period with the same attributes.

    `valid_to` is the moment the attributes change or the customer leaves the
    staged book, and NULL for the present state.
    """
    periods = loan_periods(loan_book, products, branches).withColumn("share", F.pmod(F.hash("loan_id"), F.lit(SHARES)))
    lowest = _lowest_loans(_lowest_loans(periods).withColumn("share", F.lit(0)))

    by_time = Window.partitionBy("customer_id").orderBy("valid_from")
    state = F.struct(*ATTRIBUTES)
    goes_on = F.lag("valid_to").over(by_time).eqNullSafe(F.col("valid_from")) & F.lag(state).over(by_time).eqNullSafe(state)
    runs = lowest.withColumn("_starts", F.when(goes_on, 0).otherwise(1)).withColumn("_run", F.sum("_starts").over(by_time))
    return runs.groupBy("customer_id", "_run", *ATTRIBUTES).agg(
        F.min("valid_from").alias("valid_from"), F.max_by("valid_to", "valid_from").alias("valid_to")).select("customer_id", *ATTRIBUTES, "valid_from", "valid_to")
