"""Joins to the small reference lists (branches, products).

A reference list is broadcast only after its size is proven: its row count is
checked against a bound first, and above the bound the join falls back to a
shuffle join, so a list that grows never floods executor memory.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ..functions.labels import label_key

BROADCAST_MAX_ROWS = 100_000


def bounded(df: DataFrame, max_rows: int = BROADCAST_MAX_ROWS) -> DataFrame:
    """`df` with a broadcast hint if it holds at most `max_rows` rows.

    The row count is checked with a capped count on every call, so a list that
    has grown since is no longer broadcast.
    """
    return F.broadcast(df) if df.limit(max_rows + 1).count() <= max_rows else df


def product_lookup(products: DataFrame) -> DataFrame:
    """product key (case and blanks ignored) -> canonical product row."""
    return bounded(
        products.select(
            label_key("product_type").alias("_product_key"),
            F.col("product_id"),
            F.col("product_type").alias("_canonical_product"),
            F.col("risk_category"),
            F.col("min_amount"),
            F.col("max_amount"),
        )
    )


def branch_lookup(branches: DataFrame, *cols: str) -> DataFrame:
    return bounded(branches.select("branch_id", *cols))


def with_branch(rows: DataFrame, branches: DataFrame, *cols: str, how: str = "inner") -> DataFrame:
    """`rows` with `cols` taken from the branch list by branch_id.

    Same-named columns keyed on the rows (such as the branch name as typed)
    are replaced by the branch list's values.
    """
    keep = [c for c in rows.columns if c not in cols]
    return rows.select(*keep).join(branch_lookup(branches, *cols), "branch_id", how)
