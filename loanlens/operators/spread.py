"""Spread rows over enough tasks that the memory of each stays bounded.

A sort or a window holds its task's rows in memory and spills what does not
fit. With a fixed number of partitions each task's share grows with the table,
so large tables get more partitions than the session's default.
"""

from __future__ import annotations

from pyspark.sql import DataFrame

ROWS_PER_TASK = 500_000


def _default(rows: DataFrame) -> int:
    return int(rows.sparkSession.conf.get("spark.sql.shuffle.partitions"))


def partitions_for(rows: DataFrame) -> int:
    """Partitions that hold about `ROWS_PER_TASK` rows each, and no fewer than the session's default.

    Counting a table's rows reads only the footers of its Parquet files.
    """
    return max(_default(rows), -(-rows.count() // ROWS_PER_TASK))


def spread_by(rows: DataFrame, *keys: str) -> DataFrame:
    """Rows hash-partitioned by `keys`, which serves windows and groupings over them without another exchange."""
    n = partitions_for(rows)
    # without a number, Spark may still merge the small partitions of a small table
    return rows.repartition(n, *keys) if n > _default(rows) else rows.repartition(*keys)
