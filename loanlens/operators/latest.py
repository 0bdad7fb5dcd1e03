"""Latest version per key, with detection of conflicting versions.

Both raw feeds resend rows: exact copies, and revised versions with a later
timestamp. Per key the row with the latest timestamp wins; if distinct rows
share that timestamp the key is in conflict and is not resolved silently.

One exchange on the key and one sort do all of it. Each key's rows are sorted
from the latest timestamp on and then by all columns, so equal rows lie side
by side: the first of them is kept, and a second window over the same order
counts the distinct rows left per key. Everything is streamed per key, so even
a key holding a third of all rows is never collected into memory as a list.
"""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F


@dataclass
class Versions:
    winners: DataFrame
    """One row per key whose latest rows all agree, with the input columns."""
    conflicts: DataFrame
    """Each distinct row at the latest timestamp of a key in conflict."""
    latest: DataFrame
    """Both together, with `_conflict` telling them apart."""


def latest_versions(df: DataFrame, keys: list[str], ts: str) -> Versions:
    cols = df.columns
    by_key = Window.partitionBy(*keys)
    newest_first = by_key.orderBy(F.desc(ts), *[c for c in cols if c != ts and c not in keys])
    latest = (
        df.withColumns({
            "_latest": F.max(ts).over(newest_first),
            # equal rows share a rank, and only the first has it as its row number
            "_first": F.row_number().over(newest_first) == F.rank().over(newest_first),
        })
        .filter((F.col(ts) == F.col("_latest")) & F.col("_first"))
        .drop("_latest", "_first")
        .withColumn("_versions", F.count(F.lit(1)).over(by_key))
    )
    winners = latest.filter(F.col("_versions") == 1).select(*cols)
    conflicts = latest.filter(F.col("_versions") > 1).select(*cols)
    return Versions(winners, conflicts, latest.withColumn("_conflict", F.col("_versions") > 1).drop("_versions"))
