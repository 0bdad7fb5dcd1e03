"""Tables that grow by batches, one partition per batch.

Every attempt at a batch is written to a new folder, `batch=<n>/attempt=<time>`,
and only a batch's last attempt is read. A batch can therefore be applied again
after a stop or a correction without losing or doubling a row, and nothing is
overwritten. Readers reduce the rows of all batches with an ordinary grouping.
"""

from __future__ import annotations

import time

from pyspark.errors import AnalysisException
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import LongType, StructField, StructType


def read_or_empty(spark: SparkSession, path: str, schema: StructType | str) -> DataFrame:
    """The table at `path`, or no rows while it does not exist."""
    try:
        return spark.read.schema(schema).parquet(path)
    except AnalysisException as missing:
        if missing.getCondition() != "PATH_NOT_FOUND":
            raise
        return spark.createDataFrame([], schema)


def write_batch(rows: DataFrame, path: str, batch: int) -> None:
    """Add a batch to the table at `path`, in place of its earlier attempts."""
    rows.write.parquet(f"{path}/batch={batch}/attempt={time.time_ns()}")


def read_batches(spark: SparkSession, path: str, schema: StructType) -> DataFrame:
    """The rows of every batch's last attempt, with their `batch`.

    The list of last attempts has a row per batch and is broadcast, so that no batch is gathered in one task.
    """
    rows = read_or_empty(spark, path, StructType([*schema.fields, StructField("batch", LongType()), StructField("attempt", LongType())]))
    last = rows.groupBy("batch").agg(F.max("attempt").alias("attempt"))
    return rows.join(F.broadcast(last), ["batch", "attempt"], "left_semi").select(*schema.fieldNames(), "batch")
