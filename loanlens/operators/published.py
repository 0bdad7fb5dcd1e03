"""Staged tables, written once per state of their input files and shared by all reports.

A publication records which files (path, size, modification time) it was built
from. Reports read the newest publication of the present files; when an input
has changed, the feed is staged again first.
"""

from __future__ import annotations

import time
import uuid
from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ..batches import read_or_empty
from ..sources.tables import LoanTables
from ..workspace import table_path
from . import history, staging
from .star import dim_customer

BOOK_INPUTS = ("loan_book", "product_master", "branch_master")
PUBLICATIONS = "inputs string, folder string, at long"


def input_state(spark: SparkSession, *paths: str) -> str:
    """Changes whenever a file under `paths` is added, removed or replaced; file contents are not read."""
    files = spark.read.format("binaryFile").option("recursiveFileLookup", "true").load(list(paths))
    each = F.xxhash64("path", "length", "modificationTime").cast("decimal(38,0)")
    n, total = files.agg(F.count(F.lit(1)), F.sum(each)).first()
    return f"{n}:{total}"


def _folder(tables: LoanTables, name: str, inputs: tuple[str, ...], write: Callable[[str], None], refresh: bool) -> str:
    spark, root = tables.spark, table_path(tables.spark, tables.folder, name)
    state = input_state(spark, *(tables.path(t) for t in inputs))
    if not refresh:
        known = read_or_empty(spark, f"{root}/publications", PUBLICATIONS).filter(F.col("inputs") == state).orderBy(F.desc("at")).first()
        if known:
            return known.folder
    folder = f"{root}/{uuid.uuid4().hex}"
    write(folder)
    spark.createDataFrame([(state, folder, time.time_ns())], PUBLICATIONS).coalesce(1).write.mode("append").parquet(f"{root}/publications")
    return folder


def staged_book(tables: LoanTables, refresh: bool = False) -> staging.StagedBook:
    """The published staged book; `refresh` stages it again although its inputs are unchanged."""

    def write(folder: str) -> None:
        staging.write_staged_book(staging.stage_book(tables.loan_book, tables.products, tables.branches), folder)

    return staging.read_staged_book(tables.spark, _folder(tables, "staged_book", BOOK_INPUTS, write, refresh))


def customers(tables: LoanTables) -> DataFrame:
    """The customer dimension of the staged book, built once for all reports that name customers."""

    def write(folder: str) -> None:
        dim_customer(staged_book(tables).accepted).write.parquet(folder)

    return tables.spark.read.parquet(_folder(tables, "customers", BOOK_INPUTS, write, refresh=False))


def staged_history(tables: LoanTables, refresh: bool = False) -> history.StagedHistory:
    """The published loan-by-month history, partitioned by month."""

    def write(folder: str) -> None:
        history.write_history(tables.loan_months, tables.products, folder)

    return history.read_history(tables.spark, _folder(tables, "loan_history", ("loan_months", "product_master"), write, refresh))
