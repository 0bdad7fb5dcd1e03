"""Readers for the loan tables, and a bundle that builds the staged inputs once."""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession

from . import schemas


def _path(folder: str, name: str) -> str:
    return os.path.join(folder, f"{name}.parquet")


def read_loan_book(spark: SparkSession, path: str) -> DataFrame:
    """Raw loan extract: one row per loan and extract."""
    return spark.read.schema(schemas.LOAN_BOOK).parquet(path)


def read_loan_months(spark: SparkSession, path: str) -> DataFrame:
    """Raw monthly snapshots: one row per loan, EMI month and load."""
    return spark.read.schema(schemas.LOAN_MONTHS).parquet(path)


def read_branch_master(spark: SparkSession, path: str) -> DataFrame:
    return spark.read.schema(schemas.BRANCH_MASTER).parquet(path)


def read_product_master(spark: SparkSession, path: str) -> DataFrame:
    return spark.read.schema(schemas.PRODUCT_MASTER).parquet(path)


class LoanTables:
    """The four input tables of one data folder, read lazily.

    `folder` holds loan_book, loan_months, branch_master and product_master as
    Parquet. Nothing is read until a DataFrame is used, so a report touches
    only the tables and columns it needs.
    """

    def __init__(self, spark: SparkSession, folder: str):
        self.spark = spark
        self.folder = folder

    def path(self, name: str) -> str:
        return _path(self.folder, name)

    @property
    def loan_book(self) -> DataFrame:
        return read_loan_book(self.spark, _path(self.folder, "loan_book"))

    @property
    def loan_months(self) -> DataFrame:
        return read_loan_months(self.spark, _path(self.folder, "loan_months"))

    @property
    def branches(self) -> DataFrame:
        return read_branch_master(self.spark, _path(self.folder, "branch_master"))

    @property
    def products(self) -> DataFrame:
        return read_product_master(self.spark, _path(self.folder, "product_master"))

    @property
    def book(self) -> DataFrame:
        """The staged book, one accepted row per loan, read from its published table."""
        from ..operators.published import staged_book

        return staged_book(self).accepted

    @property
    def customers(self) -> DataFrame:
        """The customer dimension of the staged book, read from its published table."""
        from ..operators.published import customers

        return customers(self)

    @property
    def history(self) -> DataFrame:
        """The staged history, one row per loan and due month, read from its published table."""
        from ..operators.published import staged_history

        return staged_history(self).accepted
