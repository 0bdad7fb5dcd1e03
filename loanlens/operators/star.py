"""The star schema: four dimensions and one fact, its audit and its publication.

`dim_customer` grows with the book and is built with a partial aggregate, so a
customer holding a tenth of all loans is combined map-side rather than
gathered into one task. Product, branch and calendar are small by
construction.
"""

from __future__ import annotations

import datetime as dt
import os
import uuid
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from ..functions.exact import money
from ..functions.periods import date_id, month_name
from ..sources import schemas
from .reference import bounded

CALENDAR_START = dt.date(2022, 1, 1)
CALENDAR_END = dt.date(2024, 12, 31)
STAR_TABLES = ("dim_customer", "dim_product", "dim_branch", "dim_date", "fact_loan_payments")
PRIMARY_KEYS = {
    "dim_customer": "customer_id",
    "dim_product": "product_id",
    "dim_branch": "branch_id",
    "dim_date": "date_id",
    "fact_loan_payments": "loan_id",
}
#: Foreign keys to the small dimensions: the fact's column and the table it refers to.
FOREIGN_KEYS = {
    "fk_product": ("product_id", "dim_product"),
    "fk_branch": ("branch_id", "dim_branch"),
    "fk_due_date": ("due_date_id", "dim_date"),
    "fk_disbursement_date": ("disbursement_date_id", "dim_date"),
}
FACT_COLUMNS = (
    "loan_id", "customer_id", "product_id", "branch_id", "due_date_id", "disbursement_date_id",
    "loan_amount", "emi_amount", "amount_paid", "dpd", "loan_status", "agent_id", "agent_name",
)


@dataclass
class Star:
    dim_customer: DataFrame
    dim_product: DataFrame
    dim_branch: DataFrame
    dim_date: DataFrame
    fact_loan_payments: DataFrame

    def tables(self) -> dict[str, DataFrame]:
        return {name: getattr(self, name) for name in STAR_TABLES}


def dim_customer(book: DataFrame) -> DataFrame:
    """One row per customer, attributes copied from the customer's lowest loan_id."""
    first = F.min(F.struct("loan_id", "customer_name", "age", "gender", "city")).alias("_first")
    return book.groupBy("customer_id").agg(first).select(
        "customer_id",
        F.col("_first.customer_name").alias("customer_name"),
        F.col("_first.age").alias("age"),
        F.col("_first.gender").alias("gender"),
        F.col("_first.city").alias("city"),
    )


def dim_product(products: DataFrame) -> DataFrame:
    return products.select("product_id", "product_type", "risk_category")


def dim_branch(branches: DataFrame) -> DataFrame:
    return branches.select("branch_id", "branch_name", "region")


def dim_date(spark: SparkSession, start: dt.date = CALENDAR_START, end: dt.date = CALENDAR_END) -> DataFrame:
    """One row per calendar day from `start` to `end` inclusive."""
    days = (end - start).days + 1
    d = F.date_add(F.lit(start), F.col("id").cast("int"))
    return spark.range(days).select(d.alias("full_date")).select(
        date_id("full_date").alias("date_id"),
        "full_date",
        F.dayofmonth("full_date").alias("day"),
        F.month("full_date").alias("month"),
        month_name("full_date").alias("month_name"),
        F.quarter("full_date").alias("quarter"),
        F.year("full_date").alias("year"),
        F.dayofweek("full_date").isin(1, 7).alias("is_weekend"),
    )


def fact_loan_payments(book: DataFrame, products: DataFrame) -> DataFrame:
    """One row per staged loan with product surrogate id and yyyymmdd date keys."""
    lookup = bounded(products.select("product_type", "product_id"))
    return book.join(lookup, "product_type", "inner").select(
        "loan_id",
        "customer_id",
        "product_id",
        "branch_id",
        date_id("due_date").alias("due_date_id"),
        date_id("disbursement_date").alias("disbursement_date_id"),
        money("loan_amount").alias("loan_amount"),
        money("emi_amount").alias("emi_amount"),
        money("amount_paid").alias("amount_paid"),
        "dpd",
        "loan_status",
        "agent_id",
        "agent_name",
    )


def build_star(spark: SparkSession, book: DataFrame, products: DataFrame, branches: DataFrame, customers: DataFrame | None = None) -> Star:
    """The five tables from the staged book; `customers` is its customer dimension where that exists already."""
    return Star(
        dim_customer(book) if customers is None else customers,
        dim_product(products),
        dim_branch(branches),
        dim_date(spark),
        fact_loan_payments(book, products),
    )


def _rule_rows(name: str, counts: DataFrame) -> DataFrame:
    """One row per column of the one-row table `counts`."""
    pairs = ", ".join(f"'{c}', `{c}`" for c in counts.columns)
    return counts.selectExpr(f"stack({len(counts.columns)}, {pairs}) as (rule, violations)").select(
        F.lit(name).alias("table_name"), "rule", F.col("violations").cast("bigint")
    )


def _column_rules(df: DataFrame) -> list[Column]:
    """not_null_* and length_* violation counts of a table."""
    aggs = []
    for f in df.schema.fields:
        aggs.append(F.count_if(F.col(f.name).isNull()).alias(f"not_null_{f.name}"))
    for f in df.schema.fields:
        if f.dataType.simpleString() == "string":
            most = schemas.MAX_LENGTH[f.name]
            aggs.append(F.count_if(F.length(f.name) > most).alias(f"length_{f.name}"))
    return aggs


def _large_key_rules(star: Star) -> DataFrame:
    """Key rules of the tables that grow with the book, from one grouping of their keys.

    Each fact row counts towards its loan and its customer, each customer row
    towards its customer. The grouping combines before the shuffle, so a
    customer with a large part of the loans is no burden.
    """
    loan, customer = F.lit("loan"), F.lit("customer")
    of_fact = star.fact_loan_payments.select(F.inline(F.array(
        F.struct(loan.alias("kind"), F.col("loan_id").alias("key")), F.struct(customer.alias("kind"), F.col("customer_id").alias("key")))), F.lit(True).alias("in_fact"))
    of_dim = star.dim_customer.select(customer.alias("kind"), F.col("customer_id").alias("key"), F.lit(False).alias("in_fact"))
    keys = of_fact.unionByName(of_dim).groupBy("kind", "key").agg(F.count_if("in_fact").alias("facts"), F.count_if(~F.col("in_fact")).alias("dims"))
    known = F.col("key").isNotNull()
    repeated = lambda rows: F.when(known, F.greatest(F.col(rows) - 1, F.lit(0))).otherwise(F.col(rows))
    total = lambda kind, violations: F.coalesce(F.sum(F.when(F.col("kind") == kind, violations)), F.lit(0))
    counts = keys.agg(total("loan", repeated("facts")).alias("fact_pk"), total("customer", repeated("dims")).alias("customer_pk"),
                      total("customer", F.when(known & (F.col("dims") > 0), 0).otherwise(F.col("facts"))).alias("fk"))
    return counts.selectExpr("stack(3, 'fact_loan_payments', 'pk', fact_pk, 'dim_customer', 'pk', customer_pk, 'fact_loan_payments', 'fk_customer', fk)"
                             " as (table_name, rule, violations)").withColumn("violations", F.col("violations").cast("bigint"))


def star_integrity(star: Star) -> DataFrame:
    """One violation count per table and rule: keys, foreign keys, NOT NULL and lengths.

    The fact is read twice: once with all its columns, and once for the keys of
    loans and customers.
    """
    small = {"dim_product": bounded(star.dim_product), "dim_branch": bounded(star.dim_branch), "dim_date": F.broadcast(star.dim_date)}
    out = _large_key_rules(star).unionByName(_rule_rows("dim_customer", star.dim_customer.agg(*_column_rules(star.dim_customer))))
    for name, df in small.items():
        key = (F.count(F.lit(1)) - F.count_distinct(PRIMARY_KEYS[name])).alias("pk")
        out = out.unionByName(_rule_rows(name, df.agg(key, *_column_rules(df))))

    fact, aggs = star.fact_loan_payments, _column_rules(star.fact_loan_payments)
    for rule, (column, dim) in FOREIGN_KEYS.items():
        keys = small[dim].select(F.col(PRIMARY_KEYS[dim]).alias(rule)).distinct()
        fact = fact.join(F.broadcast(keys) if dim == "dim_date" else bounded(keys), F.col(column) == F.col(rule), "left")
        aggs.append(F.count_if(F.col(rule).isNull()).alias(rule))
    return out.unionByName(_rule_rows("fact_loan_payments", fact.agg(*aggs)))


def table_row_counts(star: Star, staging: DataFrame | None = None) -> DataFrame:
    """(table_name, row_count) per star table, led by the staging table if given."""
    tables = ([("loan_data_staging", staging)] if staging is not None else []) + list(star.tables().items())
    out = None
    for name, df in tables:
        part = df.agg(F.count(F.lit(1)).cast("bigint").alias("row_count")).select(
            F.lit(name).alias("table_name"), "row_count"
        )
        out = part if out is None else out.unionByName(part)
    return out


def star_wide(star: Star, limit: int = 10) -> DataFrame:
    """The fact joined to every dimension (calendar by due date); the `limit` lowest loan ids.

    Those few loans are broadcast to the customer dimension, so neither the
    book nor the dimension is shuffled.
    """
    f = star.fact_loan_payments
    c = star.dim_customer.select("customer_id", "customer_name", "city")
    p = bounded(star.dim_product.select("product_id", "product_type", "risk_category"))
    b = bounded(star.dim_branch.select("branch_id", "branch_name", "region"))
    d = F.broadcast(star.dim_date.select(F.col("date_id").alias("due_date_id"), "month_name", "year"))
    first = F.broadcast(f.orderBy("loan_id").limit(limit))
    return (
        c.join(first, "customer_id").join(p, "product_id").join(b, "branch_id").join(d, "due_date_id")
        .select(
            "loan_id", "customer_name", "city", "product_type", "risk_category", "branch_name", "region",
            "month_name", "year", F.col("loan_amount").cast("double").alias("loan_amount"), "dpd", "loan_status",
        )
        .orderBy("loan_id")
    )


class StarAuditFailed(RuntimeError):
    pass


def publish_star(spark: SparkSession, star: Star, root: str) -> str:
    """Write the five tables, audit what was written and publish it only if every count is 0.

    Each attempt is a new version folder under `root`; a one-row entry appended
    to `root/_versions` names it once the audit is clean, so readers switch to a
    complete refresh at once and a failed run publishes nothing. Returns the
    version folder.
    """
    version = dt.datetime.now(dt.timezone.utc).strftime("%Y%m%dT%H%M%S%fZ") + "-" + uuid.uuid4().hex[:8]
    folder = os.path.join(root, f"version={version}")
    for name, df in star.tables().items():
        df.write.mode("overwrite").parquet(os.path.join(folder, name))
    failures = star_integrity(_read_star(spark, folder)).filter(F.col("violations") > 0).collect()
    if failures:
        detail = ", ".join(f"{r.table_name}.{r.rule}={r.violations}" for r in failures)
        raise StarAuditFailed(f"star audit failed: {detail}")
    spark.createDataFrame([(version, folder)], "version string, folder string").coalesce(1).write.mode(
        "append"
    ).parquet(os.path.join(root, "_versions"))
    return folder


def published_star(spark: SparkSession, root: str) -> Star:
    """The latest complete publication under `root`."""
    latest = spark.read.parquet(os.path.join(root, "_versions")).orderBy(F.col("version").desc()).first()
    return _read_star(spark, latest["folder"])


def _read_star(spark: SparkSession, folder: str) -> Star:
    return Star(*[spark.read.parquet(os.path.join(folder, name)) for name in STAR_TABLES])

