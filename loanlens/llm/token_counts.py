"""Token totals of a changing corpus, kept up to date by signed changes.

Each batch of changes is turned into signed ledger rows: +1 for a document's new
count, -1 for the count it replaces or deletes. Their sums by source, language
and tokenizer are written with the batch, and totals only add up these sums,
however many documents the corpus has. A batch takes effect when its commit is
recorded; a batch that is applied again changes nothing, and files of an
attempt that failed are never read.
"""

from __future__ import annotations

import base64
import os
import uuid
from collections.abc import Iterator
from functools import reduce

import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from ..batches import read_or_empty

#: How the tokenizer splits text before merging bytes.
PATTERN = r"""'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"""
VOCABULARY = "byte_bpe_50k"

LEDGER = "doc_id long, source string, lang string, tokenizer string, tokens long, sign int"
SUMS = "source string, lang string, tokenizer string, documents long, tokens long"
COMMITS = "batch long, attempt string"


class Tokenizer:
    """A byte-pair vocabulary in tiktoken's rank format; `name` is its version in the totals."""

    def __init__(self, name: str = VOCABULARY, folder: str | None = None):
        self.name = name
        with open(os.path.join(folder or os.environ["TOKENIZER_DIR"], f"{name}.tiktoken"), "rb") as ranks:
            self.ranks = ranks.read()

    def count(self, spark: SparkSession, text: str) -> Column:
        """Tokens of the text column; the vocabulary travels with the job, null texts have none."""
        shared = spark.sparkContext.broadcast(self.ranks)

        @F.arrow_udf("long")
        def count(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
            import tiktoken

            ranks = {base64.b64decode(a): int(b) for a, b in map(bytes.split, shared.value.splitlines())}
            encoding = tiktoken.Encoding("shared", pat_str=PATTERN, mergeable_ranks=ranks, special_tokens={})
            for texts in batches:
                yield pa.array([len(encoding.encode_ordinary(t.as_py())) for t in texts], pa.int64())

        return count(F.coalesce(F.col(text), F.lit("")))


class TokenTotals:
    """Additive token totals under `root`, a folder shared by all executors."""

    def __init__(self, spark: SparkSession, root: str):
        self.spark, self.root = spark, root

    def _commits(self) -> DataFrame:
        # a batch recorded by two attempts at once counts once
        return read_or_empty(self.spark, f"{self.root}/commits", COMMITS).groupBy("batch").agg(F.min("attempt").alias("attempt"))

    def _committed(self, table: str, schema: str) -> DataFrame:
        rows = read_or_empty(self.spark, f"{self.root}/{table}", f"{schema}, {COMMITS}")
        return rows.join(self._commits(), ["batch", "attempt"], "left_semi")

    def apply(self, batch: int, changes: DataFrame, *tokenizers: Tokenizer) -> None:
        """Apply one batch of changes, once, however often it is delivered. Batches are applied one after another.

        `changes` has doc_id, source, lang, text and optionally deleted; a row
        is an insert or a revision of its document, counted by each of
        `tokenizers`. A revision replaces the counts of these tokenizers, a
        delete those of every tokenizer. Rows repeating a doc_id within a batch
        are separate documents of that id, which later changes replace
        together; rows without a doc_id are only ever added. Null sources and
        languages form their own groups.
        """
        if not self._commits().filter(F.col("batch") == batch).isEmpty():
            return
        attempt = uuid.uuid4().hex
        deleted = F.coalesce(F.col("deleted"), F.lit(False)) if "deleted" in changes.columns else F.lit(False)
        kept = changes.filter(~deleted)
        counted = [kept.select("doc_id", "source", "lang", F.lit(t.name).alias("tokenizer"), t.count(self.spark, "text").alias("tokens"), F.lit(1).alias("sign"))
                   for t in tokenizers]
        touched = changes.groupBy("doc_id").agg(F.max(deleted).alias("everywhere"))
        old = (self._committed("ledger", LEDGER).join(touched, "doc_id")
               .filter(F.col("everywhere") | F.col("tokenizer").isin([t.name for t in tokenizers]))
               .groupBy("doc_id", "source", "lang", "tokenizer", "tokens").agg((-F.sum("sign")).cast("int").alias("sign")).filter("sign <> 0"))
        place = f"batch={batch}/attempt={attempt}"
        reduce(DataFrame.unionByName, counted, old).write.parquet(f"{self.root}/ledger/{place}")
        signed = self.spark.read.schema(LEDGER).parquet(f"{self.root}/ledger/{place}")
        sums = signed.groupBy("source", "lang", "tokenizer").agg(F.sum("sign").alias("documents"), F.sum(F.col("sign") * F.col("tokens")).alias("tokens"))
        sums.write.parquet(f"{self.root}/sums/{place}")
        self.spark.createDataFrame([(batch, attempt)], COMMITS).coalesce(1).write.mode("append").parquet(f"{self.root}/commits")

    def totals(self) -> DataFrame:
        """source, lang, tokenizer, documents, tokens; groups without documents are left out."""
        sums = self._committed("sums", SUMS).groupBy("source", "lang", "tokenizer")
        return sums.agg(F.sum("documents").alias("documents"), F.sum("tokens").alias("tokens")).filter("documents <> 0")
