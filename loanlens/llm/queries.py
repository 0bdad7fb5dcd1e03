"""The corpus operators applied to a folder of tables, with production settings.

`data_dir` holds documents, labels, benchmark and pages as Parquet. Every job
reads its tables whole and returns its full result.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from ..workspace import scratch_path
from . import collocations, decontamination, exact_dedup, html_text, license_scan, lm_scoring, mixing, repetition, simhash, token_counts, toxicity


def table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    return spark.read.parquet(f"{data_dir.rstrip('/')}/{name}.parquet")


def fold_of(doc_id: str, folds: int) -> Column:
    """Fold of a document, fixed by its id."""
    return F.crc32(F.col(doc_id).cast("string").cast("binary")) % folds


def token_totals(spark: SparkSession, data_dir: str) -> DataFrame:
    """Tokens and documents by source, language and tokenizer, after the corpus is loaded as one batch of inserts."""
    totals = token_counts.TokenTotals(spark, scratch_path(spark, "token_totals"))
    totals.apply(1, table(spark, data_dir, "documents"), token_counts.Tokenizer())
    return totals.totals()


def near_duplicate_groups(spark: SparkSession, data_dir: str) -> DataFrame:
    """Fingerprint and near-duplicate group of every document."""
    return simhash.near_duplicates(table(spark, data_dir, "documents"))


def license_notices(spark: SparkSession, data_dir: str) -> DataFrame:
    """Licence notices found in every document."""
    return license_scan.license_notices(table(spark, data_dir, "documents"))


def language_model_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Log probability of every document; a tenth of the corpus is held out from learning."""
    return lm_scoring.score_documents(table(spark, data_dir, "documents"), fold_of("doc_id", 10) == 0)


def learn_toxicity(spark: SparkSession, docs: DataFrame, data_dir: str) -> toxicity.Model:
    """A toxicity model learned from two thirds of the labels."""
    return toxicity.learn(docs, table(spark, data_dir, "labels").filter(fold_of("doc_id", 3) != 1))


def toxicity_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Toxicity of every document; labels of a third of the documents are held out from learning."""
    docs = table(spark, data_dir, "documents")
    scores = toxicity.score_documents(docs, learn_toxicity(spark, docs, data_dir))
    return scores.select("doc_id", (fold_of("doc_id", 3) == 1).alias("held_out"), "score", "predicted")


def benchmark_contamination(spark: SparkSession, data_dir: str) -> DataFrame:
    """How much of every document is verbatim benchmark text."""
    found = decontamination.contamination(table(spark, data_dir, "documents"), table(spark, data_dir, "benchmark"))
    return found.select("doc_id", "n_words", "n_hit", F.size("items").cast("long").alias("n_items"),
                        F.sha2(F.array_join("items", ",").cast("binary"), 256).alias("items_sha256"), "contaminated", "longest_match", "spans")


def source_mixture(spark: SparkSession, data_dir: str) -> DataFrame:
    """Sampling rate and decision of every document under the target shares."""
    return mixing.mix(table(spark, data_dir, "documents"))


def page_texts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Main text of every web page."""
    return html_text.page_texts(table(spark, data_dir, "pages"))


def exact_duplicate_groups(spark: SparkSession, data_dir: str) -> DataFrame:
    """Group of identical texts of every document, and whether the document stays."""
    return exact_dedup.exact_duplicates(table(spark, data_dir, "documents"))


def frequent_phrases(spark: SparkSession, data_dir: str) -> DataFrame:
    """The strongest collocations of every language."""
    return collocations.collocations(table(spark, data_dir, "documents"))


def repetition_quality(spark: SparkSession, data_dir: str) -> DataFrame:
    """What every document repeats, and whether its quality suffices."""
    return repetition.judge(table(spark, data_dir, "documents"))
