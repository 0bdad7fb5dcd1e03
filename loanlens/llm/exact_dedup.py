"""Exact deduplication that keeps very common texts out of the shuffle.

Most duplicates come in small groups, but a few texts (an error page, an empty
body) can make up a large share of a corpus. A Misra-Gries summary finds
every digest that may hold more than `support` of all rows. An exact count
verifies these candidates; there are never more than 1 / support of them, so
the winners are broadcast and their rows are settled where they were read.
Only the remaining digests are shuffled.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from ..workspace import written
from .columns import unused

#: Share of all rows above which a digest is settled by broadcast: at most 1,000 digests.
SUPPORT = 1e-3


def text_digest(text: str) -> Column:
    """SHA-256 of the text's UTF-8 bytes in lowercase hex; null counts as empty."""
    return F.sha2(F.coalesce(F.col(text).cast("string"), F.lit("")).cast("binary"), 256)


def exact_duplicates(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text", support: float = SUPPORT) -> DataFrame:
    """Group documents by identical text; the row with the largest id of each group stays.

    One row per input row: doc_id, keep_id, group_size, kept, text_sha256.
    Null texts equal empty ones. A null id is smaller than any other. Of rows
    that share both the largest id and the text, exactly one is kept. An
    empty input gives an empty result. Other columns of `docs` are ignored.
    """
    rows = written(docs.select(F.col(id_col).alias("doc_id"), text_digest(text_col).alias("text_sha256"),
                               F.monotonically_increasing_id().alias("row")), "digests")
    last = F.max(F.struct("doc_id", "row"))
    size = F.count(F.lit(1))

    candidates = rows.stat.freqItems(["text_sha256"], support).select(F.explode("text_sha256_freqItems").alias("text_sha256"))
    frequent = written(
        rows.join(F.broadcast(candidates), "text_sha256").groupBy("text_sha256").agg(last.alias("last"), size.alias("group_size"))
        .filter(F.col("group_size") >= F.lit(support * rows.count())), "frequent_digests")
    of_frequent = rows.join(F.broadcast(frequent), "text_sha256")

    same = Window.partitionBy("text_sha256")
    of_rest = (rows.join(F.broadcast(frequent.select("text_sha256")), "text_sha256", "left_anti")
               .withColumns({"last": last.over(same), "group_size": size.over(same)}))

    return of_frequent.unionByName(of_rest).select(
        "doc_id", F.col("last.doc_id").alias("keep_id"), "group_size",
        (F.col("last.row") == F.col("row")).alias("kept"), "text_sha256")


def drop_exact_duplicates(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text", support: float = SUPPORT) -> DataFrame:
    """The documents that `exact_duplicates` keeps, with all their columns.

    The dropped rows may be too many to broadcast, so the documents are shuffled
    to them once, unsorted, whatever their number. Rows repeating the kept id
    and text are reduced to one.
    """
    found = exact_duplicates(docs, id_col, text_col, support)
    doc, digest, last, own = (unused(docs, name) for name in ("_id", "_digest", "_is_last", "_digest_of_text"))
    found = found.filter(~F.col("kept")).select(F.col("doc_id").alias(doc), F.col("text_sha256").alias(digest),
                                                F.col("doc_id").eqNullSafe(F.col("keep_id")).alias(last))
    found = written(found.distinct(), "dropped_duplicates")
    tagged = docs.withColumn(own, text_digest(text_col))
    match = F.col(id_col).eqNullSafe(F.col(doc)) & (F.col(own) == F.col(digest))
    kept = tagged.join(found.hint("shuffle_hash"), match, "left_anti")
    repeated = found.filter(F.col(last))
    if not repeated.isEmpty():
        kept = kept.unionByName(tagged.join(repeated.hint("shuffle_hash"), match, "left_semi").dropDuplicates([id_col, own]))
    return kept.drop(own)
