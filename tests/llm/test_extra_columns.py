"""Documents keep columns of their own through every step that filters or samples them, whatever their names."""

from __future__ import annotations

import pytest
from pyspark.sql import functions as F

from loanlens.llm import decontamination, exact_dedup, mixing, simhash, toxicity

EXTRA = ["_id", "toxic", "_tokens", "_match", "_rate", "_digest", "_is_last", "_digest_of_text", "_dropped", "_row", "_copies", "kept", "_source"]


def with_extra(spark):
    texts = ["one two three", "one two three", "five six seven eight nine", None, "the answer is here for all to see", "a b c d e f"] * 4
    docs = spark.createDataFrame([(n, t, "en", f"s{n % 2}") for n, t in enumerate(texts)], "doc_id long, text string, lang string, source string")
    return docs.select("*", *(F.concat(F.lit(f"{c} "), "doc_id").alias(c) for c in EXTRA)).cache()


STEPS = {
    "toxicity": lambda docs, spark: toxicity.drop_toxic(docs, toxicity.learn(docs, spark.createDataFrame([(0, 1), (2, 0)], "doc_id long, toxic int"))),
    "exact copies": lambda docs, spark: exact_dedup.drop_exact_duplicates(docs),
    "near copies": lambda docs, spark: simhash.drop_near_duplicates(docs),
    "benchmark": lambda docs, spark: decontamination.drop_contaminated(docs, spark.createDataFrame([("i", "the answer is here")], "item_id string, text string")),
    "mixing": lambda docs, spark: mixing.sample(docs),
}


@pytest.mark.parametrize("step", STEPS)
def test_extra_columns_come_back_unchanged(spark, step):
    docs = with_extra(spark)
    before = {r.doc_id: r for r in docs.collect()}
    kept = STEPS[step](docs, spark)
    assert kept.columns == docs.columns
    rows = kept.collect()
    assert rows and all(r == before[r.doc_id] for r in rows)
