"""Mix a corpus to target shares by iterative proportional fitting.

Tokens are summed per cell (source, language and topic). The cell weights are
scaled to each dimension's target shares in turn until all of them hold, and
then to a token budget. A document's rate is how often it is expected in the
mixture: whole copies, and one more drawn with the rest as its probability.
"""

from __future__ import annotations

from collections.abc import Mapping, Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from ..workspace import written

DIMENSIONS = ("source", "lang", "topic")
#: Target shares are the present shares to this power, made to sum to one: rare groups gain a little.
FLATTENING = 0.9
TOLERANCE = 1e-3
#: Expected tokens of the mixture, as a multiple of the corpus's tokens.
BUDGET = 1.0
SEED = 17
#: Cells up to this number are broadcast to the documents; more are joined by a shuffle.
BROADCAST_CELLS = 50_000

#: Topics by the first phrase that a text contains.
TOPICS = {"licensing": "icense", "web and contact": "http", "mail": "@", "tables": " | "}


def topic_of(text: str) -> Column:
    """Topic of a text by its first matching phrase in TOPICS; null texts are `general`."""
    topic = F.lit("general")
    for name, phrase in reversed(TOPICS.items()):
        topic = F.when(F.contains(F.col(text), F.lit(phrase)), F.lit(name)).otherwise(topic)
    return topic


def present_shares(cells: DataFrame, dimension: str, flattening: float = FLATTENING) -> DataFrame:
    """Flattened present token shares of one dimension: its value, and share."""
    all_rows = Window.partitionBy(F.lit(0))
    sums = cells.groupBy(dimension).agg(F.sum("tokens").alias("n"))
    raised = sums.withColumn("n", F.pow(F.col("n"), F.lit(flattening)))
    return raised.select(dimension, (F.col("n") / F.sum("n").over(all_rows)).alias("share"))


def rake(cells: DataFrame, targets: Mapping[str, DataFrame], tolerance: float = TOLERANCE, max_rounds: int = 100) -> DataFrame:
    """Cell weights under which every dimension in `targets` has its target shares.

    `cells` has the dimensions and tokens. The result adds weight (a factor on
    the cell's tokens) and gap, the largest distance that was left between a
    share and its target. It exceeds `tolerance` only if the targets contradict
    each other or leave out whole cells; those get weight zero.
    """
    total = Window.partitionBy(F.lit(0))
    fitted = cells.filter("tokens > 0")
    for name, shares in targets.items():
        fitted = fitted.join(shares.withColumnRenamed("share", f"target_{name}"), name, "left").fillna(0.0, [f"target_{name}"])
    fitted = written(fitted.withColumn("mass", F.col("tokens") / F.sum("tokens").over(total)).coalesce(1), "cells")
    gap = None
    for _ in range(max_rounds):
        for name in targets:
            now = F.sum("mass").over(Window.partitionBy(name))
            fitted = fitted.withColumn("mass", F.when(now > 0, F.col("mass") * F.col(f"target_{name}") / now).otherwise(0.0))
        gaps = [F.abs(F.sum("mass").over(Window.partitionBy(name)) - F.col(f"target_{name}")) for name in targets]
        fitted = written(fitted.withColumn("gap", F.greatest(*gaps, F.lit(0.0))).coalesce(1), "cells")
        before, gap = gap, fitted.agg(F.max("gap")).first()[0]
        if gap is None or gap <= tolerance or (before is not None and before - gap < tolerance / 100):
            break
    share = F.col("tokens") / F.sum("tokens").over(total)
    return fitted.withColumn("weight", F.col("mass") / share).withColumn("gap", F.max("gap").over(total)).select(*cells.columns, "weight", "gap")


def sampling_rates(docs: DataFrame, text_col: str = "text", targets: Mapping[str, DataFrame] | None = None,
                   dimensions: Sequence[str] = DIMENSIONS, budget: float = BUDGET) -> tuple[DataFrame, DataFrame]:
    """`docs` with _tokens and _rate added, and the fitted cells.

    The rate of a document is its cell's weight, scaled so that the expected
    tokens are `budget` times those of the corpus. Rates above one are repeats,
    so a small cell with a large weight leaves the rates of the others alone.
    """
    tagged = docs.withColumn("_tokens", F.regexp_count(F.coalesce(F.col(text_col), F.lit("")), F.lit(r"\S+")))
    keys = {d: F.coalesce(F.col(f"`{d}`").cast("string"), F.lit("")) if d in docs.columns else topic_of(text_col) for d in dimensions}
    tagged = tagged.withColumns({f"_{d}": key for d, key in keys.items()})
    cells = written(tagged.groupBy(*(F.col(f"_{d}").alias(d) for d in dimensions)).agg(F.sum("_tokens").alias("tokens")), "token_cells")
    fitted = rake(cells, targets or {d: present_shares(cells, d) for d in dimensions})
    whole = Window.partitionBy(F.lit(0))
    scale = budget * F.sum("tokens").over(whole) / F.sum(F.col("tokens") * F.col("weight")).over(whole)
    rates = written(fitted.withColumn("rate", F.col("weight") * scale), "sampling_rates")
    small = rates.select(*(F.col(d).alias(f"_cell_{d}") for d in dimensions), F.col("rate").alias("_rate"))
    if small.count() <= BROADCAST_CELLS:
        small = F.broadcast(small)
    same = [F.col(f"_{d}") == F.col(f"_cell_{d}") for d in dimensions]
    joined = tagged.join(small, same, "left").withColumn("_rate", F.coalesce("_rate", F.lit(1.0)))
    return joined, rates


def _copies(id_col: str, seed: int) -> Column:
    """How often a document is taken. The draw depends on the id alone, so reruns agree."""
    draw = F.pmod(F.xxhash64(F.lit(seed), F.col(id_col)), F.lit(1 << 52)) / F.lit(float(1 << 52))
    whole = F.floor("_rate")
    return whole + (draw < F.col("_rate") - whole).cast("long")


def mix(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text", targets: Mapping[str, DataFrame] | None = None, seed: int = SEED,
        budget: float = BUDGET) -> DataFrame:
    """Sampling decision for every document.

    One row per input row: doc_id, source, lang, topic, tokens, rate, sampled
    and copies (how often the mixture has the document). Null sources and
    languages form a group of their own, named by an empty string. Documents
    without words in an otherwise empty cell have rate 1.
    """
    rated, _ = sampling_rates(docs, text_col, targets, budget=budget)
    copies = _copies(id_col, seed)
    return rated.select(F.col(id_col).alias("doc_id"), *(F.col(f"_{d}").alias(d) for d in DIMENSIONS), F.col("_tokens").cast("long").alias("tokens"),
                        F.col("_rate").alias("rate"), (copies > 0).alias("sampled"), copies.alias("copies"))


def sample(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text", targets: Mapping[str, DataFrame] | None = None, seed: int = SEED,
           budget: float = BUDGET) -> DataFrame:
    """The sampled documents with all their columns, each as many times as it was taken."""
    # each document's own columns stay together, apart from those that the decision adds
    needed = dict.fromkeys([id_col, text_col, *(d for d in DIMENSIONS if d in docs.columns)])
    rows = docs.select(F.struct(*(F.col(f"`{c}`") for c in docs.columns)).alias("_row"), *(F.col(f"`{c}`") for c in needed))
    rated, _ = sampling_rates(rows, text_col, targets, budget=budget)
    taken = rated.withColumn("_copies", _copies(id_col, seed)).filter("_copies > 0")
    return taken.withColumn("_copy", F.explode(F.sequence(F.lit(1).cast("long"), "_copies"))).select("_row.*")
