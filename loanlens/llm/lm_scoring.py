"""Score documents with a byte-level language model learned from the corpus.

`byte_model` gives every gram of the corpus (a byte and its context) its exact
probability. A text's score adds up those of its grams. The most frequent grams
are broadcast, in a number with a fixed bound, and settled where the text is
read; the others are joined. Nothing is left out either way.

Each common language of the training documents has a model of its own. A
document's probability is the average over these models, weighted by their
share of the training documents; its own language is never looked at.
Probabilities of all possible documents sum to one.

The base score, by counts of single words, is found in the same way from common
and rare words.
"""

from __future__ import annotations

from collections.abc import Iterator
from math import inf, log10

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from ..workspace import written
from . import byte_model
from .word_numbers import chunks

#: A language needs this share of the training documents for a model of its own; the rest share one.
LANGUAGE_SHARE = 1 / 16
#: Words and grams settled where they are read: the most frequent ones, up to these numbers.
COMMON_WORDS = 1 << 17
COMMON_GRAMS = 1 << 20
#: Text split into words at once; a longer text is split whole.
CHUNK_BYTES = 4 << 20

SCORED = ("struct<n_tokens: bigint, n_common: bigint, common_log: double, rare: array<struct<word: binary, n: bigint>>, "
          "logs: array<double>, rare_grams: array<struct<gram: bigint, n: bigint>>>")
_WORD = [pa.field("word", pa.binary()), pa.field("n", pa.int64())]
_GRAM = [pa.field("gram", pa.int64()), pa.field("n", pa.int64())]
_SCORED = pa.struct([("n_tokens", pa.int64()), ("n_common", pa.int64()), ("common_log", pa.float64()), ("rare", pa.list_(pa.struct(_WORD))),
                     ("logs", pa.list_(pa.float64())), ("rare_grams", pa.list_(pa.struct(_GRAM)))])


def tokens(texts: pa.Array) -> Iterator[tuple[int, list[bytes], np.ndarray, np.ndarray]]:
    """Lower-cased words of the texts, in chunks of whole texts.

    Yields the number of texts, the distinct words, and for every token its
    word's number and its text's. Each text ends with the empty word.
    """
    for start, end in chunks(texts, CHUNK_BYTES):
        split = pc.ascii_split_whitespace(pc.ascii_lower(texts[start:end]))
        found = split.flatten()
        real = pc.greater(pc.binary_length(found), 0)
        coded = found.filter(real).dictionary_encode()
        words = [*coded.dictionary.cast(pa.binary()).to_pylist(), b""]
        number = np.append(coded.indices.to_numpy(), np.full(end - start, len(words) - 1))
        yield end - start, words, number, np.append(pc.list_parent_indices(split).filter(real).to_numpy(), np.arange(end - start))


def word_counts(docs: DataFrame) -> DataFrame:
    """How often each token (word, or the empty word for a text's end) occurs: word, n."""

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for _, words, number, _ in tokens(batch["text"]):
                yield pa.RecordBatch.from_arrays([pa.array(words, pa.binary()), pa.array(np.bincount(number))], ["word", "n"])

    texts = docs.select(F.coalesce("text", F.lit("")).alias("text"))
    return texts.mapInArrow(count, "word binary, n long").groupBy("word").agg(F.sum("n").alias("n"))


class Scorer:
    """Common words and grams with their costs, and what a chunk of texts has of them and of others."""

    def __init__(self, common_words: dict[bytes, int], grams: np.ndarray, costs: np.ndarray):
        self.place = {w: k for k, w in enumerate(common_words)}
        self.base = np.log10(np.array(list(common_words.values()), float) + 0.1)
        order = np.argsort(grams)
        self.grams, self.costs = grams[order], costs[order].T.copy()

    def _byte_logs(self, texts: pa.Array) -> tuple[pa.Array, pa.Array]:
        """Per text, the summed costs of its common grams under each model, and its other grams."""
        gram, text = byte_model.grams(texts)
        keys, times = byte_model.counted(gram | text << 48)
        gram, text = keys & (1 << 48) - 1, keys >> 48
        at = np.minimum(np.searchsorted(self.grams, gram), max(len(self.grams) - 1, 0))
        common = self.grams[at] == gram if len(self.grams) else np.zeros(len(gram), bool)
        logs = np.stack([np.bincount(text[common], times[common] * c[at[common]], len(texts)) for c in self.costs], axis=1)
        rare = pa.StructArray.from_arrays([pa.array(gram[~common]), pa.array(times[~common])], fields=_GRAM)
        lists = lambda ends, values: pa.ListArray.from_arrays(pa.array(ends, pa.int32()), values)
        return (lists(np.arange(len(texts) + 1) * len(self.costs), pa.array(logs.reshape(-1).astype(float))),
                lists(np.searchsorted(text[~common], np.arange(len(texts) + 1)), rare))

    def score(self, texts: pa.Array, words: list[bytes], number: np.ndarray, text: np.ndarray) -> pa.StructArray:
        """SCORED for a chunk of texts and its `tokens`."""
        n = len(texts)
        place = np.array([self.place.get(w, -1) for w in words])[number]
        common, of_common = place[place >= 0], text[place >= 0]
        pairs, times = np.unique(text[place < 0] * len(words) + number[place < 0], return_counts=True)
        found = pa.StructArray.from_arrays([pa.array(words, pa.binary()).take(pa.array(pairs % len(words))), pa.array(times)], fields=_WORD)
        ends = np.searchsorted(pairs // len(words), np.arange(n + 1))
        return pa.StructArray.from_arrays(
            [pa.array(np.bincount(text, minlength=n)), pa.array(np.bincount(of_common, minlength=n)),
             pa.array(np.bincount(of_common, self.base[common], n).astype(float)), pa.ListArray.from_arrays(pa.array(ends, pa.int32()), found),
             *self._byte_logs(texts)], fields=list(_SCORED))


def _scorer(spark, scorer: Scorer):
    shared = spark.sparkContext.broadcast(scorer)

    @F.arrow_udf(SCORED)
    def score(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        for texts in batches:
            scored, at = [], 0
            for n, *chunk in tokens(texts):
                scored.append(shared.value.score(texts[at:at + n], *chunk))
                at += n
            yield pa.concat_arrays(scored) if scored else pa.array([], _SCORED)

    return score


def _by_share(learned: DataFrame) -> DataFrame:
    """Training documents per common language, all others together under the empty name: lang, n."""
    sizes = learned.groupBy("lang").agg(F.count(F.lit(1)).alias("n"))
    share = F.col("n") / F.sum("n").over(Window.partitionBy())
    return sizes.select(F.when(share >= LANGUAGE_SHARE, F.col("lang")).otherwise("").alias("lang"), "n").groupBy("lang").agg(F.sum("n").alias("n"))


def _is_common(counts: DataFrame, most: int) -> Column:
    """Whether a row's `n` makes it one of the most frequent ones, of which there are at most `most`.

    Counts are compared by classes that grow by a fifth, so a short table decides.
    """
    count_class = F.floor(F.log2("n") * 4)
    room, least = most, inf
    for r in sorted(counts.groupBy(count_class.alias("c")).agg(F.count(F.lit(1)).alias("n")).collect(), reverse=True):
        if r.n > room:
            break
        room, least = room - r.n, r.c
    return count_class >= F.lit(float(least))


def score_documents(docs: DataFrame, held_out: Column, id_col: str = "doc_id", text_col: str = "text", lang_col: str | None = "lang") -> DataFrame:
    """Score every document by a model learned from those not `held_out`.

    One row per input row: doc_id, held_out, n_tokens (words and one end),
    n_known (tokens seen in training), train_tokens, base_score (log10
    probability by single words with 0.1 added to each count) and score (log10
    probability by the byte model). Null texts are empty ones. Without training
    rows every byte is equally likely. Other columns of `docs` are ignored.
    """
    spark = docs.sparkSession
    lang = F.coalesce(F.col(lang_col).cast("string"), F.lit("")) if lang_col else F.lit("")
    all_texts = docs.select(lang.alias("lang"), F.col(text_col).alias("text"), held_out.alias("held_out"))
    learned = all_texts.filter(~F.col("held_out"))
    sizes = {r.lang: r.n for r in _by_share(learned).collect()}
    n_docs = sum(sizes.values())
    parts = sorted(sizes) or [""]
    priors = [log10(sizes[p] / n_docs) if sizes else 0.0 for p in parts]
    number = F.array_position(F.array(*map(F.lit, parts)), F.when(F.col("lang").isin(parts), F.col("lang")).otherwise("")) - 1

    part = F.when(F.col("held_out"), -1).otherwise(number).cast("int")
    counts = written(byte_model.gram_counts(all_texts.select(part.alias("part"), "text")), "gram_counts")
    grams = written(byte_model.model(counts, len(parts)), "gram_costs")
    is_common_gram = _is_common(grams, COMMON_GRAMS)

    words = written(word_counts(learned), "words")
    n_tokens, n_words = words.agg(F.coalesce(F.sum("n"), F.lit(0)), F.count(F.lit(1))).first()
    is_common = _is_common(words, COMMON_WORDS)
    common = words.filter(is_common).toArrow()
    near = grams.filter(is_common_gram).select("gram", "costs").toArrow()
    costs = near["costs"].combine_chunks().flatten().to_numpy(zero_copy_only=False).reshape(-1, len(parts))
    score = _scorer(spark, Scorer(dict(zip(common["word"].to_pylist(), common["n"].to_pylist())), near["gram"].to_numpy(), costs))

    scored = written(docs.select(F.col(id_col).alias("doc_id"), held_out.alias("held_out"), F.monotonically_increasing_id().alias("row"),
                                 score(F.coalesce(F.col(text_col), F.lit(""))).alias("s")), "scored_texts")
    rare = scored.select("row", F.explode("s.rare").alias("r")).select("row", "r.word", F.col("r.n").alias("times"))
    of_rare = (rare.join(words.filter(~is_common), "word", "left").groupBy("row")
               .agg(F.sum(F.when(F.col("n") > 0, F.col("times")).otherwise(0)).alias("n_rare"),
                    F.sum(F.col("times") * F.log10(F.coalesce("n", F.lit(0)) + 0.1)).alias("rare_log")))
    rare_grams = scored.select("row", F.explode("s.rare_grams").alias("r")).select("row", "r.gram", F.col("r.n").alias("times"))
    of_grams = rare_grams.join(grams.filter(~is_common_gram), "gram").groupBy("row").agg(
        F.array(*[F.sum(F.col("times") * F.col("costs")[k]) for k in range(len(parts))]).alias("rare_logs"))

    zero = F.lit(0)
    add = lambda a, b: a + b
    models = F.zip_with(F.zip_with("s.logs", F.array(*map(F.lit, priors)), add), F.coalesce("rare_logs", F.array_repeat(F.lit(0.0), len(parts))), add)
    shares = F.aggregate("models", F.lit(0.0), lambda total, x: total + F.pow(F.lit(10.0), x - F.array_max("models")))
    norm = log10(n_tokens + 0.1 * (n_words + 1))
    return scored.join(of_rare, "row", "left").join(of_grams, "row", "left").withColumn("models", models).select(
        "doc_id", "held_out", "s.n_tokens", (F.col("s.n_common") + F.coalesce("n_rare", zero)).alias("n_known"),
        F.lit(n_tokens).cast("long").alias("train_tokens"),
        (F.col("s.common_log") + F.coalesce("rare_log", zero) - F.col("s.n_tokens") * norm).alias("base_score"),
        (F.array_max("models") + F.log10(shares)).alias("score"))
