"""Find word sequences that occur together more often than their parts suggest.

Counting uses stripes: each prefix of words keys a counter of the words that
follow it. Tasks count whole chunks of text and send one stripe per prefix;
stripes of the same prefix are then merged element by element. The empty
prefix's stripe holds the counts of single words. Everything else comes from
the merged stripes: how often a phrase and its parts occur, and its most
frequent extension.

A phrase cannot be more frequent than the word pairs in it. A first pass
therefore counts words and pairs. A second one counts longer phrases, and only
where all pairs are frequent by a bitmap of fixed size. Pairs that share a bit
cost work but never change a result.
"""

from __future__ import annotations

from collections.abc import Iterator
from zlib import crc32

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from ..workspace import written
from .word_numbers import byte_set, chunks, joined_bytes, split_words

MIN_COUNT = 30
LONGEST = 4
#: A phrase is part of a longer one that has at least this share (numerator, denominator) of its occurrences.
SUBSUMED = (4, 5)
TOP = 2000
#: Rounded down to a whole number. As decimals, since products may exceed 64 bits.
SCORE = "CAST(2000000 * CAST(a AS decimal(20,0)) div CAST(l + r AS decimal(20,0)) AS bigint)"

PIECE_ENDS = b".,;:!?\n\x0b\x0c\r"
#: Text counted at once; a longer text is counted whole.
CHUNK_BYTES = 8 << 20
#: A prefix's stripe is split by next word into this many slices, so a frequent prefix is merged by many tasks.
SLICES = 8
#: Bits of the map of frequent pairs: 16 MB.
PAIR_BITS = 1 << 27
#: Factors that mix the checksums of language, first and second word into a bit number.
MIX = (3, 5, 17)

#: The words after a prefix and their counts, each joined by spaces: a third of the bytes of two arrays.
STRIPE = "lang string, prefix string, slice int, words string, counts string"
_LOWER = np.arange(256, dtype=np.uint8)
_LOWER[65:91] += 32


def _checksums(values: pa.Array) -> np.ndarray:
    return np.fromiter(map(crc32, values.cast(pa.binary()).to_pylist()), np.int64, len(values))


def _stripes(langs: pa.Array, texts: pa.Array, lengths: range, frequent: np.ndarray | None) -> Iterator[pa.RecordBatch]:
    """Stripes of a chunk of texts for prefixes of the given lengths, as STRIPE."""
    data, ends = joined_bytes(texts)
    data = _LOWER[data]
    words = split_words(data, ends, byte_set(b" \t" + PIECE_ENDS))
    if not len(words.number):
        return
    sums = _checksums(words.known)
    by_slice = np.argsort(sums % SLICES, kind="stable")
    known, sums = words.known.take(pa.array(by_slice)), sums[by_slice]
    renumbered = np.empty_like(by_slice)
    renumbered[by_slice] = np.arange(len(by_slice))
    number, slices = renumbered[words.number], sums % SLICES
    coded = langs.dictionary_encode()
    lang = coded.indices.to_numpy()[words.text].astype(np.int64)

    piece = np.cumsum(byte_set(PIECE_ENDS)[data])[words.start]
    joined = np.append((words.text[1:] == words.text[:-1]) & (piece[1:] == piece[:-1]), False)
    if frequent is not None:
        a, b, c = MIX
        bit = (_checksums(coded.dictionary)[lang[:-1]] * a + sums[number[:-1]] * b + sums[number[1:]] * c) % PAIR_BITS
        joined[:-1] &= (frequent[bit >> 3] >> (bit & 7).astype(np.uint8) & 1).astype(bool)

    at = np.flatnonzero(joined) if lengths.start else np.arange(len(number))
    group = lang[at]
    for k in range(lengths.stop):
        keys, first, coded_keys, counts = np.unique(group * len(known) + number[at + k], return_index=True, return_inverse=True, return_counts=True)
        if k in lengths and len(keys):
            here, following = at[first], number[at[first] + k]
            cut = np.flatnonzero(np.diff(keys // len(known), prepend=-1) | np.diff(slices[following], prepend=-1))
            head = here[cut]
            offsets = pa.array(np.append(cut, len(keys)), pa.int32())
            in_stripes = lambda values: pc.binary_join(pa.ListArray.from_arrays(offsets, values), " ")
            prefix = [known.take(pa.array(number[head + j])) for j in range(k)]
            yield pa.RecordBatch.from_arrays(
                [coded.dictionary.take(pa.array(lang[head])), pc.binary_join_element_wise(*prefix, " ") if k else pa.repeat("", len(cut)),
                 pa.array(slices[following[cut]], pa.int32()), in_stripes(known.take(pa.array(following))), in_stripes(pa.array(counts).cast(pa.string()))],
                ["lang", "prefix", "slice", "words", "counts"])
        on = joined[at + k]
        at, group = at[on], coded_keys[on]


def merged_stripes(docs: DataFrame, lengths: range, frequent: np.ndarray | None = None) -> DataFrame:
    """Merged stripes of `docs` (lang, text) in rows: lang, prefix, word, n."""
    shared = None if frequent is None else docs.sparkSession.sparkContext.broadcast(frequent)

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for start, end in chunks(batch["text"], CHUNK_BYTES):
                yield from _stripes(batch["lang"][start:end], batch["text"][start:end], lengths, shared and shared.value)

    sent = docs.mapInArrow(count, STRIPE).repartition("lang", "prefix", "slice")
    elements = sent.select("lang", "prefix", "slice", F.split("words", " ").alias("word"), F.split("counts", " ").cast("array<bigint>").alias("n"))
    # the aggregate keeps the partitioning of the stripes, so their elements are not shuffled again
    return (elements.select("lang", "prefix", "slice", F.inline(F.arrays_zip("word", "n")))
            .groupBy("lang", "prefix", "slice", "word").agg(F.sum("n").alias("n")).drop("slice"))


def _pair_bits(pairs: DataFrame) -> np.ndarray:
    """Bitmap of the pairs' bit numbers; Spark builds it in blocks of 4 kB."""
    a, b, c = (F.crc32(F.col(name).cast("binary")) * factor for name, factor in zip(("lang", "prefix", "word"), MIX))
    place = (a + b + c) % PAIR_BITS + 1
    blocks = pairs.groupBy(F.bitmap_bucket_number(place).alias("block")).agg(F.bitmap_construct_agg(F.bitmap_bit_position(place)).alias("bits"))
    bits = np.zeros((PAIR_BITS >> 15, 4096), np.uint8)
    for row in blocks.toLocalIterator():
        bits[row.block - 1] = np.frombuffer(row.bits, np.uint8)
    return bits.reshape(-1)


def _first(phrases: DataFrame, top: int) -> DataFrame:
    """Each language's first `top` phrases, with their rank. Shares of a large language are ranked beforehand."""
    best_first = [F.desc("score"), F.desc("a"), F.asc("phrase")]
    shares = int(phrases.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    rank = F.row_number()
    ahead = phrases.withColumn("rank", rank.over(Window.partitionBy("lang", F.pmod(F.hash("phrase"), F.lit(shares))).orderBy(*best_first)))
    ranked = ahead.filter(F.col("rank") <= top).withColumn("rank", rank.over(Window.partitionBy("lang").orderBy(*best_first)).cast("long"))
    return ranked.filter(F.col("rank") <= top)


def collocations(docs: DataFrame, text_col: str = "text", lang_col: str = "lang", min_count: int = MIN_COUNT,
                 longest: int = LONGEST, top: int = TOP) -> DataFrame:
    """The strongest phrases of each language.

    Texts are lower-cased (A-Z), cut into pieces at punctuation and line breaks
    and split at spaces and tabs. A phrase has 2 to `longest` words of one piece
    and at least `min_count` occurrences, overlapping ones included. Its score
    compares them with those of its two parts, at the cut that scores lowest.
    Phrases that mostly occur inside a longer one are left out.

    Returns lang, rank, phrase, a (occurrences), l and r (those of the parts), n
    (words of the language) and score. Equal scores are ordered by occurrences
    and phrase. Null texts are empty, a null language is `und`; repeated rows
    count each time. Other columns of `docs` are ignored. A corpus without
    frequent phrases gives no rows.
    """
    docs = docs.select(F.coalesce(F.col(lang_col).cast("string"), F.lit("und")).alias("lang"),
                       F.coalesce(F.col(text_col).cast("string"), F.lit("")).alias("text"))
    frequent = F.col("n") >= min_count
    short = written(merged_stripes(docs, range(0, 2)).filter(frequent | (F.col("prefix") == "")), "short_stripes")
    sizes = short.filter("prefix = ''").groupBy("lang").agg(F.sum("n").alias("all_words"))
    found = short.filter(frequent)
    if longest > 2:
        found = found.unionByName(merged_stripes(docs, range(2, longest), _pair_bits(found.filter("prefix <> ''"))).filter(frequent))
    counted = written(found.select("lang", F.concat_ws(" ", F.when(F.col("prefix") != "", F.col("prefix")), "word").alias("phrase"), "n"), "phrases")

    size = F.size(F.split("phrase", " "))
    without_last, without_first = F.expr("substring_index(phrase, ' ', size - 1)"), F.expr("substring_index(phrase, ' ', 1 - size)")
    phrases = counted.withColumn("size", size).filter("size > 1")
    # a phrase inside a longer one is also inside one that has a single word more, and is at least as frequent
    extended = (phrases.filter("size > 2").select("lang", F.explode(F.array(without_last, without_first)).alias("phrase"), "n")
                .groupBy("lang", "phrase").agg(F.max("n").alias("most")))
    part, whole = SUBSUMED
    own = phrases.join(extended, ["lang", "phrase"], "left").filter(F.coalesce(F.col("most") * whole < F.col("n") * part, F.lit(True)))

    cuts = own.select("lang", "phrase", F.col("n").alias("a"), "size", F.explode(F.expr("sequence(1, size - 1)")).alias("k")).select(
        "lang", "phrase", "a", "k", F.expr("substring_index(phrase, ' ', k)").alias("left"), F.expr("substring_index(phrase, ' ', k - size)").alias("right"))
    of = lambda side, name: counted.select("lang", F.col("phrase").alias(side), F.col("n").alias(name))
    scored = (cuts.join(of("left", "l"), ["lang", "left"]).join(of("right", "r"), ["lang", "right"])
              .groupBy("lang", "phrase", "a").agg(F.min(F.struct(F.expr(SCORE).alias("score"), "k", "l", "r")).alias("cut")))
    ranked = _first(scored.select("lang", "phrase", "a", "cut.l", "cut.r", "cut.score"), top)
    return ranked.join(sizes, "lang").select("lang", "rank", "phrase", "a", "l", "r", F.col("all_words").alias("n"), "score")
