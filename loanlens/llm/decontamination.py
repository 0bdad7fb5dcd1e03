"""Find benchmark passages in training documents with suffix arrays.

Each batch of documents is a shard: its words become one integer sequence whose
suffixes are sorted. Every benchmark suffix is then located by binary search,
all of them at once, which gives all occurrences of each benchmark window and,
by extending them, the longest verbatim matches with their places.

Only suffixes that start with two words adjacent in some benchmark text enter
the sort. No other suffix can match, so nothing is lost.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass
from itertools import repeat

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from .columns import unused
from .words import words_of

WINDOW = 13
#: A document is contaminated when at least one word in this many is inside a benchmark window.
MIN_SHARE = 20
#: Benchmark text broadcast at once; a larger benchmark is matched in slices of this size.
SLICE_BYTES = 32 << 20

SPANS = "struct<n_words: bigint, spans: array<struct<at: bigint, words: bigint, item: string, item_at: bigint>>>"
_SPAN = pa.struct([("at", pa.int64()), ("words", pa.int64()), ("item", pa.string()), ("item_at", pa.int64())])

#: Pairs of equal windows compared at once.
PAIRS = 1 << 20

#: Word numbers have 21 bits, so three fit into a sort key.
_BITS, _PER_KEY = 21, 3


def _keys(ids: np.ndarray, at: np.ndarray, length: int) -> np.ndarray:
    """Sort keys of the suffixes starting at `at`: their first `length` words, packed in order."""
    keys = np.zeros((-(-length // _PER_KEY), len(at)), np.int64)
    for k in range(length):
        keys[k // _PER_KEY] |= ids[at + k].astype(np.int64) << (_BITS * (_PER_KEY - 1 - k % _PER_KEY))
    return keys


def _search(keys: np.ndarray, wanted: np.ndarray, right: bool) -> np.ndarray:
    """Binary search of all `wanted` suffixes at once in the sorted `keys`."""
    low, high = np.zeros(wanted.shape[1], np.int64), np.full(wanted.shape[1], keys.shape[1], np.int64)
    while (open_ := low < high).any():
        middle = np.where(open_, (low + high) // 2, 0)
        less, equal = np.zeros(len(low), bool), np.ones(len(low), bool)
        for have, want in zip(keys, wanted):
            less |= equal & (have[middle] < want)
            equal &= have[middle] == want
        go_right = open_ & (less | equal if right else less)
        low, high = np.where(go_right, middle + 1, low), np.where(open_ & ~go_right, middle, high)
    return low


@dataclass
class Benchmark:
    """Benchmark texts as word numbers, ready to be searched for; `window` words make a match."""

    texts: list[tuple[str, bytes]]
    window: int = WINDOW

    def prepare(self) -> None:
        self.number: dict[bytes, int] = {}
        ids, owner, need = [], [], []
        for item, (_, text) in enumerate(self.texts):
            words = [self.number.setdefault(w, len(self.number) + 1) for w in words_of(text)]
            size = min(self.window, len(words))
            ids += [*words, 0]
            owner += [item] * (len(words) + 1)
            need += [size if k + size <= len(words) and words else 0 for k in range(len(words) + 1)]
        if len(self.number) >= 1 << _BITS:
            raise ValueError("too many distinct words in one benchmark slice")
        self.ids = np.array(ids + [0] * (self.window + 1), np.int32)
        self.owner, need = np.array(owner, np.int64), np.array(need, np.int64)
        self.suffix = np.flatnonzero(need)
        self.need = need[self.suffix]
        # the first word of a match is followed by its neighbour in the benchmark, unless the item is that one word
        self.pairs = np.zeros(1 << 22, bool)
        self.pairs[self._pair(self.ids[:-1], self.ids[1:])] = True
        self.alone = np.zeros(len(self.number) + 1, bool)
        self.alone[self.ids[self.suffix[self.need == 1]]] = True
        low = _keys(self.ids, self.suffix, self.window)
        high = low.copy()
        for k in range(self.window):  # an item shorter than the window matches whatever follows it
            shift = _BITS * (_PER_KEY - 1 - k % _PER_KEY)
            field, short = np.int64(((1 << _BITS) - 1) << shift), self.need <= k
            low[k // _PER_KEY][short] &= ~field
            high[k // _PER_KEY][short] |= field
        self.low, self.high = low, high

    @staticmethod
    def _pair(a: np.ndarray, b: np.ndarray) -> np.ndarray:
        return (a.astype(np.int64) * 1_000_003 + b) & ((1 << 22) - 1)

    def match(self, texts: list[bytes | None]) -> tuple[np.ndarray, np.ndarray, dict[str, np.ndarray]]:
        """Word counts of the texts, and matched spans: text, at, words, item, item_at; sorted by text."""
        ids, counts = [], []
        for text in texts:
            words = words_of(text)
            counts.append(len(words))
            ids.append(np.fromiter(map(self.number.get, words, repeat(0)), np.int32, len(words)))
            ids.append(np.zeros(1, np.int32))
        n_words = np.array(counts, np.int64)
        first = np.cumsum(n_words + 1) - n_words - 1
        ids = np.concatenate([*ids, np.zeros(self.window + 1, np.int32)])
        may = np.flatnonzero((ids[:-1] > 0) & (self.pairs[self._pair(ids[:-1], ids[1:])] | self.alone[ids[:-1]]))
        may = may[may + self.window < len(ids)]
        keys = _keys(ids, may, self.window)
        order = np.lexsort(keys[::-1])
        keys = keys[:, order]
        begin, end = _search(keys, self.low, False), _search(keys, self.high, True)
        starts, ends = self._ends(ids, may[order], begin, np.maximum(end - begin, 0))
        # on each alignment of text and item, starts and ends of matches take turns
        (at, item_at, _), (last, _, length) = (part[:, np.lexsort((part[0], part[0] - part[1], self.owner[part[1]]))] for part in (starts, ends))
        words = last - at + length
        text = np.searchsorted(first, at, side="right") - 1
        by = np.lexsort((at, text))
        item = self.owner[item_at]
        spans = {"text": text, "at": at - first[text], "words": words, "item": item, "item_at": item_at - np.searchsorted(self.owner, item)}
        return n_words, first, {k: v[by] for k, v in spans.items()}

    def _ends(self, ids: np.ndarray, places: np.ndarray, begin: np.ndarray, size: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """First and last windows of all verbatim matches: place in the texts, place in the items, words.

        Benchmark window k occurs at `size[k]` of the sorted `places`, from
        `begin[k]` on. A passage that repeats one word has as many pairs as the
        product of its lengths. They are made PAIRS at a time, and windows
        inside a longer match are left out at once.
        """
        upto = np.cumsum(size)
        starts, ends = [np.zeros((3, 0), np.int64)], [np.zeros((3, 0), np.int64)]
        for low in range(0, int(upto[-1]) if len(upto) else 0, PAIRS):
            pair = np.arange(low, min(low + PAIRS, upto[-1]))
            window = np.searchsorted(upto, pair, side="right")
            at, item_at, length = places[begin[window] + pair - upto[window] + size[window]], self.suffix[window], self.need[window]
            before, after = self.ids[item_at - 1], self.ids[item_at + length]
            found = np.stack([at, item_at, length])
            starts.append(found[:, (before == 0) | (before != ids[at - 1])])
            ends.append(found[:, (after == 0) | (after != ids[at + length])])
        return np.concatenate(starts, axis=1), np.concatenate(ends, axis=1)


def _matcher(spark, benchmark: Benchmark):
    shared = spark.sparkContext.broadcast(benchmark)

    @F.arrow_udf(SPANS)
    def match(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        found = shared.value
        found.prepare()
        names = np.array([item for item, _ in found.texts], object)
        for texts in batches:
            n_words, _, spans = found.match(texts.cast(pa.binary()).to_pylist())
            each = pa.StructArray.from_arrays(
                [pa.array(spans["at"]), pa.array(spans["words"]), pa.array(names[spans["item"]], pa.string()), pa.array(spans["item_at"])],
                fields=list(_SPAN))
            offsets = np.searchsorted(spans["text"], np.arange(len(n_words) + 1))
            yield pa.StructArray.from_arrays([pa.array(n_words), pa.ListArray.from_arrays(pa.array(offsets, pa.int32()), each)], ["n_words", "spans"])

    return match


def _slices(benchmark: DataFrame, id_col: str, text_col: str, slice_bytes: int) -> Iterator[list[tuple[str, bytes]]]:
    """Benchmark items in slices of bounded size, fetched one after another."""
    part, size = [], 0
    for item, text in benchmark.select(F.col(id_col).cast("string"), F.col(text_col).cast("binary")).toLocalIterator():
        if part and size + len(text or b"") > slice_bytes:
            yield part
            part, size = [], 0
        part.append((item, bytes(text or b"")))
        size += len(text or b"")
    yield part


def matches(docs: DataFrame, benchmark: DataFrame, text_col: str = "text", item_id: str = "item_id", item_text: str = "text",
            window: int = WINDOW, slice_bytes: int = SLICE_BYTES) -> Column:
    """Column for `docs`: the number of words of each text, and every verbatim benchmark match in it.

    A match has at least `window` words, or is a whole item with fewer. Null
    and empty texts have no words; items without words match nothing.
    """
    text = F.coalesce(F.col(text_col), F.lit(""))
    found = [_matcher(docs.sparkSession, Benchmark(part, window))(text) for part in _slices(benchmark, item_id, item_text, slice_bytes)]
    if len(found) == 1:
        return found[0]
    return F.struct(found[0]["n_words"].alias("n_words"), F.flatten(F.array(*(f["spans"] for f in found))).alias("spans"))


#: Words covered by the spans, each counted once.
COVERED = """aggregate(array_sort(transform({0}, s -> struct(s.at AS at, s.at + s.words AS end))),
    struct(0L AS n, 0L AS upto), (a, s) -> struct(a.n + greatest(s.end - greatest(s.at, a.upto), 0L) AS n, greatest(a.upto, s.end) AS upto), a -> a.n)"""


def contamination(docs: DataFrame, benchmark: DataFrame, id_col: str = "doc_id", text_col: str = "text", **options) -> DataFrame:
    """How much of each document is verbatim benchmark text.

    One row per input row: doc_id, n_words, n_hit (words inside a matched
    window), items (matched item ids, sorted), contaminated (n_hit is at least
    a twentieth of the words), spans (each verbatim match with its place in the
    document and in the item), longest_match in words. Other columns of `docs`
    are ignored; an empty benchmark matches nothing.
    """
    found = docs.select(F.col(id_col).alias("doc_id"), matches(docs, benchmark, text_col, **options).alias("m"))
    return (found.select("doc_id", "m.n_words", F.expr(COVERED.format("m.spans")).alias("n_hit"),
                         F.array_sort(F.array_distinct(F.expr("filter(m.spans.item, i -> i IS NOT NULL)"))).alias("items"), "m.spans")
            .withColumn("contaminated", (F.col("n_hit") > 0) & (MIN_SHARE * F.col("n_hit") >= F.col("n_words")))
            .withColumn("longest_match", F.coalesce(F.array_max("spans.words"), F.lit(0).cast("long"))))


def drop_contaminated(docs: DataFrame, benchmark: DataFrame, text_col: str = "text", **options) -> DataFrame:
    """The documents that are not contaminated, with all their columns, filtered where they are read."""
    match = unused(docs, "_match")
    tagged = docs.withColumn(match, matches(docs, benchmark, text_col, **options))
    hit = F.expr(COVERED.format(f"{match}.spans"))
    return tagged.filter(~((hit > 0) & (MIN_SHARE * hit >= F.col(f"{match}.n_words")))).select(*(F.col(f"`{c}`") for c in docs.columns))
