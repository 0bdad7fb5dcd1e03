"""Judge the quality of texts by what they repeat, with suffix arrays.

The words of many texts form one sequence, whose suffixes are sorted by prefix
doubling. Suffixes that share a prefix are then neighbours. The deepest
longest-common-prefix interval around a suffix gives the longest repeat that
starts there, and all these together cover the same words as all maximal
repeated passages. A text is rejected when repeats cover too much of it, or
when one of them is too long.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from .word_numbers import byte_set, chunks, joined_bytes, split_words

#: A text needs so many words, and no more than this percentage of them in three-word windows that occur again.
MIN_WORDS = 50
MAX_REPEAT_WORDS_PCT = 50
WINDOW = 3
#: A repeated passage counts from this many words on; shorter ones are headings, greetings and set phrases.
MIN_REPEAT = 10
#: A text may have this percentage of its words in repeated passages, and none of more words than this.
MAX_COVERED_PCT = 30
MAX_REPEAT = 100

SPACE = b" \t\n\x0b\x0c\r"
SYMBOLS = "#*$%&|<>"
#: Text sorted at once; a longer text is sorted whole.
CHUNK_BYTES = 4 << 20

MEASURES = ("struct<n_words: bigint, word_chars: bigint, n_symbols: bigint, n_dup_lines: bigint, n_repeat_words: bigint, "
            "covered_words: bigint, longest_repeat: bigint, repeats: array<struct<at: bigint, words: bigint>>>")
_SPAN = pa.struct([("at", pa.int64()), ("words", pa.int64())])


def sorted_suffixes(number: np.ndarray, text: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """The suffix array of the words, and how many words each suffix shares with the next one in it.

    `number` is each word, `text` the text it is in; suffixes of different texts
    share nothing. The end of the words sorts after every word.
    """
    n = len(number)
    # a rank is the place of the first suffix that starts with the same 1, 2, 4 ... words
    keys = text * (number.max(initial=0) + 1) + number
    ordered = np.sort(keys)
    ranks = [np.append(np.searchsorted(ordered, keys), n)]
    unsorted, size = np.arange(n), 1
    while True:
        rank = ranks[-1]
        unsorted = unsorted[np.bincount(rank, minlength=n + 1)[rank[unsorted]] > 1]
        if not len(unsorted):
            break
        group, after = rank[unsorted], rank[np.minimum(unsorted + size, n)]
        order = np.argsort(group * (n + 1) + after)
        unsorted, group, after = unsorted[order], group[order], after[order]
        place = np.arange(len(unsorted))
        new_group = np.diff(group, prepend=-1) != 0
        new = new_group | (np.diff(after, prepend=-1) != 0)
        rank = rank.copy()
        rank[unsorted] = group + np.maximum.accumulate(np.where(new, place, 0)) - np.maximum.accumulate(np.where(new_group, place, 0))
        ranks.append(rank)
        size *= 2
    suffixes = np.empty(n, np.int64)
    suffixes[ranks[-1][:n]] = np.arange(n)

    shared = np.zeros(max(n - 1, 0), np.int64)
    near = np.flatnonzero(ranks[0][suffixes[1:]] == ranks[0][suffixes[:-1]])
    for k in reversed(range(len(ranks))):
        one, other = (np.minimum(suffixes[near + step] + shared[near], n) for step in (0, 1))
        shared[near] += (ranks[k][one] == ranks[k][other]).astype(np.int64) << k
    return suffixes, shared


def longest_repeats(number: np.ndarray, text: np.ndarray) -> np.ndarray:
    """Words of the longest passage that starts at each word and occurs elsewhere in its text."""
    suffixes, shared = sorted_suffixes(number, text)
    longest = np.zeros(len(number), np.int64)
    longest[suffixes] = np.maximum(np.append(shared, 0)[:len(number)], np.append(0, shared)[:len(number)])
    return longest


def covered(longest: np.ndarray, least: int, size: int | None = None) -> np.ndarray:
    """Which words lie inside a repeat of at least `least` words, or inside its windows of `size` words."""
    at = np.flatnonzero(longest >= least)
    change = np.zeros(len(longest) + 1, np.int64)
    np.add.at(change, at, 1)
    np.add.at(change, at + (size or longest[at]), -1)
    return np.cumsum(change)[:-1] > 0


def _measure(texts: pa.Array) -> pa.StructArray:
    """MEASURES of a chunk of texts."""
    n = len(texts)
    words = split_words(*joined_bytes(texts), byte_set(SPACE))
    longest = longest_repeats(words.number, words.text)
    passages = covered(longest, MIN_REPEAT)
    per_text = lambda chosen: np.bincount(words.text[chosen], minlength=n)
    most = np.zeros(n, np.int64)
    np.maximum.at(most, words.text, longest)

    first_word = np.searchsorted(words.text, np.arange(n + 1))
    begins = passages & ~np.append(False, passages[:-1])
    begins[first_word[:-1][np.diff(first_word) > 0]] |= passages[first_word[:-1][np.diff(first_word) > 0]]
    start = np.flatnonzero(begins)
    lengths = np.diff(np.append(np.cumsum(passages)[start] - 1, passages.sum()))
    spans = pa.StructArray.from_arrays([pa.array(start - first_word[words.text[start]]), pa.array(lengths)], fields=list(_SPAN))
    of_text = pa.array(np.searchsorted(words.text[start], np.arange(n + 1)), pa.int32())

    chars, symbols, copies = [], [], []
    for text in texts.to_pylist():
        chars.append(len(text) - sum(map(text.count, SPACE.decode())))
        symbols.append(sum(map(text.count, SYMBOLS)))
        lines = [line for line in text.encode().split(b"\n") if not line.isspace() and line]
        copies.append(len(lines) - len(set(lines)))
    counts = [per_text(slice(None)), chars, symbols, copies, per_text(covered(longest, WINDOW, WINDOW)), per_text(passages), most]
    return pa.StructArray.from_arrays(
        [*(pa.array(c, pa.int64()) for c in counts), pa.ListArray.from_arrays(of_text, spans)],
        names=["n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words", "covered_words", "longest_repeat", "repeats"])


def measure(text: Column) -> Column:
    """What a text repeats, as MEASURES; null counts as empty."""

    @F.arrow_udf(MEASURES)
    def measured(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        for texts in batches:
            found = [_measure(texts[start:end]) for start, end in chunks(texts, CHUNK_BYTES)]
            yield pa.concat_arrays(found) if found else _measure(texts)

    return measured(F.coalesce(text.cast("string"), F.lit("")))


def judge(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text", max_covered_pct: int = MAX_COVERED_PCT, max_repeat: int = MAX_REPEAT) -> DataFrame:
    """Quality measures and verdict of every document.

    One row per input row: doc_id, the fields of MEASURES, base_failed (too few
    words, or too many in repeated windows of three) and kept. `repeats` are the
    joined spans of repeated passages, in words from 0. Words end at ASCII white
    space. Null and empty texts have no words and fail. Other columns of `docs`
    are ignored.
    """
    found = docs.select(F.col(id_col).alias("doc_id"), measure(F.col(text_col)).alias("m")).select("doc_id", "m.*")
    failed = (F.col("n_words") < MIN_WORDS) | (F.col("n_repeat_words") * 100 > F.col("n_words") * MAX_REPEAT_WORDS_PCT)
    fine = (F.col("covered_words") * 100 <= F.col("n_words") * max_covered_pct) & (F.col("longest_repeat") <= max_repeat)
    return found.withColumn("base_failed", failed).withColumn("kept", ~F.col("base_failed") & fine)
