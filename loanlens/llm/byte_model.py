"""A language model over running bytes: prediction by partial matching.

A text is read as its lower-cased words, each closed by a space, and one more
space as its end. The context of a byte is the ORDER bytes before it, across
words; spaces stand before the first one. A byte that never followed its
context escapes to the next shorter one, where the bytes that did follow the
longer context are excluded.

A gram is a byte with its context, as one number whose lowest byte is the last
one. All counts that the probability of a gram needs belong to grams whose
contexts end in the same two bytes. The context trie is therefore cut at its
second level: each task works out whole branches of it, and no count is left
out. Only the counts of single bytes and pairs go to all tasks.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from .word_numbers import chunks

ORDER = 5
#: Taken from the count of every byte seen after a context and given to the escape.
DISCOUNT = 0.5
#: Text turned into grams at once; a longer text is read whole.
CHUNK_BYTES = 4 << 20
#: Distinct grams that a task counts before it sends them.
HELD_GRAMS = 1 << 21
#: Counts worked out at once; a branch of the trie with more is worked out whole.
BLOCK_ROWS = 1 << 20

_PAIRS = 1 << 16


def _mask(n_bytes: int) -> int:
    return (1 << 8 * n_bytes) - 1


def grams(texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """The gram of every byte of the texts, and the text it is in."""
    words = pc.binary_join(pc.ascii_split_whitespace(pc.ascii_trim_whitespace(pc.ascii_lower(texts))), " ")
    end = pc.if_else(pc.equal(pc.binary_length(words), 0), " ", "  ")
    padded = pc.binary_join_element_wise(" " * ORDER, words, end, "")
    sizes = pc.binary_length(padded).to_numpy(zero_copy_only=False).astype(np.int64)
    spelled = np.frombuffer(b"".join(padded.cast(pa.binary()).to_pylist()), np.uint8).astype(np.int64)
    gram = spelled.copy()
    for k in range(1, ORDER + 1):
        gram[k:] |= spelled[:-k] << 8 * k
    text = np.repeat(np.arange(len(sizes)), sizes)
    inside = np.arange(len(spelled)) - np.repeat(np.cumsum(sizes) - sizes, sizes) >= ORDER
    return gram[inside], text[inside]


def counted(keys: np.ndarray, n: np.ndarray | None = None) -> tuple[np.ndarray, np.ndarray]:
    """Distinct keys in order, and how often each occurs (or the sum of its `n`)."""
    if n is None:
        keys = np.sort(keys)
    else:
        order = np.argsort(keys, kind="stable")
        keys, n = keys[order], n[order]
    first = np.flatnonzero(np.append(True, keys[1:] != keys[:-1])[:len(keys)])
    if not len(first):
        return keys, np.zeros(0, np.int64)
    return keys[first], np.diff(np.append(first, len(keys))) if n is None else np.add.reduceat(n, first)


def gram_counts(docs: DataFrame) -> DataFrame:
    """How often each gram occurs in `docs` (text, part), in partial sums: gram, part, n."""

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        held = np.zeros(0, np.int64), np.zeros(0, np.int64)
        send = lambda: pa.RecordBatch.from_arrays([pa.array(held[0] & _mask(6)), pa.array((held[0] >> 48).astype(np.int32) - 1), pa.array(held[1])], ["gram", "part", "n"])
        for batch in batches:
            for start, end in chunks(batch["text"], CHUNK_BYTES):
                gram, text = grams(batch["text"][start:end])
                part = batch["part"][start:end].to_numpy().astype(np.int64) + 1
                new = counted(gram | part[text] << 48)
                held = counted(np.concatenate([held[0], new[0]]), np.concatenate([held[1], new[1]]))
                if len(held[0]) > HELD_GRAMS:
                    yield send()
                    held = np.zeros(0, np.int64), np.zeros(0, np.int64)
        yield send()

    return docs.select("part", F.coalesce("text", F.lit("")).alias("text")).mapInArrow(count, "gram bigint, part int, n bigint")


def probabilities(counts: np.ndarray, context: np.ndarray, shorter: np.ndarray) -> np.ndarray:
    """Probability of each byte after its context, for every part (row) of the counts.

    `context` is in order and each byte's own; `shorter` is the byte's
    probability after the context that is one byte shorter.
    """
    first = np.flatnonzero(np.append(True, context[1:] != context[:-1]))
    group = np.repeat(np.arange(len(first)), np.diff(np.append(first, len(context))))
    total_of = lambda values: np.add.reduceat(values, first, axis=1)[:, group]
    seen, total = counts > 0, total_of(counts)
    escape = DISCOUNT * total_of(seen.astype(float)) / np.maximum(total, 1)
    left = np.maximum(1 - total_of(np.where(seen, shorter, 0.0)), 1e-12)
    return np.where(total == 0, shorter, np.where(seen, (counts - DISCOUNT) / np.maximum(total, 1), escape * shorter / left))


def pair_probabilities(pairs: np.ndarray) -> np.ndarray:
    """Probability of a byte after a single one, from the counts of all pairs per part."""
    place = np.arange(_PAIRS)
    single = probabilities(pairs.reshape(len(pairs), 256, 256).sum(axis=1), np.zeros(256), np.full((len(pairs), 256), 1 / 256))
    return probabilities(pairs, place >> 8, single[:, place & 255])


def gram_costs(gram: np.ndarray, part: np.ndarray, n: np.ndarray, after_one: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Distinct grams, their occurrences in all texts, and their log10 probability per part.

    The counts are those of whole branches: all grams whose contexts end in the
    same two bytes. Part -1 has texts that are not learned from.
    """
    known, at = np.unique(gram, return_inverse=True)
    counts = np.stack([np.bincount(at[part == p], n[part == p], len(known)) for p in range(len(after_one))])
    keys, lower = np.arange(_PAIRS), after_one
    for order in range(2, ORDER + 1):
        longer, of = np.unique(known & _mask(order + 1), return_inverse=True)
        below = lower[:, np.searchsorted(keys, longer & _mask(order))]
        keys, lower = longer, probabilities(np.stack([np.bincount(of, c, len(longer)) for c in counts]), longer >> 8, below)
    return known, np.bincount(at, n, len(known)).astype(np.int64), np.log10(lower)


def _branches(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.Table]:
    """Rows sorted by branch in blocks of whole branches."""
    held, size, enough = [], 0, BLOCK_ROWS
    for batch in batches:
        held.append(batch)
        size += batch.num_rows
        if size >= enough:
            whole = pa.Table.from_batches(held)
            branch = whole["branch"].to_numpy()
            cut = int(np.searchsorted(branch, branch[-1]))
            if cut:
                yield whole[:cut]
            held, size = whole[cut:].to_batches(), size - cut
            enough = max(BLOCK_ROWS, 2 * size)
    if size:
        yield pa.Table.from_batches(held)


def model(counts: DataFrame, n_parts: int) -> DataFrame:
    """Log10 probability of every gram of the corpus under each part's counts: gram, n, costs."""
    pairs = np.zeros((n_parts, _PAIRS))
    for r in counts.filter("part >= 0").groupBy("part", F.col("gram").bitwiseAND(_PAIRS - 1).alias("pair")).agg(F.sum("n").alias("n")).toLocalIterator():
        pairs[r.part, r.pair] = r.n
    after_one = counts.sparkSession.sparkContext.broadcast(pair_probabilities(pairs))

    def cost(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for rows in _branches(batches):
            known, n, logs = gram_costs(*(rows[c].to_numpy() for c in ("gram", "part", "n")), after_one.value)
            ends = pa.array(np.arange(len(known) + 1) * n_parts, pa.int32())
            yield pa.RecordBatch.from_arrays([pa.array(known), pa.array(n), pa.ListArray.from_arrays(ends, pa.array(logs.T.reshape(-1).astype(np.float32)))], ["gram", "n", "costs"])

    branch = F.shiftright("gram", 8).bitwiseAND(_PAIRS - 1).cast("int").alias("branch")
    return counts.select("gram", "part", "n", branch).repartition("branch").sortWithinPartitions("branch").mapInArrow(cost, "gram bigint, n bigint, costs array<float>")
