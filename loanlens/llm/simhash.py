"""Near-duplicate groups by SimHash, compared in bit-sliced blocks.

Every document gets a 64-bit fingerprint. Two fingerprints are linked when few
bits differ. Candidates share two whole bands of the fingerprint: with
radius + 2 bands, differing bits spoil at most `radius` of them, so no linked
pair is missed. Within a bucket the fingerprints are stored as bit planes:
word w of plane b holds bit b of 64 fingerprints. One pass over the planes
updates 64 distances per machine word in carry-save counters, and a block is
abandoned as soon as all its distances exceed the radius.
"""

from __future__ import annotations

from collections.abc import Iterator
from itertools import combinations

import numpy as np
import pandas as pd
import pyarrow as pa
import xxhash
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from ..workspace import written
from .columns import unused
from .components import connected_components

SHINGLE_WORDS = 4
RADIUS = 4
SEED = 42
#: Fingerprints of one bucket compared in one block; larger buckets are split into pairs of blocks.
BLOCK = 8192

#: Votes are counted by byte value at each of the eight byte places, then turned into votes by bit.
_BYTE_PLACES = np.arange(8, dtype=np.int64) * 256
_BITS_OF_BYTE = np.unpackbits(np.arange(256, dtype=np.uint8)[:, None], axis=1, bitorder="little").astype(np.int64)


def fingerprint(text: bytes | None, shingle_words: int = SHINGLE_WORDS) -> int:
    """64-bit SimHash of a text; a text without words gives zero."""
    words = (text or b"").lower().split()
    if not words:
        return 0
    joined = b" ".join(words)
    ends = np.cumsum(np.fromiter(map(len, words), np.int64, len(words)) + 1) - 1
    last = min(shingle_words, len(words)) - 1
    starts = np.concatenate(([0], ends[: len(words) - last - 1] + 1)).tolist()
    one = xxhash.xxh64_intdigest
    votes, count = np.zeros(64, np.int64), len(starts)
    stops = ends[last:].tolist()
    for at in range(0, count, 65536):
        hashes = np.array([one(joined[a:b], SEED) for a, b in zip(starts[at:at + 65536], stops[at:at + 65536])], np.uint64)
        bytes_ = hashes.view(np.uint8).reshape(-1, 8) + _BYTE_PLACES
        votes += (np.bincount(bytes_.ravel(), minlength=2048).reshape(8, 256) @ _BITS_OF_BYTE).ravel()
    return int(np.packbits(votes * 2 > count, bitorder="little").view(np.uint64)[0])


def _fingerprints(shingle_words: int):
    @F.arrow_udf("long")
    def of(texts: pa.Array) -> pa.Array:
        found = [fingerprint(t.as_py(), shingle_words) for t in texts.cast(pa.binary())]
        return pa.array(np.array(found, np.uint64).view(np.int64))

    return of


def _planes(values: np.ndarray) -> np.ndarray:
    """Bit planes of the fingerprints: 64 rows of packed words, one spare word at the end."""
    bits = np.unpackbits(values.view(np.uint8).reshape(-1, 8), axis=1, bitorder="little").T
    return _packed(bits)


def _packed(bits: np.ndarray) -> np.ndarray:
    wide = np.zeros((bits.shape[0], (bits.shape[1] // 64 + 2) * 8), np.uint8)
    some = np.packbits(bits, axis=1, bitorder="little")
    wide[:, : some.shape[1]] = some
    return wide.view(np.uint64)


def _add(a, b, c):
    """Carry-save step: three bits of equal weight become a sum and a carry."""
    half = a ^ b
    return half ^ c, (a & b) | (half & c)


def _within(left: np.ndarray, right: np.ndarray, valid: np.ndarray, radius: int) -> np.ndarray | None:
    """Lanes of `valid` whose 64 differing bits count to `radius` (at most 7) or less; None when all exceed it."""
    ones, twos, fours, eights = (np.zeros_like(valid) for _ in range(4))
    for k in range(0, 64, 8):
        x = left[k:k + 8] ^ right[k:k + 8]
        ones, a = _add(ones, x[0], x[1])
        ones, b = _add(ones, x[2], x[3])
        twos, c = _add(twos, a, b)
        ones, a = _add(ones, x[4], x[5])
        ones, b = _add(ones, x[6], x[7])
        twos, d = _add(twos, a, b)
        fours, e = _add(fours, c, d)
        eights |= e
        above, equal = eights.copy(), ~eights
        for weight, plane in ((4, fours), (2, twos), (1, ones)):
            if radius & weight:
                equal = equal & plane
            else:
                above |= equal & plane
                equal = equal & ~plane
        near = valid & ~above
        if not near.any():
            return None
    return near


def _linked(values: np.ndarray, group: np.ndarray, radius: int, longest: int) -> np.ndarray:
    """For rows sorted by group: index of a row that each row is linked to, directly or through others."""
    n, root = len(values), np.arange(len(values))
    planes = _planes(values)
    for lag in range(1, longest):
        same = np.zeros((1, n), bool)
        same[0, : n - lag] = group[lag:] == group[:-lag]
        skip, shift = divmod(lag, 64)
        moved = planes[:, skip:]
        if shift:
            after = np.zeros_like(moved)
            after[:, :-1] = moved[:, 1:]
            moved = (moved >> np.uint64(shift)) | (after << np.uint64(64 - shift))
        width = moved.shape[1]
        near = _within(planes[:, :width], moved, _packed(same)[0, :width], radius)
        if near is None:
            continue
        at = np.flatnonzero(np.unpackbits(near.view(np.uint8), bitorder="little"))
        at = at[root[at] != root[at + lag]]
        for a, b in set(zip(root[at].tolist(), root[at + lag].tolist())):
            while root[a] != a:
                a = root[a]
            while root[b] != b:
                b = root[b]
            root[max(a, b)] = min(a, b)
        if len(at):
            while (root[root] != root).any():
                root = root[root]
    return root


def _links(radius: int):
    """Links of each bucket as a spanning forest, so a group of n copies gives n - 1 links, not all pairs."""

    def of_buckets(rows: pd.DataFrame) -> pd.DataFrame:
        start = np.flatnonzero(np.r_[True, (rows[["key", "i", "j"]].values[1:] != rows[["key", "i", "j"]].values[:-1]).any(axis=1)])
        size = np.diff(np.r_[start, len(rows)])
        group, sizes = np.repeat(np.arange(len(start)), size), np.repeat(size, size)
        values, node, found = rows["fp"].to_numpy().view(np.uint64), rows["node"].to_numpy(), []
        low = 1
        while low < size.max():  # buckets of similar size together
            at = np.flatnonzero((sizes > low) & (sizes <= 2 * low))
            if len(at):
                root = _linked(values[at], group[at], radius, int(sizes[at].max()))
                moved = np.flatnonzero(root != np.arange(len(at)))
                found.append(pd.DataFrame({"a": node[at[moved]], "b": node[at[root[moved]]]}))
            low *= 2
        return pd.concat(found) if found else pd.DataFrame({"a": node[:0], "b": node[:0]})

    def of(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        rest = None
        for rows in batches:
            rows = rows if rest is None else pd.concat([rest, rows], ignore_index=True)
            if not len(rows):
                continue
            bucket = rows[["key", "i", "j"]].values
            open_from = int((bucket == bucket[-1]).all(axis=1).argmax())
            rest = rows.iloc[open_from:].reset_index(drop=True)
            if open_from:
                yield of_buckets(rows.iloc[:open_from])
        if rest is not None and len(rest):
            yield of_buckets(rest)

    return of


def near_links(prints: DataFrame, radius: int = RADIUS, block: int = BLOCK) -> DataFrame:
    """Links (a, b) that connect all fingerprints within `radius` bits.

    `prints` has node and fp, one row per distinct fp. Each bucket contributes
    a spanning forest of its links.
    """
    bands = radius + 2
    cut = [64 * k // bands for k in range(bands + 1)]
    band = [F.shiftrightunsigned("fp", cut[k]).bitwiseAND(F.lit((1 << (cut[k + 1] - cut[k])) - 1)) for k in range(bands)]
    keys = [F.xxhash64(F.lit(n), band[i], band[j]) for n, (i, j) in enumerate(combinations(range(bands), 2))]
    bucket = Window.partitionBy("key")
    shared = (prints.select("node", "fp", F.explode(F.array(*keys)).alias("key"))
              .withColumn("n", F.count(F.lit(1)).over(bucket)).filter("n > 1"))
    parts = F.ceil(F.col("n") / block)
    own = F.pmod(F.hash("fp"), parts)
    pairs = (shared.withColumn("own", own)
             .withColumn("other", F.explode(F.sequence(F.lit(0).cast("long"), parts - 1)))
             .select("node", "fp", "key", F.least("own", "other").alias("i"), F.greatest("own", "other").alias("j")))
    return (pairs.repartition("key", "i", "j").sortWithinPartitions("key", "i", "j")
            .mapInPandas(_links(radius), "a long, b long"))


def near_duplicates(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text",
                    shingle_words: int = SHINGLE_WORDS, radius: int = RADIUS) -> DataFrame:
    """Fingerprint each document and group those linked through near fingerprints.

    One row per input row: doc_id, fingerprint (16 hex digits), component_id
    (the smallest doc_id reachable). Null, empty and blank texts have the
    fingerprint zero and are linked like any other. An empty input gives an
    empty result. Other columns of `docs` are ignored.
    """
    prints = written(docs.select(F.col(id_col).cast("long").alias("doc_id"),
                                 _fingerprints(shingle_words)(F.coalesce(F.col(text_col), F.lit(""))).alias("fp")), "fingerprints")
    distinct = written(prints.groupBy("fp").agg(F.min("doc_id").alias("node")), "distinct_fingerprints")
    components = connected_components(near_links(distinct.filter("node IS NOT NULL"), radius))
    grouped = (distinct.join(components, "node", "left")
               .select("fp", F.coalesce("component", "node").alias("component_id")))
    return prints.join(grouped, "fp").select("doc_id", F.lpad(F.lower(F.hex("fp")), 16, "0").alias("fingerprint"), "component_id")


def drop_near_duplicates(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text",
                         shingle_words: int = SHINGLE_WORDS, radius: int = RADIUS) -> DataFrame:
    """Documents without near copies: of each group the one with the smallest id stays.

    Rows that share an id stay or go together.
    """
    found = near_duplicates(docs, id_col, text_col, shingle_words, radius)
    name = unused(docs, "_dropped")
    dropped = found.filter("doc_id <> component_id").select(F.col("doc_id").alias(name)).distinct()
    return docs.join(written(dropped, "near_duplicates"), F.col(id_col) == F.col(name), "left_anti")
