"""Find licence notices in documents, altered ones included.

Notices are fingerprinted by winnowing: of every two neighbouring word groups
the one with the smaller hash is kept, so any shared run of four words shares
a fingerprint. An inverted index from fingerprint to notice and place picks
the candidates. Each is then aligned with the document inside a narrow band
around the shared diagonal, which gives the words covered and their span.
Neighbouring licences differ in few words, so a notice also needs most of the
words that tell it from each notice of another licence.
"""

from __future__ import annotations

from collections.abc import Iterator, Mapping, Sequence
from itertools import repeat

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from .licences import SAME_WORDS, SHARED, templates
from .words import words_of

GROUP = 3
#: Words by which an altered notice may be shifted against its template.
BAND = 6
#: Share of a notice's words that must be found.
COVERAGE = 0.8

MATCHES = "array<struct<license: string, coverage: double, at: bigint, words: bigint>>"
_MATCH = [pa.field("license", pa.string()), pa.field("coverage", pa.float64()), pa.field("at", pa.int64()), pa.field("words", pa.int64())]


def _fingerprints(ids: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Hashes and places of the word groups that winnowing keeps; shorter texts have none."""
    count = len(ids) - GROUP + 1
    if count < 1:
        return np.zeros(0, np.uint64), np.zeros(0, np.int64)
    mixed = np.zeros(count, np.uint64)
    for k in range(GROUP):
        mixed = (mixed ^ ids[k:k + count].astype(np.uint64)) * np.uint64(0x9E3779B97F4A7C15)
        mixed ^= mixed >> np.uint64(29)
    keep = np.zeros(count, bool)
    if count == 1:
        keep[0] = True
    else:
        right = mixed[1:] <= mixed[:-1]
        keep[1:] |= right
        keep[:-1] |= ~right
    at = np.flatnonzero(keep)
    return mixed[at], at


def align(notice: Sequence[int], text: Sequence[int], shift: int, band: int = BAND) -> tuple[int, int, int]:
    """Best local alignment of `notice` with `text` near text place = notice place + shift.

    Returns matched words, and the first and last + 1 place in the text. A
    match scores 2, a replaced, missing or added word -1; of equal scores the one
    with more matched words counts.
    """
    best, width = (0, 0, 0, 0), 2 * band + 1
    before = [(0, 0, -1)] * (width + 1)  # score, matched words, first place
    for i, word in enumerate(notice):
        row = [(0, 0, -1)] * (width + 1)
        for k in range(width):
            j = i + shift + k - band
            if not 0 <= j < len(text):
                continue
            score, matched, first = before[k]
            same = word == text[j]
            here = (score + 2, matched + 1, first if first >= 0 else j) if same else (score - 1, matched, first)
            for score, matched, first in (before[k + 1], row[k - 1] if k else (0, 0, -1)):
                if score - 1 > here[0]:
                    here = (score - 1, matched, first)
            row[k] = here if here[0] > 0 else (0, 0, -1)
            if same and here[:2] > best[:2]:
                best = (*here, j + 1)
        before = row
    return best[1], best[2], best[3]


class Index:
    """Fingerprints of all notices, each with its notices and places."""

    def __init__(self, notices: Mapping[str, Sequence[str]]):
        self.numbers: dict[bytes, int] = {}
        for word, stands_for in SAME_WORDS.items():
            self.numbers[word.encode()] = self.numbers.setdefault(stands_for.encode(), len(self.numbers) + 1)
        self.notices = [(name, [self.numbers.setdefault(w, len(self.numbers) + 1) for w in words_of(text.encode())])
                        for name, texts in notices.items() for text in texts]
        self.telling = self._telling()
        self.places: dict[int, list[tuple[int, int]]] = {}
        for n, (_, ids) in enumerate(self.notices):
            for value, at in zip(*(x.tolist() for x in _fingerprints(np.array(ids, np.int64)))):
                self.places.setdefault(value, []).append((n, at))
        self.known = np.zeros(1 << 16, bool)
        self.known[np.array([v & 0xFFFF for v in self.places], np.int64)] = True

    def _telling(self) -> list[list[set[int]]]:
        """Per notice, the words that it has and a similar notice of another licence lacks.

        Where these are many, COVERAGE alone makes sure that most are found.
        """
        sets = [(name, set(ids)) for name, ids in self.notices]
        few = [2 * (1 - COVERAGE) * len(ids) + 1 for _, ids in self.notices]
        return [[own - other for its, other in sets if its != name and 0 < len(own - other) <= most] for (name, own), most in zip(sets, few)]

    def scan(self, text: bytes | None, coverage: float = COVERAGE) -> list[tuple[str, float, int, int]]:
        """Notices found in the text: licence, coverage, first word and number of words; no two overlap."""
        words = words_of(text)
        ids = np.fromiter(map(self.numbers.get, words, repeat(0)), np.int64, len(words))
        values, at = _fingerprints(ids)
        hit = np.flatnonzero(self.known[(values & np.uint64(0xFFFF)).astype(np.int64)])
        near = {(n, (place - start) // BAND) for value, place in zip(values[hit].tolist(), at[hit].tolist()) for n, start in self.places.get(value, ())}
        found = []
        for n, diagonal in near:
            name, notice = self.notices[n]
            low = max(0, diagonal * BAND - BAND)
            part = ids[low:diagonal * BAND + len(notice) + 3 * BAND].tolist()
            present = set(part)
            if sum(word in present for word in notice) < coverage * len(notice):
                continue  # no alignment can match more words than occur
            matched, first, end = align(notice, part, diagonal * BAND + BAND // 2 - low)
            if matched >= coverage * len(notice) and all(2 * len(words.intersection(part[first:end])) > len(words) for words in self.telling[n]):
                found.append((matched, name, matched / len(notice), low + first, end - first))
        chosen: list[tuple[str, float, int, int]] = []
        taken = np.zeros(len(ids) if found else 0, bool)
        for _, name, share, first, size in sorted(found, key=lambda f: (-f[0], f[3], f[1])):
            if not taken[first:first + size].any():
                taken[first:first + size] = True
                if name != SHARED:
                    chosen.append((name, share, first, size))
        return sorted(chosen, key=lambda f: f[2])


def license_notices(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text", notices: Mapping[str, Sequence[str]] | None = None) -> DataFrame:
    """Licence notices of every document.

    One row per input row: doc_id, licenses (distinct names), coverage (of the
    best match, else 0) and matches (licence, coverage, first word, number of
    words). Null and empty texts have no matches. Other columns are ignored.
    `notices` has the texts to look for by licence, all known ones by default.
    """
    shared = docs.sparkSession.sparkContext.broadcast(Index(templates() if notices is None else notices))

    @F.arrow_udf(MATCHES)
    def scan(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        index = shared.value
        for texts in batches:
            found = [index.scan(t.as_py()) for t in texts.cast(pa.binary())]
            flat = list(zip(*(m for matches in found for m in matches))) or [[]] * 4
            each = pa.StructArray.from_arrays([pa.array(c, f.type) for c, f in zip(flat, _MATCH)], fields=_MATCH)
            yield pa.ListArray.from_arrays(pa.array(np.cumsum([0, *map(len, found)]), pa.int32()), each)

    matches = docs.select(F.col(id_col).alias("doc_id"), scan(F.coalesce(F.col(text_col), F.lit(""))).alias("matches"))
    return matches.select("doc_id", F.array_sort(F.array_distinct("matches.license")).alias("licenses"),
                          F.coalesce(F.array_max("matches.coverage"), F.lit(0.0)).alias("coverage"), "matches")
