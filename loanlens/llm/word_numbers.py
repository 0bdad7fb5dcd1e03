"""Words of many texts as numbers, so that whole chunks are counted and sorted at once."""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass
from itertools import pairwise

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc


LEAST_BYTES = 256


@dataclass
class Words:
    known: pa.StringArray  #: distinct words
    number: np.ndarray  #: each word's place in `known`
    text: np.ndarray  #: the text each word is in
    start: np.ndarray  #: where each word starts in the joined bytes of the texts


def byte_set(members: bytes) -> np.ndarray:
    found = np.zeros(256, bool)
    found[list(members)] = True
    return found


def chunks(texts: pa.Array, n_bytes: int) -> Iterator[tuple[int, int]]:
    """Cut the texts into runs of about `n_bytes`; a longer text is a run of its own or ends one.

    Each text counts as LEAST_BYTES more than it has, so short ones make no huge runs.
    """
    sizes = np.cumsum(pc.binary_length(texts).to_numpy(zero_copy_only=False) + LEAST_BYTES, dtype=np.int64)
    if len(texts):
        yield from pairwise([0, *(np.flatnonzero(np.diff(sizes // n_bytes)) + 1).tolist(), len(texts)])


def joined_bytes(texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """The bytes of all texts one after another, and where each text starts and the last one ends."""
    sizes = pc.binary_length(texts).to_numpy(zero_copy_only=False)
    return np.frombuffer(b"".join(texts.cast(pa.binary()).to_pylist()), np.uint8), np.concatenate([[0], np.cumsum(sizes, dtype=np.int64)])


def split_words(data: np.ndarray, ends: np.ndarray, between: np.ndarray) -> Words:
    """Split joined texts into words: the longest runs of bytes outside `between`, which has ASCII bytes only."""
    inside = ~between[data]
    first = inside.copy()
    first[1:] &= ~inside[:-1]
    of_texts = ends[:-1][np.diff(ends) > 0]
    first[of_texts] = inside[of_texts]
    start, letters = np.flatnonzero(first), data[inside]
    at = np.append(np.flatnonzero(first[inside]), len(letters)).astype(np.int64)
    coded = pa.Array.from_buffers(pa.large_string(), len(start), [None, pa.py_buffer(at), pa.py_buffer(letters)]).dictionary_encode()
    return Words(coded.dictionary.cast(pa.string()), coded.indices.to_numpy().astype(np.int64), np.searchsorted(ends, start, "right") - 1, start)
