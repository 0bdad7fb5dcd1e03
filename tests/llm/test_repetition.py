"""Quality measures against plain recomputation, and the suffix array against sorted suffixes."""

from __future__ import annotations

import random
import re

import numpy as np
from hypothesis import given, settings
from hypothesis import strategies as st

from loanlens.llm import repetition


def plain(text: str | None) -> tuple:
    """The measures by comparing all pairs of places."""
    text = text or ""
    words = re.findall(r"[^\x20\x09-\x0D]+", text)
    n = len(words)

    def repeat(i: int) -> int:
        best = 0
        for j in range(n):
            k = 0
            while j != i and max(i, j) + k < n and words[i + k] == words[j + k]:
                k += 1
            best = max(best, k)
        return best

    longest = [repeat(i) for i in range(n)]
    inside = lambda least, size: {i + k for i in range(n) if longest[i] >= least for k in range(size or longest[i])}
    seen, copies = set(), 0
    for line in text.split("\n"):
        if re.search(r"[^\x20\x09-\x0D]", line):
            copies += line in seen
            seen.add(line)
    in_windows = len(inside(3, 3))
    passages = inside(repetition.MIN_REPEAT, 0)
    starts = sorted(i for i in passages if i - 1 not in passages)
    spans = [(s, next(e for e in range(s, n + 1) if e not in passages) - s) for s in starts]
    return (n, sum(map(len, words)), len(re.findall(r"[#*$%&|<>]", text)), copies, in_windows, len(passages), max(longest, default=0), spans,
            n < 50 or 100 * in_windows > 50 * n)


def texts() -> list[str | None]:
    rng = random.Random(5)
    passage = " ".join(rng.choice("abcdefgh") + rng.choice("xyzé") for _ in range(12))
    made = [None, "", " \n\t ", "one", "# a|b <c>\n# a|b <c>\n\n \n", "é ß \x0b\x1c𝛼\r\n" * 3, "same " * 120, passage + " x " + passage]
    for n in range(60):
        words = [rng.choice("abcdefghijklmnop") + rng.choice("aeiou") + rng.choice("xyz") for _ in range(rng.randint(40, 90))]
        for _ in range(n % 4):
            words.insert(rng.randrange(len(words)), passage)
        made.append("".join(w + rng.choice(["  ", " ", " ", "\n"]) for w in words))
    return made + made[:12]


def test_equals_plain_recomputation(spark, monkeypatch):
    rows = [(n, t, 5) for n, t in enumerate(texts())]
    docs = spark.createDataFrame(rows, "doc_id long, text string, n_words int")
    for chunk in (repetition.CHUNK_BYTES, 200):
        monkeypatch.setattr(repetition, "CHUNK_BYTES", chunk)
        found = {r.doc_id: r for r in repetition.judge(docs).collect()}
        assert len(found) == len(rows)
        for n, text, _ in rows:
            r = found[n]
            spans = [(s.at, s.words) for s in r.repeats]
            assert (r.n_words, r.word_chars, r.n_symbols, r.n_dup_lines, r.n_repeat_words, r.covered_words, r.longest_repeat, spans, r.base_failed) == plain(text)
            assert r.kept == (not r.base_failed and r.covered_words * 10 <= r.n_words * 3 and r.longest_repeat <= repetition.MAX_REPEAT)
    assert {r.kept for r in found.values() if not r.base_failed} == {True, False}
    assert repetition.judge(docs.limit(0)).count() == 0


def test_a_long_text_of_one_word():
    number, text = np.zeros(200_000, np.int64), np.zeros(200_000, np.int64)
    assert repetition.longest_repeats(number, text).max() == 199_999


@settings(max_examples=200, deadline=None)
@given(st.lists(st.tuples(st.integers(0, 2), st.integers(0, 2)), max_size=40))
def test_suffixes_are_sorted(pairs):
    text = np.array(sorted(t for t, _ in pairs), np.int64)
    number = np.array([w for _, w in pairs], np.int64)
    suffixes, shared = repetition.sorted_suffixes(number, text)
    end = (9, 9)
    spelled = [[*zip(text[i:].tolist(), number[i:].tolist()), end] for i in range(len(text))]
    assert sorted(range(len(text)), key=spelled.__getitem__) == suffixes.tolist()
    for k, (i, j) in enumerate(zip(suffixes[:-1], suffixes[1:])):
        same = 0
        while spelled[i][same] == spelled[j][same] != end:
            same += 1
        assert shared[k] == same
