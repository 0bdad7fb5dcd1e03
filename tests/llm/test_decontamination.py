"""Benchmark matches against a direct search for every window."""

from __future__ import annotations

import random
import re
import tracemalloc

import numpy as np
import pytest

from loanlens.llm import decontamination


def tables() -> tuple[list, list]:
    """Made-up benchmark items and documents, some quoting them in whole or part."""
    rng = random.Random(3)
    vocabulary = [f"t{n}" for n in range(60)] + ["é", "the"]
    text = lambda n: " ".join(rng.choice(vocabulary) for _ in range(n))
    items = [(n, text(rng.choice([14, 20, 40]))) for n in range(12)]
    items += [(100, items[0][1]), (101, "Short item, here"), (102, "zebra"), (103, ""), (104, None), (105, "??"), (106, text(13))]
    docs = [None, "", "...", "zebra", "a ZEBRA crosses", "short-ITEM here. Short item", items[6][1], "short item", "the " * 30]
    for _ in range(60):
        parts = [text(rng.choice([0, 5, 300]))]
        for _ in range(rng.randint(0, 3)):
            words = rng.choice(items[:12])[1].split()
            a = rng.randint(0, 6)
            parts += [", ".join(words[a:a + rng.choice([12, 13, 14, 50])]).upper(), text(rng.choice([0, 1, 80]))]
        docs.append(" ".join(parts))
    return items, list(enumerate(docs))


def expected(items, docs):
    split = lambda t: re.findall(r"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+", re.sub("[A-Z]", lambda m: m[0].lower(), t or ""))
    found = {}
    for n, text in docs:
        words, hit, names = split(text), set(), set()
        for item, passage in items:
            p = split(passage)
            size = min(13, len(p))
            for a in range(len(p) - size + 1 if p else 0):
                for b in range(len(words) - size + 1):
                    if words[b:b + size] == p[a:a + size]:
                        hit.update(range(b, b + size))
                        names.add(str(item))
        found[n] = (len(words), len(hit), sorted(names), bool(hit) and 20 * len(hit) >= len(words))
    return found


@pytest.mark.parametrize("slice_bytes", [1 << 20, 300])
def test_every_window_is_found(spark, slice_bytes):
    items, docs = tables()
    benchmark = spark.createDataFrame(items, "item_id long, text string")
    frame = spark.createDataFrame([(n, t, 7) for n, t in docs], "doc_id long, text string, spans int").repartition(3)
    rows = decontamination.contamination(frame, benchmark, slice_bytes=slice_bytes).collect()
    want = expected(items, docs)
    assert {r.doc_id: (r.n_words, r.n_hit, r["items"], r.contaminated) for r in rows} == want
    assert any(w[3] for w in want.values()) and not all(w[3] for w in want.values())
    for r in rows:
        assert r.longest_match == max([s.words for s in r.spans], default=0)
    kept = decontamination.drop_contaminated(frame, benchmark, slice_bytes=slice_bytes)
    assert kept.columns == frame.columns
    assert {r.doc_id for r in kept.collect()} == {n for n, w in want.items() if not w[3]}


def test_empty_tables(spark):
    docs = spark.createDataFrame([(1, "a b")], "doc_id long, text string")
    none = spark.createDataFrame([], "item_id long, text string")
    assert [(r.n_hit, r.contaminated) for r in decontamination.contamination(docs, none).collect()] == [(0, False)]
    assert decontamination.contamination(docs.limit(0), none).count() == 0


def test_one_word_repeated_is_matched_in_bounded_memory():
    benchmark = decontamination.Benchmark([("1", b"the " * 300), ("2", b"a b " * 20)])
    benchmark.prepare()
    tracemalloc.start()
    n_words, _, spans = benchmark.match([b"the " * 100_000, b"b a " * 50])
    peak = tracemalloc.get_traced_memory()[1]
    tracemalloc.stop()
    assert peak < 300 << 20  # all pairs of windows would take gigabytes
    assert n_words.tolist() == [100_000, 100]
    for text, size, longest in ((0, 100_000, 300), (1, 100, 40)):
        mine = spans["text"] == text
        covered = np.zeros(size, bool)
        for at, words in zip(spans["at"][mine], spans["words"][mine]):
            covered[at:at + words] = True
        assert covered.all() and spans["words"][mine].max() == longest
