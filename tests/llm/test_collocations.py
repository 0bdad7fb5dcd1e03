"""Collocations against a plain recount of every phrase."""

from __future__ import annotations

import random
import re
from collections import Counter

from loanlens.llm import collocations


def recount(rows: list[tuple], min_count: int, top: int) -> list[tuple]:
    """lang, rank, phrase, a, l, r, n and score by counting every phrase of every piece."""
    counts: dict[str, Counter] = {}
    sizes: Counter = Counter()
    for text, lang in rows:
        lang = lang or "und"
        text = re.sub("[A-Z]", lambda m: m[0].lower(), text or "")
        for piece in re.split(r"[.,;:!?\x0A-\x0D]", text):
            words = re.findall(r"[^\x20\x09]+", piece)
            sizes[lang] += len(words)
            for size in range(1, 5):
                counts.setdefault(lang, Counter()).update(tuple(words[i:i + size]) for i in range(len(words) - size + 1))
    found = []
    for lang, of in counts.items():
        frequent = {p: n for p, n in of.items() if len(p) > 1 and n >= min_count}
        scored = []
        for p, a in frequent.items():
            inside = lambda q: any(q[i:i + len(p)] == p for i in range(len(q) - len(p) + 1))
            if any(len(q) > len(p) and 100 * n >= 80 * a and inside(q) for q, n in frequent.items()):
                continue
            score, _, l, r = min((2000000 * a // (of[p[:k]] + of[p[k:]]), k, of[p[:k]], of[p[k:]]) for k in range(1, len(p)))
            scored.append((-score, -a, " ".join(p).encode(), l, r))
        for rank, (score, a, phrase, l, r) in enumerate(sorted(scored)[:top], 1):
            found.append((lang, rank, phrase.decode(), -a, l, r, sizes[lang], -score))
    return sorted(found)


def corpus() -> list[tuple]:
    rng = random.Random(11)
    words = ["New", "york", "stock", "exchange", "é", "the", "of", "a", "ß1", " x", "𝛼"]
    rows = [(None, "en"), ("", None), (" \t ", "en"), ("a " * 3000, "en"), ("only, pieces! of; one: word? each.", "de")]
    for n in range(400):
        parts = [rng.choice(["new york stock exchange", "of the", *words]) + rng.choice([" ", " ", "  ", "\t", ", ", "\n"]) for _ in range(rng.randint(1, 60))]
        rows.append(("".join(parts), rng.choice(["en", "en", "fr", None])))
    return rows + rows[5:40]


def test_equals_a_recount_of_every_phrase(spark):
    rows = corpus()
    docs = spark.createDataFrame([(t, l, "clash", 1) for t, l in rows], "text string, lang string, prefix string, n int").repartition(7)
    for top in (7, 2000):
        found = sorted(tuple(r) for r in collocations.collocations(docs, top=top).collect())
        assert found == recount(rows, collocations.MIN_COUNT, top)
    assert found


def test_small_chunks_and_a_full_pair_map_change_nothing(spark, monkeypatch):
    rows = corpus()
    docs = spark.createDataFrame(rows, "text string, lang string")
    monkeypatch.setattr(collocations, "_pair_bits", lambda pairs: collocations.np.full(collocations.PAIR_BITS >> 3, 255, "uint8"))
    monkeypatch.setattr(collocations, "CHUNK_BYTES", 100)
    assert sorted(tuple(r) for r in collocations.collocations(docs).collect()) == recount(rows, collocations.MIN_COUNT, 2000)


def test_no_phrases(spark):
    assert collocations.collocations(spark.createDataFrame([], "text string, lang string")).count() == 0
    assert collocations.collocations(spark.createDataFrame([(None, None), ("rare words", "en")], "text string, lang string")).count() == 0
