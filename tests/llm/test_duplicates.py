"""Exact and near deduplication against brute force on small, odd corpora."""

from __future__ import annotations

import random

import pytest
import xxhash

from loanlens.llm import exact_dedup, simhash
from loanlens.llm.components import connected_components

SCHEMA = "doc_id long, text string, kept string, fp string"


def corpus() -> list[tuple]:
    """Made-up texts with exact copies, near copies, empty ones and nulls."""
    rng = random.Random(5)
    words = [f"w{n}" for n in range(400)]
    texts = [None, "", " \t\n", "One", "ONE", "one", "a b c", "Ünï code", "a" * 5000]
    for _ in range(12):
        base = [rng.choice(words) for _ in range(rng.randint(60, 400))]
        for _ in range(rng.randint(1, 25)):
            copy = list(base)
            for _ in range(rng.randint(0, 2)):
                copy[rng.randrange(len(copy))] = rng.choice(words)
            texts.append(" ".join(copy))
    texts += texts[-3:] * 40
    rng.shuffle(texts)
    return [(n * 3, t, "clash", None) for n, t in enumerate(texts)]


@pytest.fixture(scope="module")
def docs(spark):
    return spark.createDataFrame(corpus(), SCHEMA).repartition(5)


def test_exact_groups_match_a_dictionary(docs):
    by_text: dict = {}
    for n, t, *_ in corpus():
        by_text.setdefault(t or "", []).append(n)
    for support in (0.001, 0.1):
        rows = exact_dedup.exact_duplicates(docs, support=support).collect()
        assert len(rows) == docs.count()
        want = {n: (max(g), len(g)) for g in by_text.values() for n in g}
        assert {r.doc_id: (r.keep_id, r.group_size) for r in rows} == want
        assert {r.doc_id for r in rows if r.kept} == {max(g) for g in by_text.values()}


def test_exact_keeps_one_of_rows_repeating_id_and_text(spark):
    rows = [(1, "x"), (1, "x"), (1, "y"), (None, "x"), (None, "z")]
    docs = spark.createDataFrame(rows, "doc_id long, text string")
    assert exact_dedup.exact_duplicates(docs).filter("kept").count() == 3
    kept = exact_dedup.drop_exact_duplicates(docs)
    assert kept.columns == docs.columns
    assert sorted(map(tuple, kept.collect()), key=str) == [(1, "x"), (1, "y"), (None, "z")]


def plain_fingerprint(text: str | None) -> int:
    """The definition, bit by bit."""
    words = (text or "").encode().lower().split()
    grams = [b" ".join(words[i:i + 4]) for i in range(max(1, len(words) - 3))] if words else []
    hashes = [xxhash.xxh64_intdigest(g, 42) for g in grams]
    return sum(1 << b for b in range(64) if sum(h >> b & 1 for h in hashes) * 2 > len(hashes))


def smallest_reachable(prints: dict[int, int], radius: int) -> dict[int, int]:
    label = {n: n for n in prints}
    changed = True
    while changed:
        changed = False
        for a in prints:
            for b in prints:
                if (prints[a] ^ prints[b]).bit_count() <= radius and label[b] < label[a]:
                    label[a], changed = label[b], True
    return label


def test_near_groups_match_all_pairs(docs):
    prints = {n: plain_fingerprint(t) for n, t, *_ in corpus()}
    rows = simhash.near_duplicates(docs).collect()
    assert {r.doc_id: int(r.fingerprint, 16) for r in rows} == prints
    assert all(len(r.fingerprint) == 16 for r in rows)
    assert {r.doc_id: r.component_id for r in rows} == smallest_reachable(prints, 4)
    kept = simhash.drop_near_duplicates(docs)
    assert kept.columns == docs.columns
    assert {r.doc_id for r in kept.collect()} == {r.component_id for r in rows}


@pytest.mark.parametrize("block", [8192, 7])
def test_near_links_find_planted_neighbours_in_split_buckets(spark, block):
    rng = random.Random(9)
    prints = {}
    for centre in (rng.getrandbits(64) for _ in range(30)):
        for _ in range(rng.choice([1, 3, 90])):
            value = centre
            for b in rng.sample(range(64), rng.randint(0, 5)):
                value ^= 1 << b
            prints.setdefault(value, len(prints))
    rows = [(n, v - (1 << 64) if v >> 63 else v) for v, n in prints.items()]
    links = simhash.near_links(spark.createDataFrame(rows, "node long, fp long"), 4, block)
    found = {n: n for n in prints.values()} | {r.node: r.component for r in connected_components(links).collect()}
    assert found == smallest_reachable({n: v for v, n in prints.items()}, 4)


def test_empty_tables(spark):
    none = spark.createDataFrame([], SCHEMA)
    assert exact_dedup.exact_duplicates(none).count() == 0
    assert exact_dedup.drop_exact_duplicates(none).count() == 0
    assert simhash.near_duplicates(none).count() == 0
    assert simhash.drop_near_duplicates(none).count() == 0
