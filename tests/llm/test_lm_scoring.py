"""The byte model is a probability, beats single-word counts, and the counts are exact."""

from __future__ import annotations

import random
from collections import Counter
from math import log10

import pytest
from pyspark.sql import functions as F

from loanlens.llm import byte_model, lm_scoring


def texts() -> list:
    rng = random.Random(11)
    syllables = ["ta", "ri", "mo", "shen", "ku", "é", "lo"]
    word = lambda some: "".join(rng.choice(some) for _ in range(rng.choice([1, 2, 3, 4])))
    docs = [" ".join(word(syllables[k % 2::2]) for _ in range(rng.randint(1, 200))) for k in range(80)]
    return [None, "", "  \n", "Ta TA ta", "x" * 3000, *docs]


class Plain:
    """Prediction by partial matching with dictionaries: contexts of every length, escape and exclusion."""

    def __init__(self, training: list[bytes], order: int):
        self.after: dict[bytes, Counter] = {}
        for text in training:
            spelled = b" " * order + text
            for at in range(order, len(spelled)):
                for k in range(order + 1):
                    self.after.setdefault(spelled[at - k:at], Counter())[spelled[at]] += 1

    def of(self, context: bytes, byte: int) -> float:
        seen = self.after.get(context, {})
        shorter = lambda b: self.of(context[1:], b) if context else 1 / 256
        if not seen:
            return shorter(byte)
        total = sum(seen.values())
        if byte in seen:
            return (seen[byte] - 0.5) / total
        return 0.5 * len(seen) / total * shorter(byte) / (1 - sum(map(shorter, seen)))

    def log(self, text: bytes) -> float:
        spelled = b" " * byte_model.ORDER + text
        return sum(log10(self.of(spelled[k - byte_model.ORDER:k], spelled[k])) for k in range(byte_model.ORDER, len(spelled)))


def stream(text: str | None) -> bytes:
    return b"".join(w.encode() + b" " for w in (text or "").lower().split()) + b" "


def test_probabilities_sum_to_one():
    model = Plain([stream("ab abc b ba"), stream("abba cab"), stream("")], byte_model.ORDER)
    for context in (b"     ", b"    a", b"ab ab", b"zzzzz", b"c cab"):
        assert sum(model.of(context, b) for b in range(256)) == pytest.approx(1)


@pytest.mark.parametrize("common", [0, 50, 1 << 20])
def test_scores_equal_those_of_a_plain_model(spark, monkeypatch, common):
    """However many grams are broadcast, every context and language counts in full."""
    monkeypatch.setattr(lm_scoring, "COMMON_GRAMS", common)
    monkeypatch.setattr(byte_model, "BLOCK_ROWS", 100)
    rows = [(n, t, ["xx", "yy", None][n % 3]) for n, t in enumerate(texts()[:40])]
    docs = spark.createDataFrame(rows, "doc_id long, text string, lang string").repartition(3)
    found = {r.doc_id: r.score for r in lm_scoring.score_documents(docs, F.col("doc_id") % 5 == 0).collect()}
    learned = [(t, lang) for n, t, lang in rows if n % 5]
    models = [(Plain([stream(t) for t, of in learned if of == lang], byte_model.ORDER), sum(of == lang for _, of in learned) / len(learned))
              for lang in ("xx", "yy", None)]
    for n, text, _ in rows:
        logs = [log10(share) + model.log(stream(text)) for model, share in models]
        assert found[n] == pytest.approx(max(logs) + log10(sum(10 ** (x - max(logs)) for x in logs)), rel=1e-5), n


def test_word_order_matters(spark):
    docs = spark.createDataFrame([(n, "the old cat sat on the mat") for n in range(9)] + [(10, "the old cat sat on the mat"), (11, "mat the on sat cat old the")], "doc_id long, text string")
    found = {r.doc_id: r.score for r in lm_scoring.score_documents(docs, F.col("doc_id") >= 10, lang_col=None).collect()}
    assert found[10] > found[11] + 1


def test_counts_and_scores(spark, monkeypatch):
    monkeypatch.setattr(lm_scoring, "COMMON_WORDS", 20)
    rows = [(n, t, [None, "xx", "yy"][n % 2 + (n > 9)]) for n, t in enumerate(texts())]
    docs = spark.createDataFrame(rows, "doc_id long, text string, lang string").withColumn("score", F.lit("clash")).repartition(4)
    found = {r.doc_id: r for r in lm_scoring.score_documents(docs, F.col("doc_id") % 5 == 0).collect()}
    split = {n: (t or "").lower().split() + [None] for n, t, _ in rows}
    seen = Counter(w for n, words in split.items() if n % 5 for w in words)
    total = sum(seen.values())
    assert len(found) == len(rows)
    for n, words in split.items():
        r = found[n]
        assert (r.held_out, r.n_tokens, r.train_tokens) == (n % 5 == 0, len(words), total)
        assert r.n_known == sum(w in seen for w in words)
        assert r.base_score == pytest.approx(sum(log10((seen[w] + 0.1) / (total + 0.1 * (len(seen) + 1))) for w in words))
        assert r.score < 0
    held = [r for r in found.values() if r.held_out and r.n_tokens > 50]
    assert sum(r.score for r in held) > sum(r.base_score for r in held)


def test_empty_tables(spark):
    docs = spark.createDataFrame([(1, "a b")], "doc_id long, text string")
    assert lm_scoring.score_documents(docs.limit(0), F.lit(False), lang_col=None).count() == 0
    unlearned = lm_scoring.score_documents(docs, F.lit(True), lang_col=None).first()
    assert (unlearned.n_known, unlearned.train_tokens) == (0, 0)
    assert unlearned.score == pytest.approx(-5 * log10(256))
