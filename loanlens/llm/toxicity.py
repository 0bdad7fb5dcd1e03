"""Toxicity by a weighted finite-state grammar over clauses.

Words become symbols: insult, threat, target (the addressee), negation, report
(speech of others) or plain. Small transducers each track one circumstance of
an insult or threat. They are composed into one machine that reads a clause
once and weighs what it matched: an insult aimed at someone counts more, a
negated or merely reported one less. The score of a document comes from its
matched clauses, not from isolated words.

Function words are listed below. Insults are learned as word stems from
labelled documents, so languages and coinages without a word list are covered.
"""

from __future__ import annotations

import re
from collections import Counter
from collections.abc import Iterator
from dataclasses import dataclass, field
from functools import reduce

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from ..workspace import written

#: Labelled documents of each class used for learning, chosen by a hash of their id.
SAMPLE = 8_000
THRESHOLD = 0.7
#: Lengths of the word beginnings that can be insult stems.
STEMS = range(3, 9)
#: Lower bound of a stem's log odds for toxic documents, and the share of toxic documents it must occur in.
STEM_ODDS, STEM_SHARE = 1.5, 0.005

#: Function words of English, German, French and Spanish, by symbol.
WORDS = {
    "target": "you your yourself he she they him her them du dich dir ihr euch dein deine sie tu te toi vous ton ta votre tú ti usted ustedes vosotros él ella",
    "negation": "not never no isn't aren't don't nicht kein keine nie niemals ne pas jamais aucun nunca jamás ningún",
    "report": "said says wrote called claimed quoted sagte sagt schrieb nannte dit disait écrit appelé dijo dice escribió llamó",
}
#: Verbs of threats with their present and future endings. Past forms mostly tell of what happened.
THREATS = (
    ("kill hurt destroy murder", " s ing"), ("strangl", "e es ing"), ("stab", " s bing"),
    ("töt erstech", "e est et en"), ("umbring", "e st t en"), ("verprügl verprügel", "e st t n"),
    ("tu frapp étrangl", "e es er ent erai eras era erons erez eront"),
    ("mat golpe", "o a as an ar aré arás ará arán"),
)
#: An attack is a threat whose target follows within two words.
SYMBOLS = ("plain", "insult", "threat", "attack", "target", "negation", "report")

WORD = re.compile(r"[^\W\d_]+(?:'[^\W\d_]+)?|[.!?;:\n]")


@dataclass(frozen=True)
class Transducer:
    """States with moves (state, symbol) -> (state, factor); absent moves stay and weigh 1."""

    moves: dict = field(default_factory=dict)

    def step(self, state, symbol: str):
        return self.moves.get((state, symbol), (state, 1.0))


def compose(a: Transducer, b: Transducer) -> Transducer:
    """One machine that runs both and multiplies their factors, over the states reachable from (0, 0)."""
    moves, seen, open_ = {}, {(0, 0)}, [(0, 0)]
    number = {(0, 0): 0}
    while open_:
        pair = open_.pop()
        for symbol in SYMBOLS:
            (s, x), (t, y) = a.step(pair[0], symbol), b.step(pair[1], symbol)
            if (s, t) not in seen:
                seen.add((s, t))
                number[s, t] = len(number)
                open_.append((s, t))
            moves[number[pair], symbol] = (number[s, t], x * y)
    return Transducer(moves)


MATCHES = ("insult", "threat", "attack")
#: The addressee was named earlier in the clause. A threat that names none counts little.
AIMED = Transducer({(0, "target"): (1, 1.0), (1, "insult"): (1, 1.5), (1, "threat"): (1, 1.0), (0, "threat"): (0, 0.2)})
#: A negation reaches over the next two words.
NEGATED = Transducer({(s, "negation"): (2, 1.0) for s in range(3)} | {(s, x): (s - 1, 0.5 if x in MATCHES else 1.0)
                     for s in (1, 2) for x in SYMBOLS if x != "negation"})
#: Reported speech holds for the rest of the clause.
REPORTED = Transducer({(0, "report"): (1, 1.0)} | {(1, x): (1, 0.5) for x in MATCHES})
GRAMMAR = reduce(compose, (AIMED, NEGATED, REPORTED))

FEATURES = "struct<total: double, strongest: double, clauses: double, words: double>"


class Reader:
    """Reads texts with the grammar; `stems` maps insult stems to their weights."""

    def __init__(self, stems: dict[str, float]):
        self.stems, self.kinds = stems, {}
        self.listed = {verb + ending: "threat" for verbs, endings in THREATS for verb in verbs.split() for ending in endings.split(" ")}
        self.listed |= {w: kind for kind, words in WORDS.items() for w in words.split()}
        self.threat = max(stems.values(), default=1.0)

    def kind(self, word: str) -> tuple[str, float]:
        """Symbol of a word, and the weight of an insult or threat."""
        if word in ".!?;:\n":
            return "end", 0.0
        if kind := self.listed.get(word):
            return kind, self.threat if kind == "threat" else 0.0
        weight = max((self.stems.get(word[:k], 0.0) for k in STEMS), default=0.0)
        return ("insult", weight) if weight else ("plain", 0.0)

    @staticmethod
    def _names_target(ahead: list[str]) -> bool:
        return "target" in ahead and "end" not in ahead[:ahead.index("target")]

    def read(self, text: str | None) -> tuple[float, float, float, float]:
        """Sum and maximum of the clause weights, matched clauses, and words of a text."""
        words = WORD.findall((text or "").lower())
        kinds = self.kinds
        if len(kinds) > 1_000_000:
            kinds.clear()
        for word in set(words).difference(kinds):
            kinds[word] = self.kind(word)
        symbols = [kinds[w] for w in words]
        clauses, at = [], [k for k, (_, weight) in enumerate(symbols) if weight]
        read_to = 0
        for k in at:
            if k < read_to:
                continue
            start = k
            while start > read_to and symbols[start - 1][0] != "end":
                start -= 1
            state, total = 0, 0.0
            for read_to in range(start, len(symbols)):
                symbol, weight = symbols[read_to]
                if symbol == "end":
                    break
                if symbol == "threat" and self._names_target([s for s, _ in symbols[read_to + 1:read_to + 3]]):
                    symbol = "attack"
                state, factor = GRAMMAR.step(state, symbol)
                total += weight * factor
            read_to += 1
            clauses.append(total)
        return sum(clauses), max(clauses, default=0.0), float(len(clauses)), float(len(words))


@dataclass
class Model:
    """Insult stems with weights, and the coefficients that turn clause features into a probability."""

    stems: dict[str, float]
    coefficients: list[float]

    @staticmethod
    def inputs(total, strongest, clauses, words) -> np.ndarray:
        total, strongest, clauses, words = (np.asarray(x, float) for x in (total, strongest, clauses, words))
        return np.stack([np.ones_like(total), np.log1p(total), np.log1p(strongest), np.log1p(clauses), np.log1p(words) / 10], axis=-1)

    def features(self, text: str, spark) -> Column:
        shared = spark.sparkContext.broadcast(self.stems)

        @F.arrow_udf(FEATURES)
        def read(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
            reader = Reader(shared.value)
            for texts in batches:
                found = np.array([reader.read(t.as_py()) for t in texts], float).reshape(-1, 4)
                yield pa.StructArray.from_arrays([pa.array(c) for c in found.T.copy()], ["total", "strongest", "clauses", "words"])

        return read(F.coalesce(F.col(text), F.lit("")))

    def score(self, text: str, spark) -> Column:
        """Probability that the text of column `text` is toxic."""
        shared = spark.sparkContext.broadcast((self.stems, np.array(self.coefficients)))

        @F.arrow_udf("double")
        def score(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
            stems, coefficients = shared.value
            reader = Reader(stems)
            for texts in batches:
                found = np.array([reader.read(t.as_py()) for t in texts], float).reshape(-1, 4)
                yield pa.array(1 / (1 + np.exp(-(Model.inputs(*found.T) @ coefficients))))

        return score(F.coalesce(F.col(text), F.lit("")))


def _stems_of(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    held: dict[int, Counter] = {0: Counter(), 1: Counter()}
    for batch in batches:
        for toxic, text in zip(*(c.to_pylist() for c in batch.columns)):
            words = set(WORD.findall((text or "").lower()))
            held[toxic].update({w[:k] for w in words for k in STEMS if len(w) >= k})
    for toxic, found in held.items():
        yield pa.RecordBatch.from_pydict({"stem": pa.array(list(found), pa.string()), "toxic": pa.array([toxic] * len(found), pa.int32()),
                                          "n": pa.array(list(found.values()), pa.int64())})


def _fit(x: np.ndarray, y: np.ndarray, weight: np.ndarray) -> list[float]:
    """Logistic regression by Newton steps with a small ridge, over the bounded sample's few features."""
    b, ridge = np.zeros(x.shape[1]), np.diag([1e-3] + [0.05] * (x.shape[1] - 1))
    for _ in range(50):
        p = 1 / (1 + np.exp(-np.clip(x @ b, -30, 30)))
        step = np.linalg.solve((x * (weight * p * (1 - p))[:, None]).T @ x + ridge, x.T @ (weight * (y - p)) - ridge @ b)
        b = b + np.clip(step, -5, 5)
        if abs(step).max() < 1e-6:
            break
    return b.tolist()


def learn(docs: DataFrame, labels: DataFrame, id_col: str = "doc_id", text_col: str = "text", label_col: str = "toxic", sample: int = SAMPLE) -> Model:
    """Learn insult stems and the score from labelled documents.

    Up to `sample` labels of each class are used, so their ids can be broadcast
    and their documents are picked where they are read. Copies of one text
    count once. Rows without a label of 0 or 1 are ignored; without any toxic
    or any other example the model scores every text 0.
    """
    sizes = {r.toxic: r.n for r in labels.groupBy(F.col(label_col).alias("toxic")).agg(F.count(F.lit(1)).alias("n")).filter("toxic IN (0, 1)").collect()}
    chosen = [labels.filter(F.col(label_col) == toxic).orderBy(F.xxhash64(id_col), id_col).limit(sample) for toxic in (0, 1)]
    chosen = chosen[0].unionByName(chosen[1]).select(F.col(id_col).alias("_id"), F.col(label_col).cast("int").alias("toxic"))
    known = docs.select(F.col(id_col).alias("doc"), F.col(text_col).alias("text"))
    texts = written(known.join(F.broadcast(chosen), F.col("doc") == F.col("_id")).select("toxic", "text")
                    .dropDuplicates(["toxic", "text"]), "labelled_texts")
    n = {r.toxic: r.n for r in texts.groupBy("toxic").agg(F.count(F.lit(1)).alias("n")).collect()}
    if len(n) < 2:
        return Model({}, [-30.0, 0.0, 0.0, 0.0, 0.0])

    counts = (texts.mapInArrow(_stems_of, "stem string, toxic int, n long").groupBy("stem")
              .agg(F.sum(F.when(F.col("toxic") == 1, F.col("n")).otherwise(0)).alias("a"), F.sum(F.when(F.col("toxic") == 0, F.col("n")).otherwise(0)).alias("b")))
    odds = F.log(F.col("a") / n[1]) - F.log((F.col("b") + 1) / n[0]) - 2 * F.sqrt(1 / F.col("a") + 1 / (F.col("b") + 1))
    found = counts.filter(F.col("a") >= max(3, STEM_SHARE * n[1])).withColumn("odds", odds).filter(F.col("odds") > STEM_ODDS)
    # squared, so that many doubtful stems weigh less than one certain insult
    model = Model({r.stem: r.odds**2 for r in found.select("stem", "odds").collect()}, [])

    rows = texts.select("toxic", model.features("text", docs.sparkSession).alias("f")).select("toxic", "f.*").toPandas()
    y = rows["toxic"].to_numpy(float)
    weight = np.where(y == 1, sizes[1] / n[1], sizes[0] / n[0])  # the classes as frequent as among all labels
    model.coefficients = _fit(Model.inputs(rows["total"], rows["strongest"], rows["clauses"], rows["words"]), y, weight)
    return model


def score_documents(docs: DataFrame, model: Model, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """One row per input row: doc_id, score (0 to 1, null texts count as empty), predicted (1 from THRESHOLD up)."""
    scored = docs.select(F.col(id_col).alias("doc_id"), model.score(text_col, docs.sparkSession).alias("score"))
    return scored.withColumn("predicted", (F.col("score") >= THRESHOLD).cast("int"))


def drop_toxic(docs: DataFrame, model: Model, text_col: str = "text") -> DataFrame:
    """The documents scored below THRESHOLD, with all their columns, filtered where they are read."""
    return docs.filter(model.score(text_col, docs.sparkSession) < THRESHOLD)
