"""Identify languages with sparse multinomial logistic regression on character n-grams.

Features are TF-IDF weights of hashed n-grams of one to three characters.
Weights are learned one document at a time by follow-the-regularised-leader with
elastic-net penalties, which leaves most of them zero, and probabilities are
then calibrated with a temperature on documents kept out of that learning.
Learning uses a bounded sample of each language; every document is scored whole.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

FEATURES = 1 << 15
ORDERS = (1, 2, 3)
BLOCK = 1 << 20
#: Documents of each language that learning uses, about; all if there are fewer.
SAMPLE_PER_LANGUAGE = 1_200
#: Below so many examples, each is used both to learn and to calibrate.
FEW_EXAMPLES = 50
UNDETERMINED = "und"


def ngram_counts(text: str | None) -> np.ndarray:
    """How often each hashed n-gram stands in a whole text, in lower case."""
    counts = np.zeros(FEATURES, dtype=np.int64)
    text = text or ""
    for at in range(0, len(text), BLOCK):
        letters = np.frombuffer(text[at : at + BLOCK + max(ORDERS) - 1].lower().encode("utf-32-le"), np.uint32)
        grams = np.zeros(len(letters), dtype=np.uint32)
        for n in range(1, max(ORDERS) + 1):
            grams = grams[: len(letters) - n + 1] * np.uint32(0x01000193) + letters[n - 1 :] * np.uint32(0x9E3779B1)
            own = grams[:BLOCK]  # those that start in this block
            if n in ORDERS:
                counts += np.bincount((own ^ own >> np.uint32(15)) & np.uint32(FEATURES - 1), minlength=FEATURES)
    return counts


@dataclass
class LanguageModel:
    languages: list[str]
    idf: np.ndarray
    weights: np.ndarray
    temperature: float = 1.0

    def features(self, at: np.ndarray, counts: np.ndarray) -> np.ndarray:
        """TF-IDF weights of unit length for the n-grams at ``at``."""
        x = counts * self.idf[at]
        return x / (np.sqrt(x @ x) or 1.0)

    def probabilities(self, at: np.ndarray, counts: np.ndarray) -> np.ndarray:
        return softmax(self.features(at, counts) @ self.weights[at] / self.temperature)


def softmax(scores: np.ndarray) -> np.ndarray:
    raised = np.exp(scores - scores.max())
    return raised / raised.sum()


def learn(examples: list[tuple[str, np.ndarray, np.ndarray]], epochs: int = 3, rate: float = 2.0, l1: float = 0.02, l2: float = 0.01) -> LanguageModel:
    """Fit a model to (language, n-gram positions, counts); every fifth example calibrates it.

    Fewer than ``FEW_EXAMPLES`` are all learned from, and calibrate by
    cross-validation: each fifth is scored by a model of the others.
    """
    languages = sorted({e[0] for e in examples})
    seen = np.zeros(FEATURES)
    for _, at, _ in examples:
        seen[at] += 1
    idf = np.log((1 + len(examples)) / (1 + seen)) + 1
    truth = {name: row for name, row in zip(languages, np.eye(len(languages)), strict=True)}

    def fitted(learned: list[tuple[str, np.ndarray, np.ndarray]]) -> LanguageModel:
        model = LanguageModel(languages, idf, np.zeros((FEATURES, len(languages))))
        leaders, squares = np.zeros_like(model.weights), np.zeros_like(model.weights)
        rng = np.random.default_rng(0)
        for _ in range(epochs):
            for i in rng.permutation(len(learned)):
                name, at, counts = learned[i]
                x, w = model.features(at, counts), model.weights[at]
                slope = np.outer(x, softmax(x @ w) - truth[name])
                grown = squares[at] + slope**2
                leaders[at] += slope - (np.sqrt(grown) - np.sqrt(squares[at])) / rate * w
                squares[at] = grown
                z = leaders[at]
                model.weights[at] = -np.sign(z) * np.maximum(np.abs(z) - l1, 0) / ((1 + np.sqrt(grown)) / rate + l2)
        return model

    few, scores = len(examples) < FEW_EXAMPLES, []
    for fold in range(5 if few else 1):
        model = fitted([e for i, e in enumerate(examples) if i % 5 != fold])
        scores += [(model.features(at, counts) @ model.weights[at], languages.index(name)) for name, at, counts in examples[fold::5]]
    if few:
        model = fitted(examples)
    loss = lambda t: -sum(np.log(max(softmax(s / t)[k], 1e-12)) for s, k in scores)
    model.temperature = min(np.geomspace(0.05, 5, 60), key=loss)
    return model


def train_language_model(docs: DataFrame, per_language: int = SAMPLE_PER_LANGUAGE) -> LanguageModel | None:
    """Learn from ``docs`` (doc_id, text, lang); rows without text or lang are left out. None if none are left.

    Languages with more documents than ``per_language`` are sampled by a hash of
    doc_id, so that about so many reach the driver, as n-gram counts.
    """
    labelled = docs.filter("text is not null and lang is not null").select("doc_id", "text", "lang")
    sizes = {r["lang"]: r["count"] for r in labelled.groupBy("lang").count().collect()}
    if not sizes:
        return None
    share = F.create_map(*(F.lit(x) for name, n in sizes.items() for x in (name, min(1.0, per_language / n))))
    chance = F.pmod(F.xxhash64(F.col("doc_id").cast("string"), F.lit("sample")), F.lit(1_000_003)) / 1_000_003
    schema = "doc_id string, lang string, positions binary, counts binary"

    def counted(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            grams = [ngram_counts(t.as_py()) for t in batch.column(1)]
            at = [np.flatnonzero(g).astype(np.int32) for g in grams]
            parts = [pa.array([a.tobytes() for a in at], pa.binary()), pa.array([g[a].tobytes() for g, a in zip(grams, at, strict=True)], pa.binary())]
            yield pa.RecordBatch.from_arrays([batch.column(0), batch.column(2), *parts], ["doc_id", "lang", "positions", "counts"])

    sample = labelled.filter(chance < share[F.col("lang")]).withColumn("doc_id", F.col("doc_id").cast("string")).mapInArrow(counted, schema)
    rows = sorted(sample.collect(), key=lambda r: (r.doc_id, r.lang))
    examples = [(r.lang, np.frombuffer(r.positions, np.int32), np.frombuffer(r.counts, np.int64)) for r in rows if r.positions]
    return learn(examples) if examples else None


def with_language(docs: DataFrame, model: LanguageModel | None, into: str = "lang_pred", score: str = "score") -> DataFrame:
    """Add the most likely language of each whole text and its probability.

    Null texts and those without a letter are ``und`` with score 0, as is
    everything if there is no model.
    """
    if model is None:
        return docs.withColumns({into: F.lit(UNDETERMINED), score: F.lit(0.0)})
    shared = docs.sparkSession.sparkContext.broadcast(model)

    @F.arrow_udf("struct<name: string, score: double>")
    def predicted(texts: pa.Array) -> pa.Array:
        known = shared.value
        names, scores = [], []
        for text in texts:
            counts = ngram_counts(text.as_py())
            at = np.flatnonzero(counts)
            p = known.probabilities(at, counts[at])
            names.append(known.languages[int(p.argmax())])
            scores.append(float(p.max()))
        return pa.StructArray.from_arrays([pa.array(names, pa.string()), pa.array(scores, pa.float64())], ["name", "score"])

    lettered = F.coalesce(F.col("text").rlike(r"\p{L}"), F.lit(False))
    found = docs.withColumn("_found", predicted("text"))
    return found.withColumns(
        {into: F.when(lettered, F.col("_found.name")).otherwise(UNDETERMINED), score: F.when(lettered, F.col("_found.score")).otherwise(0.0)}
    ).drop("_found")


def language_report(docs: DataFrame, held_out: Column) -> DataFrame:
    """Learn from the documents that aren't ``held_out`` and predict every document's language."""
    docs = docs.select("doc_id", "text", "lang", held_out.alias("held_out"))
    model = train_language_model(docs.filter(~F.col("held_out")))
    return with_language(docs.drop("lang"), model).select("doc_id", "held_out", "lang_pred", "score")
