import math
import random
import re
import zlib
from collections import Counter

import numpy as np
import pytest
from pyspark.sql import functions as F

from corpact.llm import language_model as lm
from tests.llm.frames import by_id, documents

WORD = re.compile(r"[^\x20\x09-\x0D]+")


def tokens(text: str | None) -> list[str]:
    return WORD.findall(re.sub("[A-Z]+", lambda m: m[0].lower(), text or "")) + ["\n"]


def held_out(doc_id: int) -> bool:
    return zlib.crc32(str(doc_id).encode()) % 7 == 2


def scored(spark, texts):
    return by_id(lm.scored_documents(documents(spark, texts), F.crc32(F.col("doc_id").cast("string")) % 7 == 2))


def made_up_texts(n: int) -> dict[int, str | None]:
    """Texts in two made-up languages, whose words only the context can foretell."""
    random.seed(3)
    tongues = [[f"{a}{b}{end}" for a in "bdfgklm" for b in "aeiou"] for end in ("n", "s")]
    texts: dict[int, str | None] = {i: " ".join(random.choices(tongues[i % 2], k=80)) for i in range(n)}
    return texts | {n: None, n + 1: "", n + 2: " \t\n", n + 3: "Never SEEN before " * 30, n + 4: texts[0]}


@pytest.mark.parametrize("frequent", [lm.FREQUENT, 20])
def test_counts_equal_the_rule(spark, monkeypatch, frequent):
    monkeypatch.setattr(lm, "FREQUENT", frequent)  # with 20, most words are joined
    texts = made_up_texts(120)
    counts = Counter(t for i, text in texts.items() if not held_out(i) for t in tokens(text))
    rows = scored(spark, texts)
    assert rows.keys() == texts.keys()
    for i, text in texts.items():
        own = tokens(text)
        base = sum(math.log10((counts[t] + 1) / (counts.total() + len(counts) + 1)) for t in own)
        assert (rows[i].held_out, rows[i].n_tokens, rows[i].train_tokens) == (held_out(i), len(own), counts.total())
        assert rows[i].n_known == sum(t in counts for t in own)
        assert rows[i].base_score == pytest.approx(base, abs=1e-9)
        assert rows[i].score < 0


def test_context_foretells_words_of_held_out_texts(spark):
    rows = [r for r in scored(spark, made_up_texts(900)).values() if r.held_out and r.n_known > 50]
    gain = sum(r.score - r.base_score for r in rows) / sum(r.n_tokens for r in rows)
    assert gain > 0.2  # knowing the language is worth log10(2), 0.3


def test_probabilities_add_up_to_one():
    model = lm.Parameters.initial(np.full(lm.UNITS, 1 / lm.UNITS))
    model.flat *= 3
    before, further, after, bias = (p.astype(np.float64) for p in model.parts)
    sums = model.log_sums()
    for near, far in ((0, 1), (lm.START, lm.START), (1000, 17)):
        assert np.exp((before[near] + further[far]) @ after.T + bias - sums[near, far]).sum() == pytest.approx(1, abs=1e-4)


def test_every_token_is_learned_from(spark):
    words = [f"word{i}" for i in range(300)]
    texts = documents(spark, {i: " ".join(words[i::3]) for i in range(3)}).withColumn("learn", F.lit(True))
    alphabet = lm.Alphabet(lm.frequent_words(lm.word_counts(texts)))
    shares = np.full(lm.UNITS, 1e-12)
    shares[-1] = 1  # all noise is drawn from this unit, so other biases move only where their word is an example
    start = lm.Parameters.initial(shares)
    after = lm.trained_once(texts, start, alphabet, shares, 1, 0)
    moved = after.parts[3] != start.parts[3]
    assert moved[: len(alphabet.own)].all() and len(alphabet.own) == len(words) + 1


def test_odd_rows(spark):
    docs = documents(spark, {1: "one two", 2: None}).withColumn("row", F.lit("clash"))
    docs = docs.union(docs).union(docs.withColumn("doc_id", F.lit(None).cast("long")))
    rows = lm.scored_documents(docs, F.col("doc_id") == 2).collect()
    assert sorted((r.doc_id or 0, r.n_tokens, r.held_out, r.train_tokens) for r in rows) == [
        (0, 1, False, 10), (0, 3, False, 10), (1, 3, False, 10), (1, 3, False, 10), (2, 1, True, 10), (2, 1, True, 10)
    ]
    assert lm.scored_documents(documents(spark, []), F.lit(False)).count() == 0
    alone = lm.scored_documents(documents(spark, {1: "word"}), F.lit(True)).first()
    assert (alone.n_known, alone.train_tokens, alone.base_score) == (0, 0, 0)
