import random

import numpy as np
from pyspark.sql import functions as F

from corpact.llm.language import BLOCK, FEW_EXAMPLES, language_report, learn, ngram_counts
from tests.llm.frames import by_id, documents

SYLLABLES = {"en": ["the", "ing", "er", "wh", "and "], "de": ["sch", "ung", "ei", "ü", "der "], "xx": ["qo", "zz", "ya", "ø", "ba "]}


def prose(rng, lang):
    return " ".join("".join(rng.choices(SYLLABLES[lang], k=3)) for _ in range(rng.randrange(3, 40)))


def test_held_out_accuracy(spark):
    rng = random.Random(6)
    langs = [rng.choice(["en", "en", "en", "de", "xx"]) for _ in range(400)]
    texts = [prose(rng, lang) for lang in langs]
    texts[5], texts[6], texts[7] = None, "", "12 !! 34"
    given = [None if i % 9 == 0 or i % 4 == 2 else lang for i, lang in enumerate(langs)]
    rows = by_id(language_report(documents(spark, texts, given), F.col("doc_id") % 4 == 2))
    assert all(rows[i][2:] == ("und", 0.0) for i in (5, 6, 7))
    held = [i for i, r in rows.items() if r.held_out and i not in (5, 6, 7)]
    assert sum(rows[i].lang_pred == langs[i] for i in held) >= 0.97 * len(held)
    assert all(0 < rows[i].score <= 1 for i in held)


def test_nothing_to_learn_from(spark):
    rows = by_id(language_report(documents(spark, ["some words"], [None]), F.lit(False)))
    assert rows[0][2:] == ("und", 0.0)
    assert language_report(documents(spark, []), F.lit(False)).count() == 0


def test_long_texts_count_whole():
    text = "abcé" * (BLOCK // 2)
    assert ngram_counts(text).sum() == 3 * len(text) - 3


def test_few_examples_are_calibrated():
    rng = random.Random(8)

    def example(lang):
        counts = ngram_counts(prose(rng, lang))
        at = np.flatnonzero(counts)
        return lang, at, counts[at]

    model = learn([example(lang) for lang in ["en", "de", "xx"] * (FEW_EXAMPLES // 3)])
    fresh = [example(lang) for lang in ["en", "de", "xx"] * 40]

    def loss(temperature):
        model.temperature = temperature
        return -np.mean([np.log(model.probabilities(at, counts)[model.languages.index(lang)]) for lang, at, counts in fresh])

    assert model.temperature != 1
    assert loss(model.temperature) < loss(1.0)


def test_one_example():
    model = learn([("en", np.array([3]), np.array([2]))])
    assert model.probabilities(np.array([3]), np.array([1])).tolist() == [1.0]
