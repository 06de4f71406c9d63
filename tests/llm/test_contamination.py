import random

import pytest

from corpact.llm import contamination
from corpact.llm.contamination import BenchmarkIndex, benchmark_leaks, without_benchmark_leaks
from tests.llm.frames import documents

COMMON = ["the", "of", "and", "to", "in"]


def sentences(rng, n):
    word = lambda: rng.choice(COMMON) if rng.random() < 0.4 else "".join(rng.choices("abcdefgh", k=rng.randrange(2, 5)))
    return ". ".join(" ".join(word() for _ in range(rng.randrange(4, 14))) for _ in range(n)) + "."


def test_search_equals_scoring_all_items():
    rng = random.Random(3)
    index = BenchmarkIndex([(i, sentences(rng, 2)) for i in range(700)], threshold=0.35)
    names = list(index.numbers.values())
    for _ in range(60):
        words = set(rng.sample(names, 60)) | {index.numbers[w] for w in COMMON}
        scores: dict = {}
        for w in words:
            for item, score in zip(*index.postings[w][:2], strict=True):
                scores[item] = scores.get(item, 0) + score
        found = dict(index.search(list(words)))
        assert set(found) == {i for i, s in scores.items() if s >= 0.35}
        assert all(found[i] == pytest.approx(scores[i]) for i in found)


def test_finds_leaks_and_only_those(spark, monkeypatch):
    monkeypatch.setattr(contamination, "ITEMS_PER_PASS", 30)
    rng = random.Random(9)
    items = {i: sentences(rng, rng.randrange(1, 4)) for i in range(80)} | {90: None, 91: "", 92: "?!"}
    benchmark = spark.createDataFrame([(i, t, "clash") for i, t in items.items()], "item_id int, text string, doc_id string")
    texts, expected = [None, ""], set()
    for _ in range(120):
        text = sentences(rng, rng.randrange(1, 40))
        if rng.random() < 0.4:
            item = rng.randrange(80)
            cut = rng.randrange(len(text))
            text = f"{text[:cut]} {items[item].upper() if rng.random() < 0.3 else items[item]} {text[cut:]}"
            expected.add((len(texts), item))
        texts.append(text)
    half = items[5].split(". ")[0]
    texts.append(half if half != items[5] else "")
    docs = documents(spark, texts)
    assert {(r.doc_id, r.item_id) for r in benchmark_leaks(docs, benchmark).collect()} == expected
    clean = without_benchmark_leaks(docs, benchmark)
    assert {r.doc_id for r in clean.collect()} == set(range(len(texts))) - {d for d, _ in expected}
    assert clean.columns == docs.columns
    assert benchmark_leaks(docs, benchmark.limit(0)).count() == benchmark_leaks(docs.limit(0), benchmark).count() == 0


def test_long_texts_are_searched_whole(monkeypatch):
    monkeypatch.setattr(contamination, "SEGMENT_CHARS", 500)
    rng = random.Random(1)
    index = BenchmarkIndex([(7, "where does qab zed live? in the xyq house of glass.")])
    for at in range(440, 560, 7):
        text = sentences(rng, 60)
        assert set(index.leaks(text[:at] + " where does qab zed live? in the xyq house of glass. " + text[at:])) == {7}
        assert not index.leaks(text)


def test_finds_copies_with_a_changed_word_or_without_a_short_answer():
    question = "A ferry leaves the northern harbour every forty minutes and takes a quarter of an hour to reach the island where the old lighthouse keeper lives. "
    question += "How many crossings can one boat make between breakfast and the evening tide if it never waits for late passengers?"
    index = BenchmarkIndex([(3, f"{question} It makes eleven full crossings."), (4, "Name the largest moon of the ringed planet. Titan is the largest one.")])
    assert set(index.leaks(f"{question} It makes twelve full crossings.")) == {3}
    assert set(index.leaks(question)) == {3}
    assert set(index.leaks("Name the largest moon of the ringed planet. Titan is the biggest one.")) == {4}
    assert not index.leaks("Name the largest moon of the ringed planet.")


def test_scores_do_not_depend_on_passes(spark, monkeypatch):
    rng = random.Random(2)
    items = {i: sentences(rng, 2) for i in range(40)}
    benchmark = spark.createDataFrame([*items.items(), (None, items[3] + " And more of it."), (None, None)], "item_id int, text string")
    docs = documents(spark, [f"{sentences(rng, 3)} {items[i]}" for i in range(0, 40, 3)])
    found = []
    for size in (100, 4):
        monkeypatch.setattr(contamination, "ITEMS_PER_PASS", size)
        found.append({(r.doc_id, r.item_id): tuple(r)[2:] for r in benchmark_leaks(docs, benchmark).collect()})
    assert found[0].keys() == found[1].keys() and (1, None) in found[0] and (1, 3) in found[0]
    assert all(found[0][k] == pytest.approx(found[1][k]) for k in found[0])
