import hashlib
import math
import random
import re
import zlib
from collections import Counter

import numpy as np
from pyspark.sql import functions as F

from corpact.llm import resampling
from corpact.llm.resampling import resampled, text_features
from tests.llm.frames import by_id, documents

WORD = re.compile(r"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+")


def features(text: str | None) -> list[str]:
    words = WORD.findall(re.sub("[A-Z]+", lambda m: m[0].lower(), text or ""))
    return words + [f"{a} {b}" for a, b in zip(words, words[1:])]


def buckets(text: str | None) -> list[int]:
    return [zlib.crc32(f.encode()) % 10_000 for f in features(text)]


def by_rule(texts: dict[int, str | None], target: list[str | None], percent: int, min_words: int) -> dict[int, tuple]:
    """(n_features, weight, score, rank) of each document, in plain Python."""
    s, t = Counter(b for x in texts.values() for b in buckets(x)), Counter(b for x in target for b in buckets(x))
    S, T = s.total() + 10_000, t.total() + 10_000
    rows, able = {}, []
    for i, text in texts.items():
        found = buckets(text)
        gains = [math.floor(1000 * math.log((t[b] + 1) * S / ((s[b] + 1) * T))) for b in found]
        h = int(hashlib.sha256(f"7:{i}".encode()).hexdigest()[:8], 16)
        weight = sum(gains) // len(gains) if gains else 0
        score = weight + math.floor(-1000 * math.log(-math.log((h + 0.5) / 4294967296)))
        rows[i] = [len(found), weight, score, None]
        if (len(found) + 1) // 2 >= min_words:
            able.append((-score, i))
    for rank, (_, i) in enumerate(sorted(able)[: percent * len(able) // 100], 1):
        rows[i][3] = rank
    return {i: tuple(r) for i, r in rows.items()}


def made_up_texts(n: int) -> dict[int, str | None]:
    random.seed(5)
    words = ["The", "tide", "naïve", "東京", "x" * 70, "9", "Über", "sea", "ß", "end.", "co-op", "…", "a_b"]
    texts = {i: " ".join(random.choices(words, k=random.randrange(1, 60))) for i in range(n)}
    return texts | {n: None, n + 1: "", n + 2: "...", n + 3: texts[0], n + 4: "long" * 40_000}


def test_equals_the_rule(spark):
    texts, target = made_up_texts(300), ["the tide of the sea", None, "sea sea 9"]
    rows = by_id(resampled(documents(spark, texts), documents(spark, target)))
    assert {i: tuple(r)[1:] for i, r in rows.items()} == by_rule(texts, target, 25, 20)
    assert any(r.rank for r in rows.values())


def test_features_of_long_texts(monkeypatch):
    monkeypatch.setattr(resampling, "BLOCK", 50)
    for text in made_up_texts(60).values():
        found = list(text_features(np.frombuffer((text or "").encode(), np.uint8)))
        expected = Counter(zlib.crc32(f.encode()) for f in features(text))
        assert Counter(int(x) for _, block in found for x in block) == expected
        assert sum(n for n, _ in found) == len(WORD.findall((text or "").lower()))


def test_widens_a_bracket_that_misses_the_cutoff(spark, monkeypatch):
    scores = spark.createDataFrame([(int(x),) for x in range(1000)], "score long")
    monkeypatch.setattr(resampling, "BRACKETS", (0.0, 0.001))
    assert resampling.score_counts(scores, 250) == [(999 - k, k) for k in range(250)]
    assert resampling.score_counts(scores, 1000)[-1] == (0, 999)


def test_odd_rows(spark):
    docs = documents(spark, {1: "sea and tide " * 9, 2: None}).withColumn("rank", F.lit("clash"))
    docs = docs.union(docs).union(docs.withColumn("doc_id", F.lit(None).cast("long")))
    rows = resampled(docs, documents(spark, []), percent=100).collect()
    assert len(rows) == 6 and sorted(r.rank for r in rows if r.rank) == [1, 2, 3]
    assert resampled(documents(spark, []), documents(spark, ["sea"])).count() == 0
