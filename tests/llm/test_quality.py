import math
import random
from collections import Counter

import pytest

from corpact.llm import quality
from corpact.llm.quality import ORDER, gram_counts, judged_documents, kneser_ney, thresholds, with_cross_entropy, without_poor_documents
from tests.llm.frames import by_id, documents


def prose(rng, syllables, n):
    return " ".join("".join(rng.choices(syllables, k=rng.randrange(1, 4))) for _ in range(n))


def reference(texts):
    """Probability of the last byte of a gram, straight from the definition."""
    counts = {ORDER: Counter()}
    for t in texts:
        data = b"\n" * (ORDER - 1) + t.encode()
        counts[ORDER].update(data[i : i + ORDER] for i in range(len(data) - ORDER + 1))
    for n in range(ORDER - 1, 0, -1):
        counts[n] = Counter(g[1:] for g in counts[n + 1])
    offs = {}
    for n, held in counts.items():
        a, b, c, d = (max(1, sum(v == k for v in held.values())) for k in (1, 2, 3, 4))
        y = a / (a + 2 * b)
        offs[n] = [min(max(k - (k + 1) * y * q / p, 0.05), k - 0.05) for k, p, q in ((1, a, b), (2, b, c), (3, c, d))]

    def p(gram):
        n = len(gram)
        if not n:
            return 1 / 256
        after = {g: v for g, v in counts[n].items() if g[:-1] == gram[:-1]}
        if not after:
            return p(gram[1:])
        off = lambda v: offs[n][min(v, 3) - 1]
        own = after.get(gram, 0)
        return ((own - off(own) if own else 0) + sum(map(off, after.values())) * p(gram[1:])) / sum(after.values())

    return p


@pytest.mark.parametrize("shard_rows", [10**9, 150])
def test_probabilities_equal_the_definition(spark, monkeypatch, shard_rows):
    monkeypatch.setattr(quality, "SHARD_ROWS", shard_rows)
    rng = random.Random(2)
    texts = [prose(rng, ["ab", "c", "é", "da"], 12) for _ in range(6)]
    p = reference(texts)
    asked = [texts[0], prose(rng, ["ab", "dx", "é"], 9), "Q", None, ""]
    model = kneser_ney(gram_counts(documents(spark, texts)))
    rows = by_id(with_cross_entropy(documents(spark, asked), model))
    for i, text in enumerate(asked[:3]):
        data = b"\n" * (ORDER - 1) + text.encode()
        logs = [math.log(p(data[k : k + ORDER])) for k in range(len(data) - ORDER + 1)]
        assert rows[i].entropy == pytest.approx(-sum(logs) / len(logs))
    assert rows[3].entropy is None and rows[4].entropy is None
    repeated = by_id(with_cross_entropy(documents(spark, asked[:1]).union(documents(spark, asked[:1])), model))
    assert repeated[0].entropy == pytest.approx(rows[0].entropy)


def test_rejects_junk_and_keeps_prose(spark):
    rng = random.Random(3)
    texts = [prose(rng, ["the", "ing", "er", "wh", "an"], 80) for _ in range(300)]
    junk = {i for i in range(300) if i % 10 == 3}
    texts = [t.upper().replace(" ", "!! ") if i in junk else t for i, t in enumerate(texts)] + [None, ""]
    docs = documents(spark, texts, ["en" if i % 3 else None for i in range(302)])
    trusted = docs.filter("doc_id % 10 != 3 and text != ''")
    rows = by_id(judged_documents(docs, trusted))
    assert not any(rows[i].accepted for i in junk)
    assert sum(not rows[i].accepted for i in set(range(302)) - junk) <= 8
    assert rows[300].accepted and rows[300].perplexity is None and rows[301].accepted
    kept = without_poor_documents(docs, trusted)
    assert kept.columns == docs.columns and {r.doc_id for r in kept.collect()} == {i for i, r in rows.items() if r.accepted}


def test_a_few_odd_trusted_documents_do_not_set_the_threshold(spark):
    entropies = [1.5 + i / 10_000 for i in range(298)] + [4.0, 5.0]
    known = spark.createDataFrame([("en", e) for e in entropies] + [("fr", e) for e in (1.4, 1.5, 6.0)], "lang string, entropy double")
    found = {r.lang: r.usual for r in thresholds(known).collect()}
    assert found == {"en": pytest.approx(1.5296 + 1 / 300), "fr": pytest.approx(1.5 + 1 / 3)}


def test_languages_with_little_or_no_trusted_text(spark):
    rng = random.Random(4)
    syllables = {"en": ["the", "ing", "er", "wh", "an"], "fi": ["kä", "yö", "lla", "tu"], "hu": ["sz", "ő", "gy", "ek"]}
    langs = ["en"] * 200 + ["fi"] * 60 + ["hu"] * 20
    texts = [prose(rng, syllables[lang], 60) for lang in langs]
    junk = range(250, 260)
    for i in junk:
        texts[i] = texts[i].upper().replace(" ", "!! ")
    docs = documents(spark, texts, langs)
    rows = by_id(judged_documents(docs, docs.filter("doc_id < 225")))
    assert all(rows[i].accepted for i in range(225, 250)) and not any(rows[i].accepted for i in junk)
    assert all(rows[i].accepted and rows[i].threshold is None for i in range(260, 280))


def test_nothing_trusted(spark):
    docs = documents(spark, ["some words", None])
    assert all(r.accepted for r in judged_documents(docs, docs.limit(0)).collect())
    assert judged_documents(docs.limit(0), docs.limit(0)).count() == 0
