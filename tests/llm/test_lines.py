import random
import re

import numpy as np
import pyarrow as pa
from pyspark.sql import functions as F

from corpact.llm import lines as lines_module
from corpact.llm.lines import RANGES, packed_by_range, repeated_lines, repeats_by_document, without_repeated_lines
from tests.llm.frames import by_id, documents


def grams(line):
    data = line.encode()
    return {data[i : i + 7] for i in range(len(data) - 6)}


def test_equals_all_pairs(spark):
    rng = random.Random(8)
    word = lambda: "".join(rng.choices("abcdefghijklmnopé", k=rng.randrange(2, 9)))
    lines = []
    for _ in range(40):
        words = [word() for _ in range(rng.randrange(4, 60))]
        lines.append(" ".join(words))
        for _ in range(rng.randrange(5)):
            words[rng.randrange(len(words))] = word()[:3]
            lines.append(" ".join(words))
    lines += ["", "short one", "short one", "é" * 19] + lines[:30]
    rng.shuffle(lines)
    texts = ["\n".join(lines[i : i + 7]) for i in range(0, len(lines), 7)] + [None, ""]
    texts.append(texts[0])
    places = [(d, k, line) for d, t in enumerate(texts) for k, line in enumerate((t or "").split("\n")) if re.search(r"\w", line)]
    component = list(range(len(places)))
    for i, (_, _, one) in enumerate(places):
        for j in range(i):
            a, b = grams(one), grams(places[j][2])
            if one == places[j][2] or min(len(one), len(places[j][2])) >= 20 and 100 * len(a & b) >= 70 * len(a | b):
                old, new = component[i], component[j]
                component = [new if c == old else c for c in component]
    first = {}
    for c, place in zip(component, places, strict=True):
        first.setdefault(c, place[:2])
    expected = {(d, k, *first[c]) for c, (d, k, _) in zip(component, places, strict=True) if first[c] != (d, k)}
    docs = documents(spark, texts)
    found = {tuple(r) for r in repeated_lines(docs).drop("doc").collect()}
    assert found == expected
    cleaned = by_id(without_repeated_lines(docs))
    dropped = {(d, k) for d, k, *_ in expected}
    for d, text in enumerate(texts):
        left = None if text is None else "\n".join(x for k, x in enumerate(text.split("\n")) if (d, k) not in dropped)
        if any(e == d for e, _ in dropped) and not re.search(r"\w", left):
            assert d not in cleaned
            continue
        assert cleaned[d].text == left and cleaned[d].n_chars == (None if left is None else len(left))
    assert {r.doc_id: r.repeated_lines for r in repeats_by_document(docs).collect()} == {
        d: sorted(k for e, k in dropped if e == d) for d in {d for d, _ in dropped}
    }


def test_one_changed_word_in_a_short_line(spark):
    docs = documents(spark, ["All orders placed before noon are shipped on the same day.", "All orders placed before nine are shipped on the same day."])
    assert [tuple(r) for r in repeated_lines(docs).drop("doc").collect()] == [(1, 0, 0, 0)]


def test_no_documents(spark):
    assert repeated_lines(documents(spark, [])).count() == 0
    assert without_repeated_lines(documents(spark, [])).count() == 0


def test_odd_rows(spark):
    first, second = "The first text says something.", "The second one says other things."
    docs = documents(spark, {1: f"{first}\n***\n{second}", 2: f"{second}\nMore.\n***"}).withColumn("dropped", F.lit("clash"))
    docs = docs.union(docs).union(docs.filter("doc_id = 2").withColumn("doc_id", F.lit(1))).union(docs.withColumn("doc_id", F.lit(None).cast("long")))
    left = {(r.doc_id, r.text, r.dropped) for r in without_repeated_lines(docs).collect()}
    assert sorted(line for _, text, _ in left for line in text.split("\n") if line != "***") == sorted([first, second, "More."])
    assert {dropped for _, _, dropped in left} == {"clash"}


def test_shared_buckets_in_many_parts(spark, monkeypatch):
    rng = random.Random(4)
    spread = lambda b: b * 0x9E3779B97F4A7C15 % 2**64 - 2**63
    rows = [(spread(b), rng.randrange(2 if b % 2 else 50)) for b in range(40) for _ in range(rng.randrange(1, 9))]
    rows += [(spread(99), i % 70) for i in range(400)]
    rng.shuffle(rows)
    ids = {b: {i for c, i in rows if c == b} for b, _ in rows}
    expected = {(b, i, rows.count((b, i))) for b, i in rows if len(ids[b]) > 1}
    parts = [packed_by_range(*np.array(rows[at : at + 9]).T.copy(), 3 * RANGES) for at in range(0, len(rows), 9)]
    found = lines_module.shared_buckets(spark.createDataFrame(pa.Table.from_batches(parts)), 3)
    assert {tuple(r) for r in found.collect()} == expected

    monkeypatch.setattr(lines_module, "HELD_ROWS", 5)
    buckets, settled = lines_module.SharedBuckets(), []
    for at in range(0, len(rows), 3):
        if buckets.add(np.array(rows[at : at + 3])):
            settled += buckets.settled().to_pylist()
    settled += buckets.settled().to_pylist()
    assert len(settled) > len(expected)
    assert {(b, i, sum(r["n"] for r in settled if (r["bucket"], r["id"]) == (b, i))) for b, i, _ in expected} == expected
    assert {(r["bucket"], r["id"]) for r in settled} == {(b, i) for b, i, _ in expected}
