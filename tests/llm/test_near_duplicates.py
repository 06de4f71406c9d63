import random
import re

from corpact.llm.components import connected_components
from corpact.llm.near_duplicates import near_duplicates, without_near_duplicates
from tests.llm.frames import by_id, documents


def reachable(nodes, edges):
    smallest = {n: n for n in nodes}
    changed = True
    while changed:
        changed = False
        for a, b in edges:
            low = min(smallest[a], smallest[b])
            changed |= smallest[a] != low or smallest[b] != low
            smallest[a] = smallest[b] = low
    return smallest


def shingle_set(text):
    lower = "".join(c.lower() if "A" <= c <= "Z" else c for c in text or "")
    words = re.findall(r"[^\x20\x09-\x0D]+", lower)
    return {tuple(words[i : i + 5]) for i in range(max(1, len(words) - 4))} if words else set()


def test_equals_all_pairs(spark):
    rng = random.Random(5)
    word = lambda: rng.choice("abcdefghij") + rng.choice(["", "é", "X", "ng"]) + str(rng.randrange(30))
    texts = [None, "", " \n\t", "one two", "One TWO", "one two three", "x y", "X y"]
    for _ in range(25):
        base = [word() for _ in range(rng.randrange(5, 120))]
        texts.append(" ".join(base))
        for _ in range(rng.randrange(12)):
            if rng.random() < 0.5:
                base = base[:]
            for _ in range(rng.randrange(4)):
                base[rng.randrange(len(base))] = word()
            texts.append(rng.choice([" ", "\n", "  "]).join(base))
    rng.shuffle(texts)
    sets = [shingle_set(t) for t in texts]
    linked = lambda a, b: 100 * len(a & b) >= 75 * len(a | b) and bool(a)
    edges = [(i, j) for i in range(len(sets)) for j in range(i) if linked(sets[i], sets[j])]
    expected = reachable(range(len(sets)), edges)
    docs = documents(spark, texts)
    rows = by_id(near_duplicates(docs))
    assert {i: r.component_id for i, r in rows.items()} == expected
    assert all(r.n_shingles == len(sets[i]) and r.kept == (expected[i] == i) for i, r in rows.items())
    kept = without_near_duplicates(docs)
    assert kept.columns[0] == "doc_id" and sorted(kept.columns) == sorted(docs.columns)
    assert {r.doc_id for r in kept.collect()} == set(expected.values())


def test_documents_without_id_are_kept_and_hide_no_copies(spark):
    text = "the same seven words in every text"
    docs = documents(spark, [text, text, "something else"])
    docs = docs.union(docs.limit(1).selectExpr("cast(null as long)", "text", "lang", "source", "n_chars"))
    found = {tuple(r) for r in near_duplicates(docs).select("doc_id", "component_id", "kept").collect()}
    assert found == {(0, 0, True), (1, 0, False), (2, 2, True), (None, None, True)}
    assert {r.doc_id for r in without_near_duplicates(docs).collect()} == {0, 2, None}


def test_no_documents(spark):
    assert near_duplicates(documents(spark, [])).count() == 0


def test_components_of_chains_and_stars(spark):
    rng = random.Random(2)
    edges = [(i, i + 1) for i in range(0, 60)] + [(100, i) for i in range(101, 140)] + [(200, 200), (7, 7), (300, 299), (299, 300)]
    edges += [(rng.randrange(400, 460), rng.randrange(400, 460)) for _ in range(50)]
    found = connected_components(spark.createDataFrame(edges, "a long, b long")).collect()
    real = [(a, b) for a, b in edges if a != b]
    expected = reachable({n for e in real for n in e}, real)
    assert len(found) == len(expected) and {r.node: r.component for r in found} == expected
