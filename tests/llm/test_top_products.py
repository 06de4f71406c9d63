import math
import random

from pyspark.sql import functions as F

from corpact.llm import top_products as tp

SCHEMA = "vec_id long, embedding array<float>, label int, score double"


def brute_force(rows, k):
    sound = {i: [math.floor(1024 * x) for x in v] for i, v in rows if v and all(x is not None and math.isfinite(x) for x in v)}
    found = set()
    for q, query in sound.items():
        if q % 7 == 0:
            scores = [(-sum(a * b for a, b in zip(query, v)), i) for i, v in sound.items() if i != q and len(v) == len(query)]
            found |= {(q, r, i, -s) for r, (s, i) in enumerate(sorted(scores)[:k], 1)}
    return found


def check(spark, rows, k=10):
    vectors = spark.createDataFrame([(i, v, 1, 0.5) for i, v in rows], SCHEMA)
    rows = [(r.vec_id, r.embedding) for r in vectors.collect()]  # as single-precision numbers
    result = tp.top_products(vectors, F.col("vec_id") % 7 == 0, k)
    assert {tuple(r) for r in result.collect()} == brute_force(rows, k)


def test_equals_all_products(spark, monkeypatch):
    monkeypatch.setattr(tp, "BUCKET_ROWS", 50)
    rng = random.Random(4)
    rows = [(i, [rng.gauss(0, 1) * 3 ** rng.choice([0, 0, 1]) for _ in range(6)]) for i in range(400)]
    rows += [(1000 + i, rows[3][1]) for i in range(40)]  # ties
    rows += [(2000, None), (2001, []), (2002, [1.0, None] * 3), (2002 + 5, [math.nan] * 6), (2009, [math.inf] * 6), (2016, [0.0] * 6), (2100, [1.0, 2.0]), (2101, [2.0, 0.5])]
    rng.shuffle(rows)
    check(spark, rows)


def test_fewer_vectors_than_asked_for(spark):
    check(spark, [(0, [1.0, 0.0]), (1, [-1.0, 0.5]), (7, [0.3, 0.1])])
    check(spark, [])


def test_large_components_stay_exact(spark):
    check(spark, [(i, [2.0**20 + i / 8, 2.0**21 - i, 1.0]) for i in range(30)], k=3)
