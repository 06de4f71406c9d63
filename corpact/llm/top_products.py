"""Exact nearest vectors by inner product, with vectors bucketed by length.

A query's k-th best score so far divided by both lengths is the cosine that a
vector of a bucket must reach.  Buckets that would need more than 1 are skipped.
Where the needed cosine is high, the query's largest coordinate bounds that of
any possible match, which rules out most vectors; where it is low, only vectors
too short to reach the score are ruled out.  What remains is multiplied out.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from corpact.llm.store import saved

BUCKET_ROWS = 4_096
QUERY_ROWS = 512
#: Query blocks broadcast at a time: QUERY_ROWS queries each, whatever the number of queries.
BLOCKS_PER_PASS = 16
NO_BAR = -(2**63)
COORDINATE_COSINE = 0.6
BLOCK_SCHEMA = "dims int, longest double, ids binary, vectors binary, bars binary"
SCORE_SCHEMA = "query_id long, vec_id long, score long"


def scaled_vectors(vectors: DataFrame, scale: int = 1024) -> DataFrame:
    """(vec_id, vector of whole numbers, length) for vectors without null or non-finite components."""
    whole = F.transform("embedding", lambda x: F.floor(F.lit(scale) * x.cast("double")))
    sound = F.forall("embedding", lambda x: x.isNotNull() & ~F.isnan(x) & (F.abs(x) < float("inf")))
    squares = F.aggregate("vector", F.lit(0.0), lambda total, x: total + x.cast("double") * x)
    rows = vectors.filter(sound & (F.size("embedding") > 0)).select(F.col("vec_id").cast("long"), whole.alias("vector"))
    return rows.withColumn("length", F.sqrt(squares))


def blocks(vectors: DataFrame, rows: int) -> DataFrame:
    """Pack each partition's rows, in their order, into blocks of at most ``rows`` vectors of equal dimension.

    ``bar`` is the score that a query's matches must reach.
    """
    arrow = pa.schema([("dims", pa.int32()), ("longest", pa.float64()), *((n, pa.binary()) for n in ("ids", "vectors", "bars"))])

    def packed(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        waiting: dict[int, list[tuple[int, np.ndarray, float, int]]] = {}

        def block(dims: int) -> pa.RecordBatch:
            ids, held, lengths, bars = zip(*waiting.pop(dims), strict=True)
            packed = [np.array(x, np.int64).tobytes() for x in (ids, held, bars)]
            return pa.RecordBatch.from_arrays([pa.array([x], t) for x, t in zip((dims, max(lengths), *packed), arrow.types, strict=True)], schema=arrow)

        for batch in batches:
            for vec_id, vector, length, bar in zip(*batch.columns, strict=True):
                held = vector.values.to_numpy(zero_copy_only=False)
                waiting.setdefault(len(held), []).append((vec_id.as_py(), held, length.as_py(), bar.as_py()))
                if len(waiting[len(held)]) == rows:
                    yield block(len(held))
        for dims in list(waiting):
            yield block(dims)

    return vectors.select("vec_id", "vector", "length", "bar").mapInArrow(packed, BLOCK_SCHEMA)


def products(vectors: np.ndarray, query: np.ndarray) -> np.ndarray:
    """Exact inner products of whole-number vectors; floating point is exact below 2**53 and much faster."""
    most = float(np.abs(vectors).max(initial=0)) * float(np.abs(query).max(initial=0)) * len(query)
    return (vectors.astype(np.float64) @ query.astype(np.float64)).astype(np.int64) if most < 2**53 else vectors @ query


def possible(unit: np.ndarray, lengths: np.ndarray, query: np.ndarray, size: float, least: float) -> np.ndarray:
    """Positions in a bucket, sorted by falling length, that can reach the score ``least`` > 0."""
    reach = least / size if size else np.inf
    long_enough = int(np.searchsorted(-lengths, -reach * (1 - 1e-9), side="right"))
    cosine = reach / lengths[0] if lengths[0] else np.inf
    if not long_enough or cosine > 1 + 1e-9:
        return np.zeros(0, np.int64)
    if cosine < COORDINATE_COSINE:
        return np.arange(long_enough)
    focus = int(np.abs(query).argmax())
    q, p = query[focus] / size, unit[:long_enough, focus]
    bound = q * p + np.sqrt(max(0.0, 1 - q * q)) * np.sqrt(np.clip(1 - p * p, 0, None))
    return np.flatnonzero(bound >= cosine - 1e-9)


def top_of_bucket(ids: np.ndarray, vectors: np.ndarray, query_ids: np.ndarray, queries: np.ndarray, bars: np.ndarray, k: int) -> np.ndarray:
    """Rows of (query_id, vec_id, score): each query's ``k`` best in this bucket that reach its bar."""
    lengths = np.sqrt((vectors.astype(np.float64) ** 2).sum(axis=1))
    order = np.argsort(-lengths, kind="stable")
    ids, vectors, lengths = ids[order], vectors[order], lengths[order]
    unit = vectors / np.maximum(lengths, 1e-300)[:, None]
    found = []
    for query_id, query, bar in zip(query_ids, queries, bars, strict=True):
        size = float(np.sqrt((query.astype(np.float64) ** 2).sum()))
        at = possible(unit, lengths, query, size, float(bar)) if bar > 0 else np.arange(len(ids))
        scores = products(vectors if len(at) == len(ids) else vectors[at], query)
        fit = (scores >= bar) & (ids[at] != query_id)
        at, scores = at[fit], scores[fit]
        best = np.lexsort((ids[at], -scores))[:k]
        found.append(np.stack([np.full(len(best), query_id), ids[at][best], scores[best]], axis=1))
    return np.concatenate(found)


def searched(queries: DataFrame, buckets: DataFrame, k: int) -> DataFrame:
    """Each query's ``k`` best in each of ``buckets``; ``queries`` are few blocks, which go to every bucket."""
    arrow = pa.schema([("query_id", pa.int64()), ("vec_id", pa.int64()), ("score", pa.int64())])

    def search(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for dims, *parts in zip(*batch.columns, strict=True):
                ids, vectors, query_ids, asked, bars = (np.frombuffer(p.as_buffer(), np.int64) for p in parts)
                shape = (-1, dims.as_py())
                rows = top_of_bucket(ids, vectors.reshape(shape), query_ids, asked.reshape(shape), bars, k)
                yield pa.RecordBatch.from_arrays([pa.array(c) for c in rows.T.copy()], schema=arrow)

    asked = queries.select("dims", F.col("ids").alias("query_ids"), F.col("vectors").alias("queries"), F.col("bars").alias("query_bars"))
    pairs = buckets.join(F.broadcast(asked), "dims").select("dims", "ids", "vectors", "query_ids", "queries", "query_bars")
    return pairs.mapInArrow(search, SCORE_SCHEMA)


def ranked(scores: DataFrame, k: int) -> DataFrame:
    rank = F.row_number().over(Window.partitionBy("query_id").orderBy(F.desc("score"), "vec_id"))
    return scores.withColumn("rank", rank).filter(F.col("rank") <= k)


def top_products(vectors: DataFrame, is_query: Column, k: int = 10, scale: int = 1024) -> DataFrame:
    """The ``k`` highest inner products of each query vector with all others.

    ``vectors`` has a unique vec_id and an embedding, whose components x count as
    floor(scale * x).  Returns query_id, rank from 1, vec_id and score; equal
    scores go by vec_id.  Vectors that are null, empty or hold a null or
    non-finite component take no part, and only equal dimensions are compared.
    """
    sound = saved(scaled_vectors(vectors, scale).withColumn("bar", F.lit(NO_BAR)), "vectors")
    buckets = max(1, -(-sound.count() // BUCKET_ROWS))
    by_length = sound.repartitionByRange(buckets, F.desc("length"), "vec_id")
    index = saved(blocks(by_length, BUCKET_ROWS), "vector-buckets")
    first = index.groupBy("dims").agg(F.max_by(F.struct("longest", "ids", "vectors"), "longest").alias("b")).select("dims", "b.*")
    queries = saved(sound.filter(is_query), "vector-queries")
    passes = max(1, -(-queries.count() // (BLOCKS_PER_PASS * QUERY_ROWS)))
    found = []
    for number in range(passes):
        mine = queries.filter(F.pmod(F.xxhash64("vec_id"), F.lit(passes)) == number).coalesce(1)
        seeds = ranked(searched(blocks(mine, QUERY_ROWS), first, k), k).filter(F.col("rank") == k)
        bars = seeds.select(F.col("query_id").alias("vec_id"), F.col("score").alias("bar"))
        barred = mine.drop("bar").join(bars, "vec_id", "left").withColumn("bar", F.coalesce("bar", F.lit(NO_BAR))).coalesce(1)
        asked = saved(blocks(barred, QUERY_ROWS), "vector-query-blocks")
        found.append(saved(searched(asked, index, k), "vector-scores"))
    scores = found[0]
    for more in found[1:]:
        scores = scores.unionByName(more)
    return ranked(scores, k).select("query_id", "rank", "vec_id", "score")
