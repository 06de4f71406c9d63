"""Near-duplicate documents by MinHash over five-word shingles.

Documents with equal shingle sets collapse to one before any comparison, so
large groups of copies cost no more than a single document.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from corpact.llm.shingles import MinHash, texts_of, word_shingles
from corpact.llm.similar import similar_components
from corpact.llm.store import saved

#: At 75 % overlap, 32 bands of 4 minima miss a link with a chance of five in a million.
BANDS, ROWS = 32, 4
SIGNED_SCHEMA = "id long, n_shingles long, digest binary, bands array<long>, sketch binary"


def signatures(docs: DataFrame) -> DataFrame:
    """Per document: the size and a digest of its shingle set, and its band keys; none for texts without words."""
    arrow = pa.schema([("id", pa.int64()), ("n_shingles", pa.int64()), ("digest", pa.binary()), ("bands", pa.list_(pa.int64())), ("sketch", pa.binary())])

    def signed(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        from hashlib import blake2b

        minima = MinHash(BANDS, ROWS)
        for batch in batches:
            sets = [word_shingles(t) for t in texts_of(batch.column(1))]
            signatures = [minima.signature(s) if len(s) else None for s in sets]
            columns = [
                batch.column(0),
                pa.array([len(s) for s in sets], pa.int64()),
                pa.array([blake2b(s, digest_size=16).digest() if len(s) else None for s in sets], pa.binary()),
                pa.array([None if s is None else minima.band_keys(s) for s in signatures], pa.list_(pa.int64())),
                pa.array([None if s is None else s.astype(np.uint8).tobytes() for s in signatures], pa.binary()),
            ]
            yield pa.RecordBatch.from_arrays(columns, schema=arrow)

    return docs.select(F.col("doc_id").cast("long"), "text").mapInArrow(signed, SIGNED_SCHEMA)


def near_duplicates(docs: DataFrame, percent: int = 75) -> DataFrame:
    """Group documents linked by ``percent`` overlap of their distinct five-word shingles, directly or through others.

    Returns doc_id, n_shingles, component_id (the smallest doc_id of the group)
    and kept, which is true for that document.  ``doc_id`` must be unique.
    A-Z match in lower case; a shorter text is one shingle.  Null, empty and
    blank texts stay alone.  So do documents without a doc_id, which nothing could
    refer to: they have no component and are kept.
    """
    signed = saved(signatures(docs), "near-duplicate-signatures")
    distinct = signed.filter("digest is not null and id is not null").groupBy("digest").agg(F.min(F.struct("id", "bands", "sketch")).alias("first"))
    firsts = saved(distinct.select("digest", "first.*"), "near-duplicate-sets")
    groups = similar_components(firsts, docs.select(F.col("doc_id").cast("long").alias("id"), "text"), word_shingles, percent)
    sets = firsts.join(groups, firsts["id"] == groups["node"], "left").select("digest", F.coalesce("component", "id").alias("component"))
    component = F.when(F.col("id").isNotNull(), F.coalesce("component", "id"))
    return signed.join(sets, "digest", "left").select(
        F.col("id").alias("doc_id"),
        "n_shingles",
        component.alias("component_id"),
        component.eqNullSafe(F.col("id")).alias("kept"),
    )


def without_near_duplicates(docs: DataFrame, percent: int = 75) -> DataFrame:
    """The documents with one of each near-duplicate group left, all columns as they were."""
    return docs.join(near_duplicates(docs, percent).filter("not kept").select("doc_id"), "doc_id", "left_anti")
