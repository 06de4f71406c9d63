"""Draw the documents that read most like a target text, by importance resampling.

Words and pairs of neighbouring words fall into hashed buckets.  A bucket gains
by how much more of the target than of the corpus it holds, a document weighs
the mean gain of its features, and random noise added to the weights turns the
highest scores into a sample drawn in proportion to them.  The score at which
the sample ends is found without sorting all documents: a quantile sketch gives
two scores round it, exact counts outside them prove or widen that bracket, and
only what lies inside is sorted.
"""

from __future__ import annotations

import math
import zlib
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from corpact.llm.shingles import texts_of
from corpact.llm.store import saved

BUCKETS = 10_000
#: Bytes hashed at a time; a longer word is hashed whole.
BLOCK = 1 << 20
#: Words of up to so many bytes are hashed as arrays, longer ones one by one.
LONGEST = 64
#: Half the width of each bracket tried, as a share of all documents; after these comes the whole range.
BRACKETS = (0.001, 0.01, 0.1)


def _crc_tables() -> tuple[np.ndarray, np.ndarray]:
    """The CRC-32 table of bytes, and what each byte of a state becomes after 0 to LONGEST further zero bytes."""
    table = np.arange(256, dtype=np.uint32)
    for _ in range(8):
        table = np.where(table & 1, (table >> 1) ^ np.uint32(0xEDB88320), table >> 1).astype(np.uint32)
    after = np.empty((LONGEST + 1, 4, 256), np.uint32)
    after[0] = np.arange(256, dtype=np.uint32) << (8 * np.arange(4, dtype=np.uint32))[:, None]
    for n in range(1, LONGEST + 1):
        after[n] = (after[n - 1] >> 8) ^ table[after[n - 1] & 255]
    return table, after


_CRC, _AFTER = _crc_tables()
_LAST_BYTE = np.ascontiguousarray(_AFTER[:, 0]).ravel()
_FROM_START = np.bitwise_xor.reduce(_AFTER[:, :, 255], axis=1)
#: Letters in lower case, digits and all bytes beyond ASCII as they are; 0 parts words.
_WORD = np.arange(256, dtype=np.uint8)
_WORD[65:91] += 32
_WORD[[*range(48), *range(58, 65), *range(91, 97), *range(123, 128)]] = 0


def _followed(states: np.ndarray, sizes: np.ndarray) -> np.ndarray:
    """CRC states after as many zero bytes as ``sizes`` says."""
    return np.bitwise_xor.reduce([_AFTER[sizes, k, (states >> np.uint32(8 * k)) & 255] for k in range(4)])


def text_features(text: np.ndarray) -> Iterator[tuple[int, np.ndarray]]:
    """Blocks of (words, CRC-32 of each word and of each pair with the word before, parted by one space)."""
    at, before = 0, None
    while at < len(text):
        end = at + BLOCK
        while end < len(text) and _WORD[text[end - 1]]:  # no word goes on after the block
            inside = np.flatnonzero(_WORD[text[at:end]] == 0)
            end = at + int(inside[-1]) + 1 if len(inside) else end + BLOCK
        part = _WORD[text[at:end]]
        at = end
        edges = np.flatnonzero(np.diff(np.concatenate(([0], part != 0, [0]))))
        starts, ends = edges[::2], edges[1::2]
        if not len(starts):
            continue
        sizes = ends - starts
        short = sizes <= LONGEST
        places = np.flatnonzero(part)
        left = np.minimum(np.repeat(ends, sizes) - places, LONGEST)  # bytes to the word's end; long words come later
        own = np.bitwise_xor.reduceat(_LAST_BYTE[left * 256 + part[places]], np.cumsum(sizes) - sizes)
        fitting = np.where(short, sizes, 0)
        words = ~(own ^ _FROM_START[fitting])
        long = {int(i): part[starts[i] : ends[i]].tobytes() for i in np.flatnonzero(~short)}
        for i, word in long.items():
            words[i] = zlib.crc32(word)
        states = ~np.concatenate(([0 if before is None else before], words[:-1])).astype(np.uint32) ^ np.uint32(32)
        pairs = ~(_followed((states >> 8) ^ _CRC[states & 255], fitting) ^ own)
        for i, word in long.items():
            pairs[i] = zlib.crc32(b" " + word, int(words[i - 1]) if i else before or 0)
        yield len(words), np.concatenate([words, pairs[before is None :]])
        before = int(words[-1])


def bucket_sizes(texts: DataFrame) -> np.ndarray:
    """Features of all whole texts by bucket; each task adds up what it reads."""

    def counted(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        held = np.zeros(BUCKETS, np.int64)
        for batch in batches:
            for text in texts_of(batch.column(0)):
                for _, features in text_features(text):
                    held += np.bincount(features % BUCKETS, minlength=BUCKETS)
        full = np.flatnonzero(held)
        yield pa.RecordBatch.from_arrays([pa.array(full), pa.array(held[full])], ["bucket", "n"])

    sizes = np.zeros(BUCKETS, np.int64)
    rows = texts.select("text").mapInArrow(counted, "bucket long, n long").groupBy("bucket").agg(F.sum("n").alias("n"))
    for bucket, n in rows.collect():
        sizes[bucket] = n
    return sizes


def bucket_gains(corpus: np.ndarray, target: np.ndarray) -> np.ndarray:
    """Thousandths of a nat by which each bucket's share of the target exceeds its share of the corpus, rounded down."""
    s, t = float(corpus.sum() + BUCKETS), float(target.sum() + BUCKETS)
    return np.array([math.floor(1000 * math.log((b + 1) * s / ((a + 1) * t))) for a, b in zip(corpus.tolist(), target.tolist(), strict=True)])


def with_weights(docs: DataFrame, gains: np.ndarray, into: str = "resampling") -> DataFrame:
    """Add a struct of each whole text's words, features and weight, which is their mean gain rounded down."""

    @F.arrow_udf("struct<n_words: bigint, n_features: bigint, weight: bigint>")
    def weighed(texts: pa.Array) -> pa.Array:
        rows = np.zeros((3, len(texts)), np.int64)
        for i, text in enumerate(texts_of(texts)):
            words = features = total = 0
            for n, found in text_features(text):
                words, features, total = words + n, features + len(found), total + int(gains[found % BUCKETS].sum())
            rows[:, i] = words, features, total // max(features, 1)
        return pa.StructArray.from_arrays([pa.array(r) for r in rows], ["n_words", "n_features", "weight"])

    return docs.withColumn(into, weighed(F.coalesce("text", F.lit(""))))


def score_counts(scores: DataFrame, wanted: int) -> list[tuple[int, int]]:
    """(score, documents with a higher one), descending, down to the score at which ``wanted`` documents are reached.

    ``scores`` is a written table of (score).  Scores are whole thousandths, so
    there are at most some 100,000 different ones, however many documents.
    """
    total = scores.count()
    if not wanted:
        return []
    middle = 1 - wanted / total
    shares = [min(max(middle + side * width, 0.0), 1.0) for width in BRACKETS for side in (-1, 1)]
    sketch, least, most = scores.agg(F.percentile_approx("score", shares, 10_000), F.min("score"), F.max("score")).first()
    for low, high in zip([*sketch[::2], least], [*sketch[1::2], most], strict=True):
        above, inside = scores.agg(F.count_if(F.col("score") > high), F.count_if(F.col("score").between(low, high))).first()
        if above < wanted <= above + inside:
            break
    cutoff, reached = high, above
    for row in scores.filter(F.col("score").between(low, high)).groupBy("score").count().orderBy(F.desc("score")).collect():
        cutoff, reached = row["score"], reached + row["count"]
        if reached >= wanted:
            break
    higher, found = 0, []
    for row in scores.filter(F.col("score") >= cutoff).groupBy("score").count().orderBy(F.desc("score")).collect():
        found.append((row["score"], higher))
        higher += row["count"]
    return found


def resampled(docs: DataFrame, target: DataFrame, percent: int = 25, min_words: int = 20, seed: int = 7) -> DataFrame:
    """(doc_id, n_features, weight, score, rank) for each document; rank counts from 1 and is null for those not drawn.

    Of the documents with at least ``min_words`` words, ``percent`` are drawn,
    rounded down: those with the highest scores, equal ones by ascending doc_id.
    Words are runs of ASCII letters, digits and any characters beyond ASCII, with
    A-Z in lower case.  Null and empty texts have no words and weigh 0.  Repeated
    rows count and are drawn one by one.  A null ``doc_id`` counts as empty text
    in the noise and comes last among equal scores.
    """
    gains = bucket_gains(bucket_sizes(docs), bucket_sizes(target))
    key = F.concat(F.lit(f"{seed}:"), F.coalesce(F.col("doc_id").cast("string"), F.lit("")))
    share = (F.conv(F.substring(F.sha2(key, 256), 1, 8), 16, 10).cast("double") + 0.5) / 4294967296.0
    noise = F.floor(F.log(-F.log(share)) * -1000.0)
    weighed = with_weights(docs.select("doc_id", "text"), gains).select("doc_id", "resampling.*", noise.alias("noise"))
    scored = saved(weighed.select("doc_id", "n_words", "n_features", "weight", (F.col("weight") + F.col("noise")).alias("score")), "resampling-scores")

    able = F.col("n_words") >= min_words
    wanted = percent * scored.filter(able).count() // 100
    higher = score_counts(scored.filter(able).select("score"), wanted)
    spark = docs.sparkSession
    offsets = F.broadcast(spark.createDataFrame(higher, "at long, higher long"))  # one row for each different score
    among_equals = F.row_number().over(Window.partitionBy("able", "score").orderBy(F.asc_nulls_last("doc_id")))
    placed = scored.withColumn("able", able).withColumn("place", among_equals)
    ranked = placed.join(offsets, F.col("able") & (F.col("score") == F.col("at")), "left")
    rank = F.col("higher") + F.col("place")
    return ranked.select("doc_id", "n_features", "weight", "score", F.when(rank <= wanted, rank).alias("rank"))
