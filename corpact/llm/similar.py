"""Link similar items found by MinHash bands, confirm links on full shingle sets, and group them.

Every item of a bucket is first compared with the bucket's smallest id, not with
all others, which joins a large group of copies at the cost of one comparison
each.  What a small bucket then still holds apart is compared pair by pair.  In
large buckets, items are matched by their rarest shingles: two sets can only
overlap enough if they share one of those, so no link is missed and items that
are merely alike aren't paired up.  Signatures rule out chance pairs before any
full set is built.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from corpact.llm.components import connected_components
from corpact.llm.shingles import overlap, texts_of
from corpact.llm.store import saved

#: Tables of a few longs a row are broadcast up to so many rows; beyond that both sides are shuffled.
BROADCAST_ROWS = 1_000_000

#: Buckets of up to so many items are compared pair by pair.
SMALL_BUCKET = 12

Shingler = Callable[[np.ndarray], np.ndarray]


def small(table: DataFrame) -> DataFrame:
    """Mark a written table of narrow rows for a broadcast join if its row count allows that."""
    return F.broadcast(table) if table.count() <= BROADCAST_ROWS else table


def picked(texts: DataFrame, ids: DataFrame) -> DataFrame:
    """One row of ``texts`` (id, text) for each of ``ids``, a written table."""
    return saved(texts.join(small(ids), "id", "left_semi").select("id", "text").dropDuplicates(["id"]), "similar-texts")


def with_texts(pairs: DataFrame, texts: DataFrame) -> DataFrame:
    """(a, b, text_a, text_b) for pairs (a, b), from ``texts`` (id, text)."""
    ids = saved(pairs.select(F.col("a").alias("id")).union(pairs.select("b")).distinct(), "similar-ids")
    found = picked(texts, ids)
    side = lambda n: found.select(F.col("id").alias(n), F.col("text").alias(f"text_{n}"))
    return pairs.join(side("a"), "a").join(side("b"), "b").select("a", "b", "text_a", "text_b")


def confirmed(pairs: DataFrame, texts: DataFrame, shingles: Shingler, percent: int) -> DataFrame:
    """The pairs (a, b) whose intersection is at least ``percent`` of their union, on full sets."""

    def links(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        last, y = None, None
        for batch in batches:
            keep = []
            for b, one, other in zip(batch.column(1).to_pylist(), texts_of(batch.column(2)), texts_of(batch.column(3)), strict=True):
                x = np.unique(shingles(one))
                if b != last:  # a group of copies shares its partner
                    last, y = b, np.unique(shingles(other))
                common = overlap(x, y) if 100 * min(len(x), len(y)) >= percent * max(len(x), len(y)) else 0
                keep.append(common > 0 and 100 * common >= percent * (len(x) + len(y) - common))
            yield batch.select([0, 1]).filter(pa.array(keep, pa.bool_()))

    return with_texts(pairs, texts).mapInArrow(links, "a long, b long")


def alike_by_rare_shingles(items: DataFrame, texts: DataFrame, shingles: Shingler, percent: int) -> DataFrame:
    """Pairs (a, b) of ``items`` (id, component) in different components that may overlap by ``percent``.

    With all shingles ordered from rare to common, two sets that overlap enough
    share one early in both: as many shingles as they must share follow it.
    """

    def exploded(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for item, text in zip(batch.column(0).to_pylist(), texts_of(batch.column(1)), strict=True):
                found = np.unique(shingles(text)).view(np.int64)
                columns = [np.full(len(found), item), found, np.full(len(found), len(found))]
                yield pa.RecordBatch.from_arrays([pa.array(c) for c in columns], ["id", "shingle", "size"])

    rows = saved(picked(texts, items.select("id")).mapInArrow(exploded, "id long, shingle long, size long"), "similar-shingles")
    shared = rows.groupBy("shingle").agg(F.count("*").alias("holders")).filter("holders > 1")
    order = Window.partitionBy("id").orderBy("holders", "shingle")
    held = rows.join(shared, "shingle").withColumns({"place": F.row_number().over(order), "common": F.count("*").over(Window.partitionBy("id"))})
    left = F.col("common") - F.col("place") + 1  # shingles of no other item come first, so these are all that can be shared
    rare = held.withColumn("left", left).filter(F.col("left") * 100 >= F.col("size") * percent)
    rare = saved(rare.join(items, "id").select("shingle", "id", "size", "left", "component"), "similar-rare")
    other = rare.select("shingle", *(F.col(c).alias(f"other_{c}") for c in ("id", "size", "left", "component")))
    enough = F.least("left", "other_left") * (100 + percent) >= (F.col("size") + F.col("other_size")) * percent
    pairs = rare.join(other, "shingle").filter((F.col("component") < F.col("other_component")) & enough)
    return pairs.select(F.greatest("id", "other_id").alias("a"), F.least("id", "other_id").alias("b")).distinct()


def likely(pairs: DataFrame, sketches: DataFrame, percent: int) -> DataFrame:
    """The pairs (a, b) whose signatures agree well enough for an overlap of ``percent``.

    Asks for six tenths of the minima to be expected, which is over five standard
    deviations below for an overlap of 70 % and the 96 minima that lines have.
    """
    side = lambda n: sketches.select(F.col("id").alias(n), F.col("sketch").alias(f"sketch_{n}"))

    def agreeing(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            if len(batch):
                one, other = (np.frombuffer(b"".join(batch.column(i).to_pylist()), np.uint8).reshape(len(batch), -1) for i in (2, 3))
                yield batch.select([0, 1]).filter(pa.array((one == other).mean(axis=1) >= 0.006 * percent))

    return pairs.join(side("a"), "a").join(side("b"), "b").select("a", "b", "sketch_a", "sketch_b").mapInArrow(agreeing, "a long, b long")


def pairs_in_small_buckets(apart: DataFrame) -> DataFrame:
    """All pairs (a, b) in different components of the small buckets in ``apart`` (bucket, id, component, items)."""
    few = apart.filter(F.col("items") <= SMALL_BUCKET)
    other = few.select("bucket", F.col("id").alias("other"), F.col("component").alias("other_component"))
    pairs = few.join(other, "bucket").filter("component < other_component")
    return pairs.select(F.greatest("id", "other").alias("a"), F.least("id", "other").alias("b"))


def similar_components(signed: DataFrame, texts: DataFrame, shingles: Shingler, percent: int) -> DataFrame:
    """Group items whose sets overlap by at least ``percent``: (node, component) for all that have a partner.

    ``signed`` has each id with its band keys and the low bytes of its minima,
    ``texts`` each id with its text; rows may repeat in both.  The component is
    the smallest id reachable.
    """
    rows = signed.select("id", F.explode("bands").alias("bucket"))
    shared = rows.groupBy("bucket").agg(F.min("id").alias("first"), F.max("id").alias("last")).filter("first < last")
    members = saved(rows.join(small(saved(shared, "similar-buckets")), "bucket").select("bucket", "id", "first").distinct(), "similar-members")
    ids = saved(members.select("id").distinct(), "similar-ids")
    sketches = saved(signed.join(small(ids), "id", "left_semi").select("id", "sketch").dropDuplicates(["id"]), "similar-sketches")

    pairs = members.filter("id > first").select(F.col("id").alias("a"), F.col("first").alias("b")).distinct()
    pairs = saved(likely(pairs, sketches, percent), "similar-pairs")
    links = saved(confirmed(pairs, texts, shingles, percent), "similar-links")
    groups = connected_components(links)

    placed = members.join(groups, members["id"] == groups["node"], "left").select("bucket", "id", F.coalesce("component", "id").alias("component"))
    parts = placed.groupBy("bucket").agg(F.min("component").alias("least"), F.max("component").alias("most"), F.count("*").alias("items"))
    split = saved(parts.filter("least < most and items > 2").select("bucket", "items"), "similar-buckets")
    apart = saved(placed.join(small(split), "bucket"), "similar-unsettled")
    near = pairs_in_small_buckets(apart)
    many = saved(apart.filter(F.col("items") > SMALL_BUCKET).select("id", "component").distinct(), "similar-unsettled")
    near = near.union(alike_by_rare_shingles(many, texts, shingles, percent)).distinct()
    more = saved(likely(near.join(pairs, ["a", "b"], "left_anti"), sketches, percent), "similar-pairs")
    if more.isEmpty():
        return groups
    found = saved(confirmed(more, texts, shingles, percent), "similar-links")
    return connected_components(links.union(found))

