"""Remove repeated and nearly repeated lines from a corpus, keeping one of each.

Lines are signed by MinHash over character shingles; lines that share a band are
compared exactly, and similar ones form components, of which the first line in
the corpus stays.  Equal lines are one line throughout.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from corpact.llm.components import connected_components
from corpact.llm.shingles import MinHash, character_shingles, text_bytes
from corpact.llm.similar import SMALL_BUCKET, likely, pairs_in_small_buckets, picked, small, with_texts
from corpact.llm.store import saved

#: Short enough that one changed word leaves most of a line's shingles, and long enough that unrelated prose shares few.
SHINGLE_BYTES = 7
#: At 70 % overlap, 24 bands of 4 minima find 99.8 % of the links; at 80 %, all but one in 300,000.
BANDS, ROWS = 24, 4
#: Shorter lines, such as headings, are often alike without being copies: only equal ones repeat each other.
MIN_CHARS = 20
#: Ranges of buckets that one task goes through, one after another.
RANGES = 4
#: Band rows that a task gathers before it looks for buckets of several lines.
HELD_ROWS = 1 << 20
#: Lines of a large bucket that one task compares with as many others.
BLOCK_LINES = 512
#: Bytes of text compared at a time; a longer pair is compared whole.
COMPARED_BYTES = 1 << 18
#: Bits that tell pairs compared together apart; the rest of 64 are a shingle's hash.
OWNER_BITS = 18
WORDED = r"[\p{L}\p{N}]"


def placed_lines(docs: DataFrame) -> DataFrame:
    """(id, doc_id, doc, line, text) of each line that holds a letter or digit; equal lines have equal ids.

    ``doc`` tells apart texts that share a ``doc_id``.
    """
    doc = F.xxhash64("doc_id", "text").alias("doc")
    each = docs.select(F.col("doc_id").cast("long").alias("doc_id"), doc, F.posexplode(F.split("text", "\n")).alias("line", "text"))
    return each.filter(F.col("text").rlike(WORDED)).select(F.xxhash64("text").alias("id"), "doc_id", "doc", "line", "text")


def packed_by_range(bucket: np.ndarray, item: np.ndarray, ranges: int) -> pa.RecordBatch:
    """(range, rows) of parallel arrays: all (bucket, id) of a range of buckets as the bytes of one value."""
    order = np.argsort(bucket.view(np.uint64))
    bucket = bucket[order]
    span = ((bucket.view(np.uint64) >> np.uint64(40)) * np.uint64(ranges) >> np.uint64(24)).astype(np.int32)
    first = np.flatnonzero(np.append(True, span[1:] != span[:-1]))
    offsets = pa.py_buffer((np.append(first, len(span)) * 16).astype(np.int32))
    data = pa.py_buffer(np.column_stack((bucket, item[order])).tobytes())
    return pa.RecordBatch.from_arrays([pa.array(span[first]), pa.Array.from_buffers(pa.binary(), len(first), [None, offsets, data])], ["range", "rows"])


def band_rows(lines: DataFrame, ranges: int) -> DataFrame:
    """(bucket, id) for each band of each line (id, text), packed by range; equal lines of an Arrow batch are signed once."""

    def signed(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        minima = MinHash(BANDS, ROWS)
        for batch in batches:
            ids, first = np.unique(batch.column(0).to_numpy(), return_index=True)
            if len(ids):
                signatures = minima.text_signatures(*packed_texts(batch.column(1).take(pa.array(first))), SHINGLE_BYTES)
                yield packed_by_range(minima.band_keys(signatures).ravel(), np.repeat(ids, BANDS), ranges)

    return lines.select("id", "text").mapInArrow(signed, "range int, rows binary")


class SharedBuckets:
    """Tells which buckets hold several ids, from their rows in any order.

    Rows of such buckets are passed on as soon as that is known.  Only the rows
    of other buckets stay, so memory depends on the number of buckets, not on
    how many rows one of them has.
    """

    def __init__(self) -> None:
        self.alone = np.zeros((0, 3), np.int64)  # bucket, id, rows
        self.known = np.zeros(0, np.int64)
        self.new: list[np.ndarray] = []
        self.waiting = 0

    def add(self, rows: np.ndarray) -> bool:
        """Take rows (bucket, id); true once enough wait to be settled."""
        self.new.append(rows)
        self.waiting += len(rows)
        return self.waiting > max(HELD_ROWS, len(self.alone) + len(self.known))

    def settled(self) -> pa.RecordBatch:
        """(bucket, id, n) of what waited in buckets of several ids; n counts rows."""
        new = np.concatenate([np.zeros((0, 2), np.int64), *self.new])
        bucket, item, n = (np.concatenate(pair) for pair in zip(self.alone.T, (*new.T, np.ones(len(new), np.int64)), strict=True))
        self.new, self.waiting = [], 0
        order = np.argsort(bucket)
        bucket, item, n = bucket[order], item[order], n[order]
        again = bucket[1:] == bucket[:-1]
        known = np.isin(bucket, self.known, assume_unique=False) if len(self.known) else np.zeros(len(bucket), bool)
        near = known | np.append(False, again)[: len(bucket)] | np.append(again, False)[: len(bucket)]
        alone = [c[~near] for c in (bucket, item, n)]
        bucket, item, n, known = (c[near] for c in (bucket, item, n, known))
        order = np.lexsort((item, bucket))
        bucket, item, n, known = (c[order] for c in (bucket, item, n, known))
        if len(bucket):
            first = np.flatnonzero(np.append(True, (bucket[1:] != bucket[:-1]) | (item[1:] != item[:-1])))
            bucket, item, n, known = bucket[first], item[first], np.add.reduceat(n, first), known[first]
        again = bucket[1:] == bucket[:-1]
        several = known | np.append(False, again)[: len(bucket)] | np.append(again, False)[: len(bucket)]
        self.alone = np.column_stack([np.concatenate((a, c[~several])) for a, c in zip(alone, (bucket, item, n), strict=True)])
        self.known = np.union1d(self.known, bucket[several])
        return pa.RecordBatch.from_arrays([pa.array(c[several]) for c in (bucket, item, n)], ["bucket", "id", "n"])


def shared_buckets(rows: DataFrame, partitions: int) -> DataFrame:
    """(bucket, id, n) of all buckets that hold several ids; n counts the rows of each.

    ``rows`` are packed into RANGES ranges for each of ``partitions``.
    """

    def shared(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        last, buckets = None, SharedBuckets()
        for batch in batches:
            for span, packed in zip(batch.column(0).to_pylist(), batch.column(1), strict=True):
                if span != last:
                    yield buckets.settled()
                    last, buckets = span, SharedBuckets()
                if buckets.add(np.frombuffer(packed.as_buffer(), np.int64).reshape(-1, 2)):
                    yield buckets.settled()
        yield buckets.settled()

    dealt = rows.repartitionById(partitions, F.floor(F.col("range") / RANGES).cast("int")).sortWithinPartitions("range")
    return dealt.mapInArrow(shared, "bucket long, id long, n long").groupBy("bucket", "id").agg(F.sum("n").alias("n"))


def sketches(lines: DataFrame) -> DataFrame:
    """(id, sketch) of lines (id, text): the low bytes of their minima."""

    def sketched(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        minima = MinHash(BANDS, ROWS)
        for batch in batches:
            if len(batch):
                signatures = minima.text_signatures(*packed_texts(batch.column(1)), SHINGLE_BYTES)
                yield pa.RecordBatch.from_arrays([batch.column(0), minima.sketches(signatures)], ["id", "sketch"])

    return lines.mapInArrow(sketched, "id long, sketch binary")


def packed_texts(column: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """A string column's bytes and offsets, both from 0."""
    data, offsets = text_bytes(column)
    return data[offsets[0] : offsets[-1]], offsets - offsets[0]


def line_groups(lines: DataFrame, percent: int) -> DataFrame:
    """(node, component) for all lines (id, text) that overlap with others by at least ``percent``.

    The lines of a bucket are first compared with the one that recurs most, from
    which near copies mostly stem.  Only buckets that still hold lines apart are
    searched for links between any two.
    """
    partitions = int(lines.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    members = saved(shared_buckets(band_rows(lines, partitions * RANGES), partitions), "line-buckets")
    texts = picked(lines, saved(members.select("id").distinct(), "line-ids"))
    signed = saved(sketches(texts), "line-sketches")
    pivots = members.groupBy("bucket").agg(F.max_by("id", F.struct("n", "id")).alias("pivot"))
    pairs = members.join(pivots, "bucket").filter("id != pivot").select(F.col("id").alias("a"), F.col("pivot").alias("b")).distinct()
    links = saved(overlapping(saved(likely(pairs, signed, percent), "line-pairs"), texts, percent), "line-links")
    groups = connected_components(links)
    apart = saved(unsettled(members, groups), "line-buckets")
    near = saved(likely(pairs_in_small_buckets(apart).distinct(), signed, percent), "line-pairs")
    more = overlapping(near, texts, percent).union(linked_in_blocks(apart.filter(F.col("items") > SMALL_BUCKET), texts, percent))
    more = saved(more, "line-links")
    return groups if more.isEmpty() else connected_components(links.union(more))


def line_shingles(column: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """The shingles of all texts of a column, one after another, and the number of each shingle's text."""
    data, offsets = packed_texts(column)
    owner = np.repeat(np.arange(len(offsets) - 1), np.diff(offsets))
    starts = np.arange(max(0, len(data) - SHINGLE_BYTES + 1))
    inside = owner[: len(starts)] == owner[SHINGLE_BYTES - 1 :]  # not across two texts
    return character_shingles(data, SHINGLE_BYTES)[inside], owner[: len(starts)][inside]


def distinct_sorted(values: np.ndarray) -> np.ndarray:
    values = np.sort(values)
    return values[np.append(True, values[1:] != values[:-1])[: len(values)]]


def overlapping(pairs: DataFrame, texts: DataFrame, percent: int) -> DataFrame:
    """The pairs (a, b) of lines (id, text) whose shingle sets overlap by at least ``percent``."""

    def distinct(column: pa.Array) -> np.ndarray:
        shingles, owner = line_shingles(column)
        return distinct_sorted(shingles >> np.uint64(OWNER_BITS) | owner.astype(np.uint64) << np.uint64(64 - OWNER_BITS))

    def links(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            at, bytes_before = 0, sum(packed_texts(batch.column(k))[1] for k in (2, 3))
            while at < len(batch):
                end = max(at + 1, int(np.searchsorted(bytes_before, bytes_before[at] + COMPARED_BYTES)))
                some = batch.slice(at, end - at)
                one, other = (distinct(some.column(k)) for k in (2, 3))
                both = np.sort(np.concatenate((one, other)))
                both = both[1:][both[1:] == both[:-1]]
                of, size, more = (np.bincount((x >> np.uint64(64 - OWNER_BITS)).astype(np.int64), minlength=len(some)) for x in (both, one, other))
                yield some.select([0, 1]).filter(pa.array((of > 0) & (100 * of >= percent * (size + more - of))))
                at = end

    return with_texts(pairs, texts).mapInArrow(links, "a long, b long")


def common_shingles(texts: pa.Array, one: np.ndarray, other: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Sizes of all shingle sets, and what each of the texts numbered ``one`` has in common with each of ``other``."""
    shingles, owner = line_shingles(texts)
    _, column, holders = np.unique(shingles, return_inverse=True, return_counts=True)
    shared = holders[column] > 1
    sizes = np.bincount(owner[~shared], minlength=len(texts)).astype(np.float32)
    owner, column = owner[shared], (np.cumsum(holders > 1) - 1)[column[shared]]
    common = np.zeros((len(one), len(other)), np.float32)
    for at in range(0, int(column.max(initial=-1)) + 1, 4096):
        part = (column >= at) & (column < at + 4096)
        held = np.zeros((len(texts), 4096), np.float32)
        held[owner[part], column[part] - at] = 1
        sizes += held.sum(axis=1)
        common += held[one] @ held[other].T
    return sizes, common


def linked_in_blocks(apart: DataFrame, texts: DataFrame, percent: int) -> DataFrame:
    """Pairs (a, b) that connect all lines of a bucket which overlap by at least ``percent``.

    ``apart`` has (bucket, id, component, items).  A bucket falls into blocks of
    some BLOCK_LINES lines, and each task compares two blocks by one matrix
    product.  Only as many pairs become rows as it takes to connect the lines.
    """

    def connected(key: tuple, table: pa.Table) -> pa.Table:
        table = table.combine_chunks()
        ids, component, own = (table.column(c).to_numpy() for c in ("id", "component", "own"))
        one, other = (np.flatnonzero(own == k.as_py()) for k in key[1:])
        if not len(one) or not len(other):
            return pa.table({"a": ids[:0], "b": ids[:0]})
        sizes, common = common_shingles(table.column("text").chunk(0), one, other)
        union = sizes[one][:, None] + sizes[other] - common
        i, j = np.nonzero((100 * common >= percent * union) & (component[one][:, None] != component[other]))
        i, j, least = one[i], other[j], np.arange(len(ids))
        while True:  # every line takes the smallest number among those it is linked to
            before = least.copy()
            np.minimum.at(least, i, before[j])
            np.minimum.at(least, j, before[i])
            if (least == before).all():
                break
        moved = np.flatnonzero(least != np.arange(len(ids)))
        return pa.table({"a": ids[moved], "b": ids[least[moved]]})

    blocks = F.ceil(F.col("items") / BLOCK_LINES).cast("int")
    rows = apart.join(texts, "id").select("bucket", "id", "component", "text", blocks.alias("blocks"), F.pmod(F.xxhash64("id"), blocks).cast("int").alias("own"))
    met = rows.select("*", F.explode(F.sequence(F.lit(0), F.col("blocks") - 1)).alias("other"))
    keyed = met.select("bucket", F.least("own", "other").alias("one"), F.greatest("own", "other").alias("two"), "id", "component", "own", "text")
    return keyed.groupBy("bucket", "one", "two").applyInArrow(connected, "a long, b long")


def unsettled(members: DataFrame, groups: DataFrame) -> DataFrame:
    """(bucket, id, component, items) of buckets of more than two lines that hold several components."""
    placed = members.join(groups, members["id"] == groups["node"], "left").select("bucket", "id", F.coalesce("component", "id").alias("component"))
    parts = placed.groupBy("bucket").agg(F.min("component").alias("least"), F.max("component").alias("most"), F.count("*").alias("items"))
    return placed.join(parts.filter("least < most and items > 2").select("bucket", "items"), "bucket")


def repeated_lines(docs: DataFrame, percent: int = 70, min_chars: int = MIN_CHARS) -> DataFrame:
    """(doc_id, doc, line, kept_doc_id, kept_line) for each line that repeats an earlier one; lines count from 0.

    Lines of at least ``min_chars`` characters repeat each other if their sets of
    seven-byte shingles overlap by at least ``percent``, directly or through other
    lines; shorter ones only if they are equal.  Lines without letters and digits
    don't count.  The kept line is the first by doc_id and position.  Null and
    empty texts have no lines.  Rows with equal doc_id and text are one document;
    ``doc`` tells different texts of one doc_id apart.
    """
    if min_chars < SHINGLE_BYTES:
        raise ValueError(f"min_chars must be at least {SHINGLE_BYTES}")
    lines = placed_lines(docs)
    groups = saved(line_groups(lines.filter(F.length("text") >= min_chars).select("id", "text"), percent), "line-groups")
    placed = lines.join(small(groups), lines["id"] == groups["node"], "left").select(
        F.coalesce("component", "id").alias("component"), F.struct("doc_id", "doc", "line").alias("place")
    )
    kept = placed.groupBy("component").agg(F.min("place").alias("kept"), F.max("place").alias("last")).filter("kept != last")
    kept = saved(kept.select("component", "kept"), "kept-lines")
    return placed.join(small(kept), "component").filter("place != kept").select(
        "place.*", F.col("kept.doc_id").alias("kept_doc_id"), F.col("kept.line").alias("kept_line")
    )


def repeats_by_document(docs: DataFrame, percent: int = 70, min_chars: int = MIN_CHARS) -> DataFrame:
    """Per document that has any: its repeated lines, ascending, and the documents that keep them."""
    repeats = repeated_lines(docs, percent, min_chars)
    return repeats.groupBy("doc_id").agg(
        F.sort_array(F.collect_set("line")).alias("repeated_lines"), F.sort_array(F.collect_set("kept_doc_id")).alias("kept_in")
    )


def without_repeated_lines(docs: DataFrame, percent: int = 70, min_chars: int = MIN_CHARS) -> DataFrame:
    """The documents without their repeated lines, all other columns as they were but for n_chars.

    Documents that are left without letters and digits are dropped: all they said stands elsewhere.
    ``n_chars``, where there is one, follows the new text.
    """
    repeats = repeated_lines(docs, percent, min_chars).groupBy("doc").agg(F.collect_set("line").alias("dropped"))
    rows = docs.select(F.xxhash64("doc_id", "text").alias("doc"), F.struct(*docs.columns).alias("row")).join(repeats, "doc", "left")
    lines = F.filter(F.split("row.text", "\n"), lambda _, i: ~F.array_contains("dropped", i))
    text = F.when(F.col("dropped").isNull(), F.col("row.text")).otherwise(F.array_join(lines, "\n"))
    left = rows.withColumn("text", text).filter(F.col("dropped").isNull() | F.col("text").rlike(WORDED))
    changed = {"text": F.col("text")}
    if "n_chars" in docs.columns:
        changed["n_chars"] = F.length("text").cast(docs.schema["n_chars"].dataType)
    return left.select(*(changed.get(c, F.col("row")[c]).alias(c) for c in docs.columns))
