"""Judge documents by their perplexity under a language model of trusted text.

The model is an interpolated modified Kneser-Ney model of five-byte n-grams.
Counts and probabilities are tables that Spark groups and joins.  For scoring,
the tables are split into shards by context, each small enough to broadcast, and
every document is joined to every shard, which adds up the positions whose
context it holds.  A document is accepted if its perplexity is within the range
usual for trusted text of its language.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from corpact.llm.shingles import texts_of
from corpact.llm.similar import small
from corpact.llm.store import saved

ORDER = 5
#: Positions counted at a time, and different grams that a task holds before it passes them on.
BLOCK = 1 << 20
#: Positions scored at a time, beside the shard that a worker holds.
SCORED = 1 << 18
#: Rows of the model broadcast at a time, about; more take further passes over the documents.
SHARD_ROWS = 4_000_000
#: One trusted document in so many sets the thresholds instead of training the model.
HELD_OUT = 5
#: Share of trusted text to accept: the few good documents beyond it read like most of the junk that would pass with them.
QUANTILE = 0.99
#: With up to so many held-out documents, a language's threshold leaves out only the oddest one.
FEW_HELD_OUT = 200
#: Nats a byte by which a language's threshold is raised, divided by the number of its held-out documents.
MARGIN = 1.0


def suffix(gram, n: int):
    """The last ``n`` bytes of grams, which are numbers with the newest byte lowest."""
    if isinstance(gram, Column):
        return gram.bitwiseAND(F.lit((1 << 8 * n) - 1))
    return gram & ((1 << 8 * n) - 1)


def grams(batch: Iterator[np.ndarray], block: int = BLOCK) -> Iterator[tuple[np.ndarray, np.ndarray]]:
    """Blocks of (gram of each byte and its context, number of the byte's text); texts start as if after line breaks."""
    waiting, owners, size = [], [], 0
    for number, text in enumerate(batch):
        for at in range(0, len(text), block):
            before = text[max(0, at - ORDER + 1) : at] if at else np.full(ORDER - 1, 10, np.uint8)
            data = np.concatenate([before, text[at : at + block]]).astype(np.int64)
            gram = data[ORDER - 1 :].copy()
            for k in range(1, ORDER):
                gram |= data[ORDER - 1 - k : -k] << 8 * k
            waiting.append(gram)
            owners.append(np.full(len(gram), number))
            size += len(gram)
            if size >= block:
                yield np.concatenate(waiting), np.concatenate(owners)
                waiting, owners, size = [], [], 0
    if waiting:
        yield np.concatenate(waiting), np.concatenate(owners)


def gram_counts(docs: DataFrame) -> DataFrame:
    """(gram, n) over all whole texts; each task adds up what it has read before the shuffle."""

    def counted(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        held, counts = np.zeros(0, np.int64), np.zeros(0, np.int64)
        for batch in batches:
            for found, _ in grams(texts_of(batch.column(0))):
                new, n = np.unique(found, return_counts=True)
                held, place = np.unique(np.concatenate([held, new]), return_inverse=True)
                counts = np.bincount(place, np.concatenate([counts, n])).astype(np.int64)
                if len(held) > BLOCK:
                    yield pa.RecordBatch.from_arrays([pa.array(held), pa.array(counts)], ["gram", "n"])
                    held, counts = held[:0], counts[:0]
        yield pa.RecordBatch.from_arrays([pa.array(held), pa.array(counts)], ["gram", "n"])

    return docs.select("text").mapInArrow(counted, "gram long, n long").groupBy("gram").agg(F.sum("n").alias("n"))


def kneser_ney(counts: DataFrame) -> DataFrame:
    """Interpolated modified Kneser-Ney probabilities from the counts of the longest grams.

    Returns (n, gram, p, weight): for grams with a last byte, p is its
    probability after the n - 1 bytes before it; for contexts of n - 1 bytes,
    weight is the share left to shorter contexts.
    """
    levels = {ORDER: saved(counts, "gram-counts")}
    for n in range(ORDER - 1, 0, -1):  # shorter grams count the different bytes seen before them
        levels[n] = saved(levels[n + 1].groupBy(suffix(F.col("gram"), n).alias("gram")).agg(F.count("*").alias("n")), "gram-counts")
    lower, parts = None, []
    for n, level in sorted(levels.items()):
        once, twice, thrice, more = level.agg(*(F.greatest(F.lit(1), F.count_if(F.col("n") == k)) for k in (1, 2, 3, 4))).first()
        share = once / (once + 2 * twice)
        discounts = [min(max(k - (k + 1) * share * b / a, 0.05), k - 0.05) for k, a, b in ((1, once, twice), (2, twice, thrice), (3, thrice, more))]
        discount = F.when(F.col("n") == 1, discounts[0]).when(F.col("n") == 2, discounts[1]).otherwise(discounts[2])
        rows = level.select("gram", "n", discount.alias("off"), F.shiftright("gram", 8).alias("context"))
        contexts = rows.groupBy("context").agg(F.sum("n").alias("total"), (F.sum("off") / F.sum("n")).alias("weight"))
        rows = rows.join(contexts, "context")
        if lower is None:
            rows = rows.withColumn("shorter", F.lit(1 / 256))
        else:
            rows = rows.withColumn("end", suffix(F.col("gram"), n - 1)).join(lower.select(F.col("gram").alias("end"), F.col("p").alias("shorter")), "end")
        lower = saved(rows.select("gram", ((F.col("n") - F.col("off")) / F.col("total") + F.col("weight") * F.col("shorter")).alias("p")), "gram-shares")
        none = F.lit(None).cast("double")
        parts.append(lower.select(F.lit(n).alias("n"), "gram", "p", none.alias("weight")))
        parts.append(contexts.select(F.lit(n), "context", none, "weight"))
    model = parts[0]
    for part in parts[1:]:
        model = model.union(part)
    return model


@dataclass
class Shard:
    """Sorted grams and contexts, by length, of the contexts whose last two bytes fall to this shard."""

    number: int
    shards: int
    levels: list[tuple[np.ndarray, np.ndarray, np.ndarray, np.ndarray]]

    def log_probabilities(self, found: np.ndarray) -> np.ndarray:
        """Natural logarithms for distinct grams; 0 where another shard has the context."""
        mine = shard_of(suffix(found >> 8, 2), self.shards) == self.number
        p = np.full(int(mine.sum()), 1 / 256)
        for n, (held, shares, contexts, weights) in enumerate(self.levels, 1):
            key = suffix(found[mine], n)
            p *= looked_up(contexts, weights, key >> 8, 1.0)
            known = looked_up(held, shares, key, -1.0)
            p = np.where(known >= 0, known, p)
        result = np.zeros(len(found))
        result[mine] = np.log(p)
        return result


def shard_of(context, shards: int):
    """Deals contexts of two bytes out; for numpy arrays and columns alike."""
    return context * 40_503 % 65_536 % shards


def looked_up(keys: np.ndarray, values: np.ndarray, wanted: np.ndarray, default: float) -> np.ndarray:
    if not len(keys):
        return np.full(len(wanted), default)
    at = np.minimum(np.searchsorted(keys, wanted), len(keys) - 1)
    return np.where(keys[at] == wanted, values[at], default)


def load_shard(model: DataFrame, number: int, shards: int) -> Shard:
    """Bring one shard to the driver; grams of up to two bytes, at most 65,792, belong to every shard."""
    context = suffix(F.when(F.col("p").isNotNull(), F.shiftright("gram", 8)).otherwise(F.col("gram")), 2)
    rows = model.filter((F.col("n") <= 2) | (shard_of(context, shards) == number)).toArrow()
    n, gram = (rows.column(c).to_numpy() for c in ("n", "gram"))
    p, weight = (rows.column(c).to_numpy() for c in ("p", "weight"))
    levels = []
    for k in range(1, ORDER + 1):
        parts = []
        for values in (p, weight):
            at = np.flatnonzero((n == k) & ~np.isnan(values))
            at = at[np.argsort(gram[at])]
            parts += [gram[at], values[at]]
        levels.append(tuple(parts))
    return Shard(number, shards, levels)


def with_cross_entropy(docs: DataFrame, model: DataFrame) -> DataFrame:
    """(doc_id, entropy) for each doc_id: mean negative log probability of its whole text's bytes; null without text."""
    shards = max(1, -(-model.count() // SHARD_ROWS))
    context, parts = docs.sparkSession.sparkContext, []
    for number in range(shards):
        shared = context.broadcast(load_shard(model, number, shards))

        def scored(batches: Iterator[pa.RecordBatch], shared=shared) -> Iterator[pa.RecordBatch]:
            for batch in batches:
                totals = np.zeros(len(batch))
                for found, owner in grams(texts_of(batch.column(1)), SCORED):
                    distinct, place = np.unique(found, return_inverse=True)
                    totals += np.bincount(owner, shared.value.log_probabilities(distinct)[place], minlength=len(batch))
                sizes = np.array([len(t) for t in texts_of(batch.column(1))], dtype=np.int64)
                yield pa.RecordBatch.from_arrays([batch.column(0), pa.array(totals), pa.array(sizes)], ["doc_id", "total", "size"])

        part = docs.select(F.col("doc_id").cast("long"), "text").mapInArrow(scored, "doc_id long, total double, size long")
        parts.append(saved(part, "quality-scores") if shards > 1 else part)
    scores = parts[0]
    for part in parts[1:]:
        scores = scores.union(part)
    # Every shard gives the whole size, and so does every copy of a repeated row.
    scores = scores.groupBy("doc_id").agg(F.sum("total").alias("total"), (F.sum("size") / shards).alias("size"))
    return scores.select("doc_id", F.when(F.col("size") > 0, -F.col("total") / F.col("size")).alias("entropy"))


def thresholds(known: DataFrame, quantile: float = QUANTILE) -> DataFrame:
    """(lang, usual) from held-out documents (lang, entropy): the quantile of each language, with a margin.

    A few documents say little about the rest of their language, so the margin
    widens as their number falls.
    """
    shares = [max(0.0, 1 - 1 / n - 1e-9) for n in range(1, FEW_HELD_OUT + 1) if 1 - 1 / n < quantile] + [quantile]
    own = F.element_at(F.percentile_approx("entropy", shares, 10_000), F.least(F.count("*"), F.lit(len(shares))).cast("int"))
    return known.groupBy("lang").agg((own + F.lit(MARGIN) / F.count("*")).alias("usual"))


def judged_documents(docs: DataFrame, trusted: DataFrame, quantile: float = QUANTILE) -> DataFrame:
    """(doc_id, lang, perplexity, threshold, accepted) for every document.

    ``trusted`` has the doc_ids of trusted documents.  A fifth of them is kept
    from training: the given quantile of their perplexities in each language,
    with a margin where they are few, is its threshold.  Documents without a
    language count as one language.  Languages without such documents can't be
    judged: theirs are accepted, as are documents without text.
    ``doc_id`` must be unique in ``docs``.
    """
    trusted = saved(trusted.select(F.col("doc_id").cast("long").alias("doc_id")).filter("doc_id is not null").distinct(), "trusted-ids")
    held_out = F.pmod(F.xxhash64("doc_id"), F.lit(HELD_OUT)) == 0
    taught = docs.filter("text != ''").join(small(trusted.filter(~held_out)), "doc_id", "left_semi")
    model = saved(kneser_ney(gram_counts(taught)), "quality-model")
    scores = saved(with_cross_entropy(docs, model).join(docs.select(F.col("doc_id").cast("long"), "lang"), "doc_id"), "quality-entropies")
    known = scores.join(small(trusted.filter(held_out)), "doc_id", "left_semi").filter("entropy is not null")
    if known.isEmpty() or model.isEmpty():
        none = F.lit(None).cast("double")
        return scores.select("doc_id", "lang", none.alias("perplexity"), none.alias("threshold"), F.lit(True).alias("accepted"))
    usual = saved(thresholds(known, quantile).withColumnRenamed("lang", "known_lang"), "quality-thresholds")
    return scores.join(small(usual), F.col("lang").eqNullSafe(F.col("known_lang")), "left").select(
        "doc_id",
        "lang",
        F.exp("entropy").alias("perplexity"),
        F.exp("usual").alias("threshold"),
        F.coalesce(F.col("entropy") <= F.col("usual"), F.lit(True)).alias("accepted"),
    )


def without_poor_documents(docs: DataFrame, trusted: DataFrame, quantile: float = QUANTILE) -> DataFrame:
    """The accepted documents, all columns as they were."""
    rejected = saved(judged_documents(docs, trusted, quantile).filter("not accepted").select("doc_id"), "rejected-documents")
    return docs.join(small(rejected), "doc_id", "left_anti").select(*docs.columns)
