"""Score texts by a log-bilinear neural language model learned from the corpus itself.

The model predicts each word from the two before it.  Its alphabet has one unit
for each of the most frequent words, and one for each group of rarer words with
like endings; within a group, words share the probability by their counts in
the whole corpus.  All tasks train copies of the parameters by noise-contrastive
estimation, which needs no sums over the alphabet, and Spark averages them after
each round.  For scoring, the sums over the alphabet are worked out once for
every pair of units, by matrix products, so that probabilities add up to one.

Words are told apart by 64-bit hashes.
"""

from __future__ import annotations

import math
from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from corpact.llm.shingles import texts_of, word_hashes
from corpact.llm.store import saved

#: Frequent words with a unit of their own, and groups of the others.
OWN, ENDINGS = 512, 512
UNITS = OWN + ENDINGS
#: The context of a text's first words.
START = UNITS
WIDTH = 24
#: Counts of so many of the most frequent words at most are broadcast; those of others are joined.
FREQUENT = 1 << 18
#: The token that ends each text.
END = 0
#: Tokens handled at a time.
BLOCK = 1 << 19
#: Each round trains on its own part of the texts.
ROUNDS = 3
#: Every token is an example; a small corpus is gone over until it has given so many.
PRACTICE = 2_000_000
MINIBATCH, NOISE, RATE = 512, 64, 0.1
#: Parameters that travel in one row while they are averaged.
SLICE = 4096
_SHAPES = ((UNITS + 1, WIDTH), (UNITS + 1, WIDTH), (UNITS, WIDTH), (UNITS,))
_BLANKS = np.isin(np.arange(256), [0x20, *range(0x09, 0x0E)])


def word_endings(text: np.ndarray) -> np.ndarray:
    """The group of each word of a text by its last two bytes, in either case."""
    solid = ~_BLANKS[text]
    last = np.flatnonzero(solid & ~np.append(solid[1:], False))
    pair = (text[last] | 32).astype(np.int64) * 256 + (text[np.maximum(last - 1, 0)] | 32)
    return (pair * 40_503 >> 5) % ENDINGS


@dataclass
class Tokens:
    """The tokens of some whole texts, one after another: hashes, groups and the number of each token's text."""

    words: np.ndarray
    endings: np.ndarray
    owners: np.ndarray


def token_blocks(column: pa.Array) -> Iterator[Tokens]:
    """All tokens of a column of texts, in blocks of whole texts."""
    words, endings, sizes, first = [], [], [], 0
    for number, text in enumerate(texts_of(column)):
        found = word_hashes(text).view(np.int64)
        words += found, [END]
        endings += word_endings(text), [0]
        sizes.append(len(found) + 1)
        if number + 1 == len(column) or sum(sizes) >= BLOCK:
            owners = np.repeat(np.arange(first, number + 1), sizes)
            yield Tokens(np.concatenate(words).astype(np.int64), np.concatenate(endings).astype(np.int64), owners)
            words, endings, sizes, first = [], [], [], number + 1


def word_counts(texts: DataFrame) -> DataFrame:
    """(word, ending, n, learned) over all texts (text, learn): tokens in all of them and in those to learn from."""
    names = ["word", "ending", "n", "learned"]

    def counted(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        held = [np.zeros(0, np.int64)] * 4
        for batch in batches:
            learn = batch.column(1).to_numpy(zero_copy_only=False).astype(np.int64)
            for tokens in token_blocks(batch.column(0)):
                new = [tokens.words, tokens.endings, np.ones(len(tokens.words), np.int64), learn[tokens.owners]]
                word, ending, n, learned = (np.concatenate(pair) for pair in zip(held, new, strict=True))
                word, first, place = np.unique(word, return_index=True, return_inverse=True)
                held = [word, ending[first], *(np.bincount(place, c, len(word)).astype(np.int64) for c in (n, learned))]
                if len(word) > BLOCK:
                    yield pa.RecordBatch.from_arrays([pa.array(c) for c in held], names)
                    held = [c[:0] for c in held]
        yield pa.RecordBatch.from_arrays([pa.array(c) for c in held], names)

    rows = texts.select("text", "learn").mapInArrow(counted, "word long, ending long, n long, learned long")
    return rows.groupBy("word").agg(F.first("ending").alias("ending"), F.sum("n").alias("n"), F.sum("learned").alias("learned"))


def frequent_words(counts: DataFrame) -> pa.Table:
    """The end token and the words whose count reaches a bound that at most FREQUENT words do.

    No other word stands for more than one token in FREQUENT, so a join on those has no hot keys.
    """
    level = F.floor(F.log2("n") * 8)
    reached, bound = 0, None
    for row in counts.groupBy(level.alias("level")).count().orderBy(F.desc("level")).collect():
        reached += row["count"]
        if reached > FREQUENT:
            break
        bound = row["level"]
    chosen = (F.col("word") == END) | (F.lit(False) if bound is None else level >= bound)
    return counts.filter(chosen).toArrow().sort_by("word")


class Alphabet:
    """Units of words: ``own`` holds the sorted words with a unit each."""

    def __init__(self, frequent: pa.Table):
        words, n = (frequent.column(c).to_numpy() for c in ("word", "n"))
        order = np.lexsort((words, -n, words != END))
        self.own = np.sort(words[order[:OWN]])

    def units(self, words: np.ndarray, endings: np.ndarray) -> np.ndarray:
        at = np.minimum(np.searchsorted(self.own, words), len(self.own) - 1)
        return np.where(self.own[at] == words, at, OWN + endings)


def contexts(units: np.ndarray, owners: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """The units one and two tokens before each token, START where the text begins."""
    found = []
    for back in (1, 2):
        before = np.full(len(units), START)
        same = owners[back:] == owners[:-back]
        before[back:][same] = units[:-back][same]
        found.append(before)
    return found[0], found[1]


def row_sums(places: np.ndarray, rows: np.ndarray, into: np.ndarray) -> None:
    """Fill the table ``into`` with ``rows`` added up by place."""
    cells = places[:, None] * WIDTH + np.arange(WIDTH)
    into[:] = np.bincount(cells.ravel(), rows.ravel(), into.size).reshape(into.shape)


class Parameters:
    """Vectors of both context places, vectors of the predicted units and their biases, in one flat array."""

    def __init__(self, flat: np.ndarray):
        self.flat, self.parts, at = flat, [], 0
        for shape in _SHAPES:
            size = int(np.prod(shape))
            self.parts.append(flat[at : at + size].reshape(shape))
            at += size

    @classmethod
    def initial(cls, shares: np.ndarray) -> Parameters:
        """Small random vectors, and biases that give each unit its share of the corpus."""
        size = sum(int(np.prod(shape)) for shape in _SHAPES)
        model = cls(np.random.default_rng(1).normal(0, 0.1, size).astype(np.float32))
        model.parts[3][:] = np.log(shares)
        return model

    def train(self, near: np.ndarray, far: np.ndarray, target: np.ndarray, noise: np.ndarray, log_noise: np.ndarray, squares: np.ndarray) -> None:
        """One Adagrad step of noise-contrastive estimation; all examples share the drawn ``noise``."""
        before, further, after, bias = self.parts
        guess = before[near] + further[far]
        real, drawn = after[target], after[noise]
        logistic = lambda x: 1 / (1 + np.exp(-x))
        miss = logistic((guess * real).sum(axis=1) + bias[target] - log_noise[target]) - 1
        taken = logistic(guess @ drawn.T + bias[noise] - log_noise[noise])
        pull = miss[:, None] * real + taken @ drawn
        step = Parameters(np.empty_like(self.flat))
        row_sums(near, pull, step.parts[0])
        row_sums(far, pull, step.parts[1])
        row_sums(np.append(target, noise), np.concatenate([miss[:, None] * guess, taken.T @ guess]), step.parts[2])
        step.parts[3][:] = np.bincount(np.append(target, noise), np.append(miss, taken.sum(axis=0)), UNITS)
        step.flat /= np.float32(np.sqrt(len(target)))
        squares += step.flat * step.flat
        self.flat -= np.float32(RATE) * step.flat / np.sqrt(squares)

    def log_sums(self) -> np.ndarray:
        """For each pair of units before a word, the logarithm of the sum over all units that may follow."""
        before, further, after, bias = self.parts
        sums = np.empty((UNITS + 1, UNITS + 1), np.float32)
        for near in range(UNITS + 1):
            scores = (before[near] + further) @ after.T
            scores += bias
            most = scores.max(axis=1)
            scores -= most[:, None]
            sums[near] = np.log(np.exp(scores, out=scores).sum(axis=1)) + most
        return sums


def trained_once(texts: DataFrame, start: Parameters, alphabet: Alphabet, shares: np.ndarray, passes: int, seed: int) -> Parameters:
    """The parameters after every task has trained its own copy on its texts, averaged by the examples each has seen.

    Every token is an example ``passes`` times, in random order.
    """
    names = ["slice", "seen", "values"]
    log_noise = np.log(NOISE * shares).astype(np.float32)
    reach = np.cumsum(shares)

    def trained(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        model, draw, seen = Parameters(start.flat.copy()), np.random.default_rng(seed), 0
        squares = np.full_like(model.flat, 0.1)
        for batch in batches:
            for tokens in token_blocks(batch.column(0)):
                units = alphabet.units(tokens.words, tokens.endings)
                near, far = contexts(units, tokens.owners)
                chosen = draw.permuted(np.tile(np.arange(len(units)), (passes, 1)), axis=1).ravel()
                for at in range(0, len(chosen), MINIBATCH):
                    some = chosen[at : at + MINIBATCH]
                    noise = np.minimum(np.searchsorted(reach, draw.random(NOISE)), UNITS - 1)
                    model.train(near[some], far[some], units[some], noise, log_noise, squares)
                seen += len(chosen)
        if seen:
            slices = [(model.flat[at : at + SLICE].astype(np.float64) * seen).tobytes() for at in range(0, len(model.flat), SLICE)]
            yield pa.RecordBatch.from_arrays([pa.array(range(len(slices))), pa.array([seen] * len(slices)), pa.array(slices)], names)

    def added(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        sums: dict[int, list] = {}
        for batch in batches:
            for number, seen, values in zip(*(c.to_pylist() for c in batch.columns), strict=True):
                held = sums.setdefault(number, [0, 0.0])
                held[0] += seen
                held[1] = held[1] + np.frombuffer(values)
        columns = [list(sums), [s for s, _ in sums.values()], [v.tobytes() for _, v in sums.values()]]
        yield pa.RecordBatch.from_arrays([pa.array(c, t) for c, t in zip(columns, (pa.int64(), pa.int64(), pa.binary()), strict=True)], names)

    schema = "slice long, seen long, values binary"
    rows = texts.select("text").mapInArrow(trained, schema).repartition("slice").mapInArrow(added, schema).collect()
    if not rows:
        return start
    return Parameters(np.concatenate([np.frombuffer(r["values"]) / r["seen"] for r in sorted(rows)]).astype(np.float32))


@dataclass
class LanguageModel:
    """All that scoring needs of the corpus but the counts of rare words."""

    alphabet: Alphabet
    parameters: Parameters
    log_sums: np.ndarray
    words: np.ndarray
    learned: np.ndarray
    log_group: np.ndarray  # log10 of the words counted in each unit, 0 for units of one word
    total: int
    distinct: int


def learned_model(texts: DataFrame, counts: DataFrame) -> LanguageModel:
    """Train on the texts (text, learn, part) that are to be learned from; ``counts`` are their :func:`word_counts`."""
    frequent = frequent_words(counts)
    alphabet = Alphabet(frequent)
    words, endings, learned = (frequent.column(c).to_numpy() for c in ("word", "ending", "learned"))
    total, distinct = counts.agg(F.coalesce(F.sum("learned"), F.lit(0)), F.count_if(F.col("learned") > 0)).first()
    # One more than its count for each word, and one for words never met.
    mass = np.ones(UNITS)
    for ending, size in counts.groupBy("ending").agg(F.sum(F.col("learned") + 1)).collect():
        mass[OWN + ending] += size
    if len(words):
        units = alphabet.units(words, endings)
        own = units < OWN
        mass[units[own]] = learned[own] + 1
        np.subtract.at(mass, OWN + endings[own], learned[own] + 1)
    shares = mass / mass.sum()
    model, passes = Parameters.initial(shares), math.ceil(PRACTICE / max(total, 1))
    for number in range(ROUNDS if total else 0):
        model = trained_once(texts.filter(F.col("learn") & (F.col("part") == number)), model, alphabet, shares, passes, number)
    log_group = np.where(np.arange(UNITS) < OWN, 0.0, np.log10(mass))
    return LanguageModel(alphabet, model, model.log_sums(), words, learned, log_group, total, distinct)


def text_scores(docs: DataFrame, model: LanguageModel) -> DataFrame:
    """Per document: tokens, and known tokens and scores as far as frequent words go; ``rare`` lists the others."""
    shared = docs.sparkSession.sparkContext.broadcast(model)
    rare = pa.list_(pa.struct([("word", pa.int64()), ("n", pa.int64())]))
    names = ["doc_id", "held_out", "n_tokens", "n_known", "counted", "score", "rare"]

    def scored(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        m: LanguageModel = shared.value
        before, further, after, bias = m.parameters.parts
        log_counts = np.log10(m.learned + 1.0)
        for batch in batches:
            sums, lists, sizes = np.zeros((4, len(batch))), [], np.zeros(len(batch), np.int64)
            for tokens in token_blocks(batch.column(2)):
                units, owners = m.alphabet.units(tokens.words, tokens.endings), tokens.owners
                near, far = contexts(units, owners)
                chance = np.einsum("ij,ij->i", before[near] + further[far], after[units]) + bias[units] - m.log_sums[near, far]
                at = np.minimum(np.searchsorted(m.words, tokens.words), len(m.words) - 1)
                frequent = m.words[at] == tokens.words
                counted = np.where(frequent, log_counts[at], 0.0)
                score = chance / np.log(10) - m.log_group[units] + np.where(units < OWN, 0.0, counted)
                for k, values in enumerate((None, frequent & (m.learned[at] > 0), counted, score)):
                    sums[k] += np.bincount(owners, values, len(batch))
                owner, word = owners[~frequent], tokens.words[~frequent]
                order = np.lexsort((word, owner))
                owner, word = owner[order], word[order]
                first = np.flatnonzero(np.append(True, (owner[1:] != owner[:-1]) | (word[1:] != word[:-1]))[: len(word)])
                lists.append(pa.StructArray.from_arrays([pa.array(word[first]), pa.array(np.diff(np.append(first, len(word))))], ["word", "n"]))
                sizes += np.bincount(owner[first], minlength=len(batch))
            if len(batch):
                offsets = pa.array(np.append(0, np.cumsum(sizes)).astype(np.int32))
                columns = [pa.array(sums[0].astype(np.int64)), pa.array(sums[1].astype(np.int64)), pa.array(sums[2]), pa.array(sums[3])]
                yield pa.RecordBatch.from_arrays([*batch.columns[:2], *columns, pa.ListArray.from_arrays(offsets, pa.concat_arrays(lists)).cast(rare)], names)

    schema = "doc_id long, held_out boolean, n_tokens long, n_known long, counted double, score double, rare array<struct<word: long, n: long>>"
    return docs.select(F.col("doc_id").cast("long"), "held_out", "text").mapInArrow(scored, schema)


def scored_documents(docs: DataFrame, held_out: Column) -> DataFrame:
    """Score every whole text by a model of those that aren't ``held_out``.

    Returns doc_id, held_out, n_tokens (words and an end token), n_known (tokens
    that occur in the training texts), train_tokens, base_score (by word counts
    alone, one added to each) and score, the model's log10 probability of the
    text.  Null and empty texts hold only the end token.  Where ``held_out`` is
    null, as by a null ``doc_id``, the text is learned from.  Repeated rows are
    scored one by one and counted as often as they occur.
    """
    held_out = F.coalesce(held_out, F.lit(False))
    part = F.pmod(F.xxhash64("doc_id"), F.lit(ROUNDS))
    texts = docs.select("doc_id", "text", held_out.alias("held_out"), (~held_out).alias("learn"), part.alias("part"))
    counts = saved(word_counts(texts), "word-counts")
    model = learned_model(texts, counts)
    scores = saved(text_scores(texts, model).withColumn("row", F.monotonically_increasing_id()), "text-scores")
    rare = scores.select("row", F.inline("rare")).join(counts.filter("learned > 0").select("word", "learned"), "word")
    sums = rare.groupBy("row").agg(F.sum("n").alias("more_known"), F.sum(F.col("n") * F.log10(F.col("learned") + 1)).alias("more"))
    more = F.coalesce("more", F.lit(0.0))
    base = F.col("counted") + more - F.col("n_tokens") * F.log10(F.lit(float(model.total + model.distinct + 1)))
    return scores.join(sums, "row", "left").select(
        "doc_id",
        "held_out",
        "n_tokens",
        (F.col("n_known") + F.coalesce("more_known", F.lit(0))).alias("n_known"),
        F.lit(model.total).cast("long").alias("train_tokens"),
        base.alias("base_score"),
        (F.col("score") + more).alias("score"),
    )
