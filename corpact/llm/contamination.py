"""Find benchmark items in training documents.

The items form a BM25 inverted index, and every passage of every document
queries it.  Scores are shares of an item's own score, so 1 means that a passage
has all of its words.  Block-max WAND retrieves all items above a threshold
without scoring the others.  An item counts as leaked if the passage also has
most word shingles of its whole text, or of both its question and its answer.
"""

from __future__ import annotations

import re
from bisect import bisect_left
from collections import Counter
from collections.abc import Callable, Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from corpact.llm.store import saved

WORD = re.compile(r"\w+")
SENTENCE_END = re.compile(r"(?<=[.!?])\s+|\n+")
POSTINGS_PER_BLOCK = 64
#: Items indexed and broadcast at a time; larger benchmarks take further passes over the documents.
ITEMS_PER_PASS = 20_000
SEGMENT_CHARS = 1 << 21
K1, B = 1.2, 0.75
#: Share of a score that the most common words may make up together without opening a search.
COMMON_SHARE = 0.3
#: Scores of stretches and items added up at a time.
DENSE_SCORES = 1 << 20


def question_and_answer(text: str) -> tuple[str, str]:
    """An item's text before its last sentence, and that sentence; a single sentence is both."""
    parts = [p for p in SENTENCE_END.split(text) if WORD.search(p)]
    return (" ".join(parts[:-1]) or text, parts[-1]) if parts else (text, text)


def sequences(words: list[int], width: int = 5) -> set[tuple[int, ...]]:
    width = max(1, min(width, len(words)))
    return set(zip(*(words[k:] for k in range(width)), strict=False))


def compared_parts(text: str, number: Callable[[list[str]], list[int]]) -> tuple[set[tuple[int, ...]], ...]:
    """What a passage must have of an item: the shingles of its question, its answer and its whole text.

    They have five words, or fewer in short parts, so that one changed word leaves
    three quarters of them: single words in short answers, pairs at least elsewhere.
    """
    question, answer, whole = (number(WORD.findall(part.lower())) for part in (*question_and_answer(text), text))
    width = lambda words, least: min(5, max(least, (len(words) + 1) // 5))
    return sequences(question, width(question, 2)), sequences(answer, width(answer, 1)), sequences(whole, width(whole, 2))


class Cursor:
    """A place in one word's postings: items ascending, their scores, and each block's highest score."""

    __slots__ = ("at", "item", "items", "most", "peaks", "scores")

    def __init__(self, items: list[int], scores: list[float], peaks: list[float], most: float):
        self.items, self.scores, self.peaks, self.most = items, scores, peaks, most
        self.at, self.item = 0, items[0]

    def seek(self, item: int) -> bool:
        """Move to the first posting of ``item`` or later; false at the end."""
        self.at = bisect_left(self.items, item, self.at)
        if self.at == len(self.items):
            return False
        self.item = self.items[self.at]
        return True

    def block_end(self) -> int:
        return self.items[min(len(self.items), (self.at // POSTINGS_PER_BLOCK + 1) * POSTINGS_PER_BLOCK) - 1]


@dataclass
class WordStatistics:
    """How many items hold each word, over all items, of which ``items`` have words, ``mean`` on average."""

    frequency: dict[str, int]
    items: int
    mean: float


class BenchmarkIndex:
    """Inverted index of (item id, text); items without words are left out.

    Words weigh by ``statistics`` of all items where these are only some of them.
    """

    def __init__(self, items: list[tuple[int | None, str | None]], threshold: float = 0.6, statistics: WordStatistics | None = None):
        self.threshold = threshold
        texts = [(i, t, words) for i, t in items if (words := WORD.findall((t or "").lower()))]
        self.item_ids = [i for i, _, _ in texts]
        self.numbers: dict[str, int] = {}
        number = lambda words: [self.numbers.setdefault(w, len(self.numbers)) for w in words]
        held = [number(words) for _, _, words in texts]
        self.longest = max(map(len, held), default=1)
        self.longest_chars = max((len(t) for _, t, _ in texts), default=1)
        self.parts = [compared_parts(t, number) for _, t, _ in texts]
        if statistics is None:
            own = Counter(w for _, _, words in texts for w in set(words))
            statistics = WordStatistics(own, len(held), sum(map(len, held)) / max(1, len(held)))
        frequency = {n: statistics.frequency[w] for w, n in self.numbers.items()}
        postings: list[list[tuple[int, float]]] = [[] for _ in self.numbers]
        for i, words in enumerate(held):
            norm = K1 * (1 - B + B * len(words) / statistics.mean)
            score = {w: np.log1p((statistics.items - frequency[w] + 0.5) / (frequency[w] + 0.5)) * n * (K1 + 1) / (n + norm) for w, n in Counter(words).items()}
            whole = sum(score.values())
            for w, s in score.items():
                postings[w].append((i, float(s / whole)))
        self.postings = []
        for found in postings:
            numbers, scores = [i for i, _ in found], [s for _, s in found]
            peaks = [max(scores[k : k + POSTINGS_PER_BLOCK]) for k in range(0, len(scores), POSTINGS_PER_BLOCK)]
            self.postings.append((numbers, scores, peaks, max(scores)))
        self.number_rare()

    def number_rare(self) -> None:
        """Lay out the postings of all but the most common words in arrays, for ``promising``."""
        most = np.array([p[3] for p in self.postings])
        count = np.array([len(p[0]) for p in self.postings], dtype=np.int64)
        common = np.argsort(-count, kind="stable")
        count[common[np.cumsum(most[common]) <= COMMON_SHARE * self.threshold]] = 0
        self.count = np.append(count, 0)  # the last entry is for words of no item
        self.start = np.cumsum(self.count) - self.count
        rare = [p for p, n in zip(self.postings, count, strict=True) if n]
        self.items = np.array([i for p in rare for i in p[0]], dtype=np.int64)
        self.scores = np.array([s for p in rare for s in p[1]])

    def promising(self, numbers: np.ndarray, step: int) -> Iterator[int]:
        """The stretches of ``step`` words that, with the next one, may hold an item's share of score.

        The common words' shares are bounded together; the others' are added up by item.
        """
        unknown, width = len(self.numbers), max(1, len(self.item_ids))
        stretch, word = np.divmod(np.unique(np.arange(len(numbers)) // step * (unknown + 1) + numbers), unknown + 1)
        known = self.count[word] > 0
        stretch, word = stretch[known], word[known]
        at_once = max(1, DENSE_SCORES // width)
        for first in range(0, -(-len(numbers) // step), at_once):
            a, b = np.searchsorted(stretch, (first, first + at_once + 1))
            count = self.count[word[a:b]]
            at = np.arange(count.sum()) + np.repeat(self.start[word[a:b]] - np.cumsum(count) + count, count)
            place = np.repeat(stretch[a:b] - first, count) * width + self.items[at]
            sums = np.bincount(place, self.scores[at], minlength=width)
            sums = np.pad(sums, (0, -len(sums) % width + width)).reshape(-1, width)
            likely = (sums[:-1] + sums[1:] >= self.threshold * (1 - COMMON_SHARE) - 1e-9).any(axis=1)
            yield from (first + k for k in np.flatnonzero(likely[:at_once]).tolist())

    def search(self, words: list[int]) -> Iterator[tuple[int, float]]:
        """All items whose share of score for the distinct ``words`` reaches the threshold."""
        cursors = [Cursor(*self.postings[w]) for w in words]
        while cursors:
            cursors.sort(key=lambda c: c.item)
            bound, pivot = 0.0, None
            for c in cursors:
                bound += c.most
                if bound >= self.threshold:
                    pivot = c.item
                    break
            if pivot is None:
                return
            if cursors[0].item < pivot:
                cursors = [c for c in cursors if c.item >= pivot or c.seek(pivot)]
                continue
            here = [c for c in cursors if c.item == pivot]
            after = pivot + 1
            if sum(c.peaks[c.at // POSTINGS_PER_BLOCK] for c in here) >= self.threshold:
                if (score := sum(c.scores[c.at] for c in here)) >= self.threshold:
                    yield pivot, score
            else:  # no item can reach it until a block ends or another word comes in
                after = min([c.block_end() for c in here] + [c.item - 1 for c in cursors[len(here) :]]) + 1
            cursors = [c for c in cursors if c.item >= after or c.seek(after)]

    def leaks(self, text: str | None, overlap: float = 0.75) -> dict[int, tuple[float, float, float, float]]:
        """By item id: score, and shares of the question, the answer and the item's text, for the items in a whole text."""
        found: dict[int, tuple[float, float, float, float]] = {}
        text = text or ""
        step = self.longest
        unknown = len(self.numbers)
        for start in range(0, len(text), SEGMENT_CHARS):
            words = WORD.findall(text[start : start + SEGMENT_CHARS + 2 * self.longest_chars].lower())
            numbers = np.array([self.numbers.get(w, unknown) for w in words], dtype=np.int64)
            # Any item lies within two neighbouring stretches of the longest item's length.
            for k in self.promising(numbers, step):
                own = numbers[k * step : (k + 2) * step].tolist()
                there = None
                for item, score in self.search(list(set(own) - {unknown})):
                    there = there or {n: sequences(own, n) for n in range(1, 6)}
                    shares = [len(part & there[len(next(iter(part)))]) / len(part) for part in self.parts[item]]
                    question, answer, whole = shares
                    if max(whole, min(question, answer)) >= overlap:
                        name = self.item_ids[item]
                        found[name] = max(found.get(name, (0.0, 0.0, 0.0, 0.0)), (score, *shares))
        return found


def item_words(items: DataFrame) -> DataFrame:
    """(part, word, size) for each distinct word of each item (part, text); size is the item's length in words, given once."""
    names = ["part", "word", "size"]

    def listed(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for part, text in zip(*(c.to_pylist() for c in batch.columns), strict=True):
                words = WORD.findall(text.lower())
                distinct = sorted(set(words))
                sizes = [len(words), *[None] * len(distinct)][: len(distinct)]
                columns = [pa.array([part] * len(distinct), pa.int64()), pa.array(distinct, pa.string()), pa.array(sizes, pa.int64())]
                yield pa.RecordBatch.from_arrays(columns, names)

    return items.select("part", "text").mapInArrow(listed, "part long, word string, size long")


def benchmark_leaks(docs: DataFrame, benchmark: DataFrame, threshold: float = 0.6, overlap: float = 0.75) -> DataFrame:
    """(doc_id, item_id, score, question_share, answer_share, text_share) for each benchmark item in each document.

    An item is there if ``overlap`` of its whole text is, or of both its question
    and its answer; so a copy may lack a short answer, but not a long one.
    ``benchmark`` has a unique item_id and a text; items without an id are found
    as one.  Null and empty texts on either side match nothing.
    """
    schema = "doc_id long, item_id long, score double, question_share double, answer_share double, text_share double"
    context = docs.sparkSession.sparkContext
    items = benchmark.select(F.col("item_id").cast("long").alias("item_id"), "text").filter("text is not null")
    passes = max(1, -(-items.count() // ITEMS_PER_PASS))
    items = items.withColumn("part", F.pmod(F.xxhash64("item_id", "text"), F.lit(passes)))
    if passes > 1:
        words = saved(item_words(items), "benchmark-words")
        counts = words.groupBy("word").agg(F.count("*").alias("n"))
        n, mean = words.agg(F.count("size"), F.avg("size")).first()
    found = []
    for number in range(passes):
        mine = sorted(((r.item_id, r.text) for r in items.filter(F.col("part") == number).collect()), key=lambda r: (r[0] is None, r))
        statistics = None
        if passes > 1:
            own = words.filter(F.col("part") == number).select("word").distinct()
            statistics = WordStatistics({r.word: r.n for r in counts.join(own, "word").collect()}, n, mean)
        index = context.broadcast(BenchmarkIndex(mine, threshold, statistics))

        def searched(batches: Iterator[pa.RecordBatch], index=index) -> Iterator[pa.RecordBatch]:
            for batch in batches:
                rows = [(d.as_py(), i, *v) for d, t in zip(*batch.columns, strict=True) for i, v in index.value.leaks(t.as_py(), overlap).items()]
                if rows:
                    types = [pa.int64()] * 2 + [pa.float64()] * 4
                    yield pa.RecordBatch.from_arrays([pa.array(c, t) for c, t in zip(zip(*rows, strict=True), types, strict=True)], [c.split()[0] for c in schema.split(", ")])

        leaks = docs.select(F.col("doc_id").cast("long"), "text").mapInArrow(searched, schema)
        found.append(saved(leaks, "benchmark-leaks") if passes > 1 else leaks)
    leaks = found[0]
    for more in found[1:]:
        leaks = leaks.unionByName(more)
    return leaks


def without_benchmark_leaks(docs: DataFrame, benchmark: DataFrame) -> DataFrame:
    """The documents in which no benchmark item was found, all columns as they were."""
    leaked = saved(benchmark_leaks(docs, benchmark).select("doc_id").distinct(), "leaked-documents")
    return docs.join(leaked, "doc_id", "left_anti").select(*docs.columns)
