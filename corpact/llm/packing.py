"""Pack tokenized documents into as few fixed-length training sequences as possible.

Documents become token ids, and those longer than a sequence are cut into
pieces.  Full pieces fill a sequence alone; the rest are dealt at random to
islands of bounded size, which a grouping genetic algorithm packs: a child takes
over whole well-filled sequences of one parent, loses the other parent's
sequences that hold the same pieces, and places what was displaced by best fit.
After each epoch every island passes the length patterns of its fullest
sequences to the next one.  An island that reaches its lower bound stops.
"""

from __future__ import annotations

import functools
import random
import re
import struct
import zlib
from array import array
from collections import defaultdict
from collections.abc import Iterator
from itertools import chain

import pandas as pd
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from corpact.llm.store import saved

PIECES_PER_ISLAND = 4_000
#: Words whose ids a worker keeps, about 60 MB; most words beyond the common ones never come back.
REMEMBERED_WORDS = 250_000
PLAIN_WORD = re.compile("([a-zß-öø-ÿA-ZÀ-ÖØ-Þ]+)([.,]?)")
#: Byte-level vocabularies write the bytes that have no visible Latin-1 character as the letters from U+0100 on.
_UNSEEN = [b for b in range(256) if b <= 32 or 127 <= b <= 160 or b == 173]
BYTE_LETTERS = {b: 256 + k for k, b in enumerate(_UNSEEN)}
ID_BYTES = struct.Struct("<I").pack
PIECE_SCHEMA = "doc_id long, piece int, start long, length long, ids_crc32 long"
PACKED_SCHEMA = "doc_id long, piece int, sequence_id long, offset long"

Bins = list[list[int]]


class WordIds(dict):
    """Token ids of text between blanks, as little-endian 32-bit bytes, looked up in the tokenizer once.

    Holds for tokenizers that drop white space and split there before merging.
    Plain Latin words skip the tokenizer's text clean-up where that changes nothing.
    """

    def __init__(self, tokenizer_file: str):
        from tokenizers import Tokenizer

        super().__init__({"": b""})
        self.tokenizer = Tokenizer.from_file(tokenizer_file)
        self.words: dict[str, bytes] = {}
        self.stop = {mark: self.encoded(mark) for mark in (".", ",")}
        self.plain = all(self.encoded(w) == self.merged(*PLAIN_WORD.fullmatch(w).groups()) for w in ("Àÿß", "The,", "éàíñöüaçèê."))

    def encoded(self, word: str) -> bytes:
        return array("I", self.tokenizer.encode(word, add_special_tokens=False).ids).tobytes()

    def merged(self, letters: str, mark: str) -> bytes:
        word = letters.lower()
        if (ids := self.words.get(word)) is None:
            known = word if word.isascii() else word.encode().decode("latin-1").translate(BYTE_LETTERS)
            self.words[word] = ids = b"".join([ID_BYTES(t.id) for t in self.tokenizer.model.tokenize(known)])
        return ids + self.stop[mark] if mark else ids

    def __missing__(self, word: str) -> bytes:
        if len(self) >= REMEMBERED_WORDS:
            self.clear()
            self.words.clear()
            self[""] = b""
        plain = PLAIN_WORD.fullmatch(word) if self.plain else None
        self[word] = ids = self.merged(*plain.groups()) if plain else self.encoded(word)
        return ids

    def of(self, text: str | None) -> bytes:
        return b"".join(map(self.__getitem__, (text or "").replace("\n", " ").split(" ")))


@functools.lru_cache(maxsize=2)
def word_ids(tokenizer_file: str) -> WordIds:
    """The id cache for a tokenizer file, one for each worker process."""
    return WordIds(tokenizer_file)


def tokenized_pieces(docs: DataFrame, tokenizer_file: str, size: int, end_id: int = 0) -> DataFrame:
    """Cut each whole text's ids, with ``end_id`` after them, into pieces of at most ``size`` tokens.

    Null text is empty: its one piece is the end id alone.
    """
    end = array("I", [end_id]).tobytes()
    arrow = pa.schema([("doc_id", pa.int64()), ("piece", pa.int32()), ("start", pa.int64()), ("length", pa.int64()), ("ids_crc32", pa.int64())])

    def pieces(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        known = word_ids(tokenizer_file)
        for batch in batches:
            rows = []
            for doc_id, text in zip(batch.column(0).to_pylist(), batch.column(1), strict=True):
                ids = known.of(text.as_py()) + end
                cuts = range(0, len(ids), 4 * size)
                rows += [(doc_id, k, at // 4, len(part := ids[at : at + 4 * size]) // 4, zlib.crc32(part)) for k, at in enumerate(cuts)]
            yield pa.RecordBatch.from_arrays([pa.array(c, t) for c, t in zip(zip(*rows, strict=True), arrow.types, strict=True)] if rows else [pa.array([], t) for t in arrow.types], schema=arrow)

    return docs.select(F.col("doc_id").cast("long"), "text").mapInArrow(pieces, PIECE_SCHEMA)


def best_fit(lengths: list[int], items: list[int], size: int, bins: Bins) -> Bins:
    """Place ``items``, longest first, each in the fullest sequence of ``bins`` that still takes it."""
    by_room: dict[int, list[list[int]]] = defaultdict(list)
    rooms = 0  # bit r is set if a sequence has exactly r tokens of room
    for held in bins:
        room = size - sum(lengths[i] for i in held)
        by_room[room].append(held)
        rooms |= 1 << room
    for item in sorted(items, key=lambda i: -lengths[i]):
        length = lengths[item]
        fitting = rooms >> length
        if fitting:
            room = length + (fitting & -fitting).bit_length() - 1
            held = by_room[room].pop()
            if not by_room[room]:
                rooms ^= 1 << room
        else:
            room, held = size, []
            bins.append(held)
        held.append(item)
        by_room[room - length].append(held)
        rooms |= 1 << (room - length)
    return bins


def inject(lengths: list[int], size: int, packing: Bins, chosen: Bins) -> Bins:
    """A child of ``packing`` that takes over the sequences ``chosen`` whole."""
    taken = set(chain.from_iterable(chosen))
    untouched, displaced = [], []
    for held in packing:
        if taken.isdisjoint(held):
            untouched.append(held[:])
        else:
            displaced += [i for i in held if i not in taken]
    return best_fit(lengths, displaced, size, untouched + [held[:] for held in chosen])


def fitness(lengths: list[int], size: int, packing: Bins) -> tuple[int, float]:
    """Fewer sequences are better; among equals, unevenly filled ones, whose gaps can still take pieces."""
    return len(packing), -sum((sum(lengths[i] for i in held) / size) ** 2 for held in packing)


def realized(lengths: list[int], patterns: list[list[int]]) -> Bins:
    """Sequences with the given length patterns, as far as the island has pieces of those lengths."""
    free: dict[int, list[int]] = defaultdict(list)
    for i, length in enumerate(lengths):
        free[length].append(i)
    found = []
    for pattern in patterns:
        held = [free[n].pop() for n in pattern if free.get(n)]
        if len(held) == len(pattern):
            found.append(held)
        else:
            for i in held:
                free[lengths[i]].append(i)
    return found


def evolve(lengths: list[int], size: int, migrants: list[list[int]], seed: int, population: int = 4, generations: int = 12) -> Bins:
    """Pack pieces of the given lengths; ``migrants`` are length patterns of full sequences elsewhere."""
    least = -(-sum(lengths) // size)
    best = best_fit(lengths, list(range(len(lengths))), size, [])
    if len(best) <= least:
        return best
    rng = random.Random(seed)
    score = functools.partial(fitness, lengths, size)
    people = [best, inject(lengths, size, best, realized(lengths, migrants))]
    while len(people) < population:
        start = rng.sample(range(len(lengths)), len(lengths) // 3)
        apart = set(start)
        packed = best_fit(lengths, start, size, [])
        people.append(best_fit(lengths, [i for i in range(len(lengths)) if i not in apart], size, packed))
    for _ in range(generations):
        people.sort(key=score)
        if len(people[0]) <= least:
            break
        one, other = people[0], rng.choice(people[1:])
        full = sorted(other, key=lambda held: size - sum(lengths[i] for i in held))[: max(1, len(other) // 2)]
        people[-1] = inject(lengths, size, one, rng.sample(full, max(1, len(full) // 2)))
    return min(people, key=score)


def pack_sequences(pieces: DataFrame, size: int, epochs: int = 2, per_island: int = PIECES_PER_ISLAND) -> DataFrame:
    """Give each piece (doc_id, piece, length up to ``size``) a sequence_id and its offset there.

    Islands hold ``per_island`` pieces on average, however many there are, so
    no task grows with the corpus.  Equal input gives equal packings, also when
    tasks are run again.
    """
    partial = pieces.filter(F.col("length") < size)
    islands = max(1, -(-partial.count() // per_island))
    dealt = partial.select("doc_id", "piece", "length", F.pmod(F.xxhash64("doc_id", "piece"), F.lit(islands)).alias("island"))
    migrants = pieces.sparkSession.createDataFrame([], "island long, patterns array<array<int>>")

    def packed(mine: pd.DataFrame, arrived: pd.DataFrame) -> tuple[pd.DataFrame, list[int], Bins]:
        mine = mine.sort_values(["length", "doc_id", "piece"], ascending=[False, True, True], ignore_index=True)
        lengths = mine["length"].tolist()
        patterns = [list(p) for some in arrived["patterns"] for p in some]
        return mine, lengths, evolve(lengths, size, patterns, seed=int(mine["island"].iloc[0]) if len(mine) else 0)

    def elites(mine: pd.DataFrame, arrived: pd.DataFrame) -> pd.DataFrame:
        if mine.empty:
            return pd.DataFrame({"island": [], "patterns": []})
        mine, lengths, bins = packed(mine, arrived)
        full = [[lengths[i] for i in held] for held in bins if sum(lengths[i] for i in held) == size][: len(bins) // 4]
        return pd.DataFrame({"island": [(mine["island"].iloc[0] + 1) % islands], "patterns": [full]})

    def placed(mine: pd.DataFrame, arrived: pd.DataFrame) -> pd.DataFrame:
        if mine.empty:
            return pd.DataFrame({"doc_id": [], "piece": [], "sequence_id": [], "offset": []})
        mine, lengths, bins = packed(mine, arrived)
        order, sequence, offset = [], [], []
        for k, held in enumerate(bins):
            at = 0
            for i in held:
                order.append(i)
                sequence.append(int(mine["island"].iloc[0]) << 32 | k)
                offset.append(at)
                at += lengths[i]
        return mine.loc[order, ["doc_id", "piece"]].assign(sequence_id=sequence, offset=offset)

    for _ in range(epochs - 1 if islands > 1 else 0):
        both = dealt.groupBy("island").cogroup(migrants.groupBy("island"))
        migrants = saved(both.applyInPandas(elites, "island long, patterns array<array<int>>"), "packing-migrants")
    mixed = dealt.groupBy("island").cogroup(migrants.groupBy("island")).applyInPandas(placed, PACKED_SCHEMA)
    alone = pieces.filter(F.col("length") == size).select(
        "doc_id", "piece", (-1 - F.monotonically_increasing_id()).alias("sequence_id"), F.lit(0).cast("long").alias("offset")
    )
    return mixed.unionByName(alone)


def pack_documents(docs: DataFrame, tokenizer_file: str, size: int = 2048) -> DataFrame:
    """Tokenize, cut and pack whole documents: one row per piece with its place in a sequence.

    ``doc_id`` must be unique where there is one; documents without are packed
    too.  An empty table gives an empty result.
    """
    nameless = F.when(F.col("doc_id").isNull(), F.monotonically_increasing_id())
    pieces = saved(tokenized_pieces(docs, tokenizer_file, size).withColumn("nameless", nameless), "packing-pieces")
    # Pieces without a doc_id go by their row's number and a negative piece, which no other piece has.
    key = F.coalesce("doc_id", "nameless").alias("key")
    part = F.when(F.col("doc_id").isNull(), -1 - F.col("piece")).otherwise(F.col("piece")).alias("part")
    keyed = pieces.select(key, part, "*").drop("nameless")
    packed = pack_sequences(keyed.select(F.col("key").alias("doc_id"), F.col("part").alias("piece"), "length"), size)
    placed = packed.select(F.col("doc_id").alias("key"), F.col("piece").alias("part"), "sequence_id", "offset")
    return keyed.join(placed, ["key", "part"]).drop("key", "part")
