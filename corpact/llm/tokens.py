"""Token counts of texts under a SentencePiece byte-pair vocabulary.

Counting needs no ids: a text's tokens are its initial symbols less the merges
that byte-pair encoding performs, plus the extra bytes of characters that the
vocabulary lacks.  Merges come from a heap of adjacent pairs over a linked list
of symbols.  No piece of the vocabulary has a space mark after another
character, so a text falls into independent chunks, each a word with the spaces
before it, and a worker remembers the counts of chunks it has met.
"""

from __future__ import annotations

import functools
import heapq
import re

import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

SPACE = "▁"
CHUNK = re.compile(f"{SPACE}*[^{SPACE}]+|{SPACE}+")
REMEMBERED_CHUNKS = 400_000


def merged_length(symbols: str, ranks: dict[str, float]) -> int:
    """Tokens of ``symbols`` after all merges; the lowest rank goes first, then the leftmost pair."""
    pieces: list[str | None] = list(symbols)
    n = len(pieces)
    after = list(range(1, n + 1))
    before = list(range(-1, n - 1))
    pairs = [(ranks[p], i, p) for i in range(n - 1) if (p := symbols[i : i + 2]) in ranks]
    heapq.heapify(pairs)
    left = n
    while pairs:
        _, i, joined = heapq.heappop(pairs)
        piece, j = pieces[i], after[i]
        if piece is None or j >= n or len(piece) + len(pieces[j]) != len(joined) or piece + pieces[j] != joined:
            continue  # one side has merged since the pair was noted
        pieces[i], pieces[j] = joined, None
        left -= 1
        after[i] = k = after[j]
        if k < n:
            before[k] = i
            if (p := joined + pieces[k]) in ranks:
                heapq.heappush(pairs, (ranks[p], i, p))
        if (h := before[i]) >= 0 and (p := pieces[h] + joined) in ranks:
            heapq.heappush(pairs, (ranks[p], h, p))
    return left + sum(len(p.encode()) - 1 for p in pieces if p and len(p) == 1 and p not in ranks)


class TokenCounter(dict):
    """Token counts by word, each with one space before it; words not met yet are counted when looked up.

    A key that starts with a line break stands for text that follows a line
    break directly, without the space.
    """

    def __init__(self, ranks: dict[str, float]):
        super().__init__()
        self.ranks = ranks
        self.whole_texts = any(re.search(f"[^{SPACE}]{SPACE}", p) for p in ranks)

    def __missing__(self, word: str) -> int:
        if len(self) >= REMEMBERED_CHUNKS:
            self.clear()
        self[word] = n = merged_length(word if word[0] == "\n" else SPACE + word, self.ranks)
        return n

    def count(self, text: str | None) -> int:
        """Tokens of a whole text, which gets one leading space; none for null or empty text."""
        if not text:
            return 0
        words = text.replace("\n", " \n").split(" ")
        if text[0] != "\n" and "" not in words and SPACE not in text and " \n" not in text and not self.whole_texts:
            return sum(map(self.__getitem__, words))
        text = SPACE + text.replace(" ", SPACE)
        return sum(merged_length(c, self.ranks) for c in ([text] if self.whole_texts else CHUNK.findall(text)))


@functools.lru_cache(maxsize=2)
def token_counter(model_file: str) -> TokenCounter:
    """The counter for a SentencePiece model file, one for each worker process."""
    import sentencepiece

    model = sentencepiece.SentencePieceProcessor(model_file=model_file)
    own = (i for i in range(model.vocab_size()) if not (model.is_control(i) or model.is_unknown(i) or model.is_byte(i)))
    return TokenCounter({model.id_to_piece(i): -model.get_score(i) for i in own})


def with_token_counts(docs: DataFrame, model_file: str, text: str = "text", into: str = "n_tokens") -> DataFrame:
    """Add the token count of each whole text; null and empty texts have none.

    ``model_file`` is a SentencePiece BPE model with byte fallback that every
    machine can read.  Begin and end tokens aren't counted, and strings that
    look like special tokens are ordinary text.
    """

    @F.pandas_udf("long")
    def counts(texts: pd.Series) -> pd.Series:
        counter = token_counter(model_file)
        return pd.Series([counter.count(t) for t in texts], dtype="int64")

    return docs.withColumn(into, counts(F.col(text)))


def token_report(docs: DataFrame, model_file: str, limit: int = 4096) -> DataFrame:
    """Per document: UTF-8 bytes, tokens, and whether the tokens exceed ``limit``."""
    counted = with_token_counts(docs.select("doc_id", "text"), model_file)
    return counted.select(
        "doc_id",
        F.coalesce(F.octet_length("text"), F.lit(0)).cast("long").alias("n_bytes"),
        "n_tokens",
        (F.col("n_tokens") > limit).alias("over_limit"),
    )
