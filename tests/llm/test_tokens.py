import os
import random

import sentencepiece

from corpact.llm.tokens import token_counter, token_report
from tests.llm.frames import by_id, documents

MODEL = os.path.join(os.environ["TOKENIZER_DIR"], "piece_bpe_32k.model")
ODD = ["", " ", "  a b", "\n", "a\nb", " \n a", "a \nb", "a\n\n\nb", "a  ", "▁a", "a▁ b", "<s>x</s><0x41>", "\x00a", "éé", "ｱ😀 x\t", "ab" * 3000, " " * 70, "word " * 2000, "-" * 999]


def test_counts_equal_the_library():
    library = sentencepiece.SentencePieceProcessor(model_file=MODEL)
    rng = random.Random(1)
    mixed = ["".join(rng.choices(["a", "the ", " ", "\n", "ción", "▁", "Zü", "!!", "0", "漢", "in", "er", " "], k=rng.randrange(40))) for _ in range(2000)]
    for text in ODD + mixed:
        assert token_counter(MODEL).count(text) == len(library.encode(text)), repr(text)


def test_report(spark):
    docs = documents(spark, [None, "", "to be", "naïve " * 4096])
    rows = by_id(token_report(docs, MODEL))
    assert rows[0][1:] == rows[1][1:] == (0, 0, False)
    assert rows[2].n_bytes == 5 and rows[2].n_tokens == 2
    assert rows[3].n_bytes == 7 * 4096 and rows[3].over_limit
    assert token_report(docs.limit(0), MODEL).count() == 0
