import os
import random
import zlib
from array import array

from tokenizers import Tokenizer

from corpact.llm.packing import best_fit, evolve, pack_documents, pack_sequences, realized, word_ids
from tests.llm.frames import documents

TOKENIZER = os.path.join(os.environ["TOKENIZER_DIR"], "word_bpe_49k.json")
ODD = ["", "<|endoftext|>x a<|startoftext|> ", "É́ é ΣΑΣ İ Straße.", "\x1c a\x85b\xa0c\td  e\r\n", "'s it's 'S", "漢字 ｱ ſ", "\x00", "a​b", "ab,, c., 12.5"]


def test_ids_equal_the_library():
    library = Tokenizer.from_file(TOKENIZER)
    for text in ODD + [" ".join(ODD)]:
        assert list(array("I", word_ids(TOKENIZER).of(text))) == library.encode(text, add_special_tokens=False).ids, repr(text)


def test_pieces_rebuild_the_documents(spark):
    texts = [None, "", "to be or not", "to be or not", "long " * 300, *ODD]
    rows = pack_documents(documents(spark, texts), TOKENIZER, size=64).collect()
    library = Tokenizer.from_file(TOKENIZER)
    for doc_id, text in enumerate(texts):
        ids = [*library.encode(text or "", add_special_tokens=False).ids, 0]
        own = sorted((r for r in rows if r.doc_id == doc_id), key=lambda r: r.piece)
        assert [(r.piece, r.start) for r in own] == [(k, 64 * k) for k in range(-(-len(ids) // 64))]
        for r in own:
            part = ids[r.start : r.start + 64]
            assert r.length == len(part) and r.ids_crc32 == zlib.crc32(array("I", part).tobytes())
    assert_gapless(rows, 64)
    assert pack_documents(documents(spark, []), TOKENIZER).count() == 0


def test_documents_without_id_are_packed(spark):
    docs = documents(spark, ["to be or not", "long " * 100, "long " * 100])
    docs = docs.selectExpr("nullif(nullif(doc_id, 1), 2) as doc_id", "text")
    rows = pack_documents(docs, TOKENIZER, size=64).collect()
    assert sorted((r.doc_id is None, r.piece) for r in rows) == [(False, 0), (True, 0), (True, 0), (True, 1), (True, 1)]
    assert_gapless(rows, 64)


def assert_gapless(rows, size):
    sequences = {}
    for r in rows:
        sequences.setdefault(r.sequence_id, []).append((r.offset, r.length))
    for held in sequences.values():
        at = 0
        for offset, length in sorted(held):
            assert offset == at
            at += length
        assert at <= size
    return sequences


def test_islands_fill_their_sequences(spark):
    rng = random.Random(3)
    lengths = [rng.choice([2048, 5, rng.randrange(1, 2048), rng.randrange(600, 720)]) for _ in range(3000)]
    pieces = spark.createDataFrame([(i, 0, n) for i, n in enumerate(lengths)], "doc_id long, piece int, length long")
    rows = pieces.join(pack_sequences(pieces, 2048, per_island=500), ["doc_id", "piece"]).collect()
    assert len(rows) == len(lengths)
    sequences = assert_gapless(rows, 2048)
    assert len(sequences) <= 1.03 * sum(lengths) / 2048 + 6


def test_evolution_improves_on_best_fit():
    lengths = [6, 4, 4, 3, 3, 2, 2, 2, 2, 2] * 3 + [7, 5, 5]
    first = best_fit(lengths, list(range(len(lengths))), 10, [])
    evolved = evolve(lengths, 10, migrants=[[6, 4]], seed=1)
    assert sorted(i for held in evolved for i in held) == list(range(len(lengths)))
    assert all(sum(lengths[i] for i in held) <= 10 for held in evolved) and len(evolved) <= len(first)
    assert realized([6, 4, 3], [[6, 3], [4, 4], [4]]) == [[0, 2], [1]]
