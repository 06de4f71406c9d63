import hashlib

import pytest
from pyspark.sql import functions as F

from corpact.llm.fill_middle import infill_report, move_middle, put_middle_back, with_infill
from tests.llm.frames import by_id, documents

TEXTS = [None, "", "a", "<", "naïve café — 東京 😀", "has a <M> mark", "<P", "S>", "a<\n>b" * 50, "é" * 20_000, "plain words " * 9, *(f"text number {i} <" for i in range(200))]


def rearranged(doc_id: int | None, text: str | None) -> tuple[str, str, int | None, int | None]:
    """The rule in plain Python: (output, form, prefix characters, middle characters)."""
    text = text or ""
    digest = hashlib.sha256(f"1:{'' if doc_id is None else doc_id}".encode()).hexdigest()
    h = [int(digest[k : k + 8], 16) for k in range(0, 32, 8)]
    if not text or any(m in text for m in ("<P>", "<S>", "<M>")) or h[2] % 100 >= 90:
        return text, "plain", None, None
    a, b = sorted((h[0] % (len(text) + 1), h[1] % (len(text) + 1)))
    prefix, middle, suffix = text[:a], text[a:b], text[b:]
    if h[3] % 100 < 20:
        return f"<S>{suffix}<P>{prefix}<M>{middle}", "spm", a, b - a
    return f"<P>{prefix}<S>{suffix}<M>{middle}", "psm", a, b - a


def test_equals_the_rule(spark):
    rows = by_id(infill_report(documents(spark, TEXTS)))
    sha = lambda t: hashlib.sha256(t.encode()).hexdigest()
    for i, text in enumerate(TEXTS):
        output, form, prefix, middle = rearranged(i, text)
        assert rows[i].asDict() == {
            "doc_id": i, "n": len(text or ""), "form": form, "prefix_chars": prefix, "middle_chars": middle,
            "output_sha256": sha(output), "restored_sha256": sha(text or ""),
        }
    assert {r.form for r in rows.values()} == {"plain", "spm", "psm"}


@pytest.mark.parametrize("text", ["", "<", "<<>>", "ab", "x<P", "ééé"])
@pytest.mark.parametrize("suffix_first", [True, False])
def test_every_cut_is_undone(text, suffix_first):
    data = text.encode()
    for a in range(len(data) + 1):
        for b in range(a, len(data) + 1):
            moved = move_middle(data, a, b, suffix_first)
            parts = [b"<P>" + data[:a], b"<S>" + data[b:], b"<M>" + data[a:b]]
            assert moved == b"".join([parts[1], parts[0], parts[2]] if suffix_first else parts)
            assert put_middle_back(moved, suffix_first) == data


def test_odd_rows(spark):
    docs = documents(spark, {1: "one two three"}).withColumn("infill", F.lit("clash"))
    docs = docs.union(docs).union(docs.withColumn("doc_id", F.lit(None).cast("long")))
    rows = with_infill(docs).collect()
    assert len(rows) == 3 and rows[0] == rows[1]
    assert (rows[2].infill.text, rows[2].infill.form) == rearranged(None, "one two three")[:2]
    assert infill_report(documents(spark, [])).count() == 0
