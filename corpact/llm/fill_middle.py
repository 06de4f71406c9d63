"""Rearrange texts so that a model learns to fill in their middle.

A text is cut in three, and marks in front of the parts tell them apart once the
middle stands last.  The parts change places within one buffer: two neighbouring
blocks swap when each is reversed and then both together.  The same rotations
undone give the text back exactly.
"""

from __future__ import annotations

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from corpact.llm.shingles import texts_of

PREFIX, SUFFIX, MIDDLE = b"<P>", b"<S>", b"<M>"
INFILL = "struct<text: string, form: string, n: bigint, prefix_chars: bigint, middle_chars: bigint>"


def swap_blocks(buffer: bytearray, start: int, between: int, end: int) -> None:
    """Exchange ``buffer[start:between]`` and ``buffer[between:end]`` by three reversals."""
    for a, b in ((start, between), (between, end), (start, end)):
        buffer[a:b] = buffer[a:b][::-1]


def byte_offsets(text: np.ndarray) -> np.ndarray:
    """Where each character of a UTF-8 text begins, and the end."""
    return np.append(np.flatnonzero((text & 0xC0) != 0x80), len(text))


def move_middle(text: bytes, first: int, second: int, suffix_first: bool) -> bytes:
    """Cut ``text`` at two byte offsets, mark the parts and put the middle last."""
    buffer = bytearray(text)
    for at, mark in ((second, SUFFIX), (first, MIDDLE), (0, PREFIX)):
        buffer[at:at] = mark
    middle, suffix = first + len(PREFIX), second + len(PREFIX + MIDDLE)
    swap_blocks(buffer, middle, suffix, len(buffer))
    if suffix_first:
        swap_blocks(buffer, 0, middle, middle + len(buffer) - suffix)
    return bytes(buffer)


def put_middle_back(text: bytes, suffix_first: bool) -> bytes:
    """Undo :func:`move_middle`; no part holds a mark, so the first of each kind is the inserted one."""
    buffer = bytearray(text)
    middle = buffer.index(MIDDLE)
    if suffix_first:
        swap_blocks(buffer, 0, buffer.index(PREFIX), middle)
    swap_blocks(buffer, buffer.index(SUFFIX), middle, len(buffer))
    for mark in (SUFFIX, MIDDLE, PREFIX):
        at = buffer.index(mark)
        del buffer[at : at + len(mark)]
    return bytes(buffer)


def _strings(values: list[bytes]) -> pa.Array:
    return pa.array(values, pa.binary()).view(pa.string())


def with_infill(docs: DataFrame, seed: int = 1, percent: int = 90, suffix_first_percent: int = 20, into: str = "infill") -> DataFrame:
    """Add a struct with the rearranged text, its form, and the characters of text, prefix and middle.

    ``percent`` of the texts are rearranged, and of these ``suffix_first_percent``
    have form ``spm``, with the suffix in front, and the rest ``psm``.  Texts that
    are null, empty or hold a mark stay as they are, with form ``plain`` and no
    prefix or middle; null becomes empty.  Cuts depend on ``seed`` and ``doc_id``
    alone, so repeated rows are cut alike; a null ``doc_id`` counts as empty.  A
    column named ``into`` is replaced, all others stay.
    """

    @F.arrow_udf(INFILL)
    def infill(texts: pa.Array, digests: pa.Array) -> pa.Array:
        outputs, forms, sizes, prefixes, middles = [], [], [], [], []
        for data, digest in zip(texts_of(texts), digests.to_pylist(), strict=True):
            text, starts = data.tobytes(), byte_offsets(data)
            n = len(starts) - 1
            cut, other, use, order = (int(digest[k : k + 8], 16) for k in range(0, 32, 8))
            first, second = sorted((cut % (n + 1), other % (n + 1)))
            plain = not n or use % 100 >= percent or any(mark in text for mark in (PREFIX, SUFFIX, MIDDLE))
            suffix_first = order % 100 < suffix_first_percent
            outputs.append(text if plain else move_middle(text, int(starts[first]), int(starts[second]), suffix_first))
            forms.append("plain" if plain else "spm" if suffix_first else "psm")
            sizes.append(n)
            prefixes.append(None if plain else first)
            middles.append(None if plain else second - first)
        columns = [_strings(outputs), pa.array(forms), *(pa.array(c, pa.int64()) for c in (sizes, prefixes, middles))]
        return pa.StructArray.from_arrays(columns, ["text", "form", "n", "prefix_chars", "middle_chars"])

    digest = F.sha2(F.concat(F.lit(f"{seed}:"), F.coalesce(F.col("doc_id").cast("string"), F.lit(""))), 256)
    return docs.withColumn(into, infill(F.coalesce("text", F.lit("")), digest))


def original_text(infill: Column) -> Column:
    """The text that :func:`with_infill` rearranged, from the text and form of its struct."""

    @F.arrow_udf("string")
    def original(texts: pa.Array, forms: pa.Array) -> pa.Array:
        pairs = zip(texts_of(texts), forms.to_pylist(), strict=True)
        return _strings([t.tobytes() if form == "plain" else put_middle_back(t.tobytes(), form == "spm") for t, form in pairs])

    return original(infill["text"], infill["form"])


def infill_report(docs: DataFrame, seed: int = 1, percent: int = 90, suffix_first_percent: int = 20) -> DataFrame:
    """Per document: how it was cut, and digests of the rearranged text and of the text rebuilt from it."""
    moved = with_infill(docs.select("doc_id", "text"), seed, percent, suffix_first_percent)
    return moved.select(
        "doc_id",
        *(F.col(f"infill.{c}").alias(c) for c in ("n", "form", "prefix_chars", "middle_chars")),
        F.sha2(F.col("infill.text"), 256).alias("output_sha256"),
        F.sha2(original_text(F.col("infill")), 256).alias("restored_sha256"),
    )
