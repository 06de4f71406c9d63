"""Hashes of word and character shingles, and MinHash signatures, with numpy on whole Arrow columns."""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa

#: Bytes hashed at a time; a longer word is hashed whole.
BLOCK = 1 << 20
#: Bytes of short texts signed at a time, few enough for a processor's cache.
SIGNED_BYTES = 1 << 16
_RNG = np.random.default_rng(20_240_607)
_LETTER = _RNG.integers(1, 2**63, 256, dtype=np.uint64)
_STEP = np.uint64(0x9E3779B97F4A7C15)
_LOWER = np.arange(256, dtype=np.uint8)
_LOWER[65:91] += 32
_BLANK = np.isin(np.arange(256), [0x20, *range(0x09, 0x0E)])


def mixed(x: np.ndarray) -> np.ndarray:
    """Spread the bits of 64-bit values, in place."""
    for shift, factor in ((33, 0xFF51AFD7ED558CCD), (29, 0xC4CEB9FE1A85EC53)):
        x ^= x >> np.uint64(shift)
        x *= np.uint64(factor)
    x ^= x >> np.uint64(32)
    return x


def _powers(base: int, n: int) -> np.ndarray:
    steps = np.full(n, base, dtype=np.uint64)
    steps[0] = 1
    return np.multiply.accumulate(steps)


_POWERS = _powers(int(_STEP), BLOCK + 1)
_INVERSES = _powers(pow(int(_STEP), -1, 1 << 64), BLOCK + 1)


def text_bytes(column: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """The UTF-8 bytes of a string column and the offsets of its texts in them; nulls are empty."""
    column = column.fill_null("") if column.null_count else column
    wide = pa.types.is_large_string(column.type)
    offsets = np.frombuffer(column.buffers()[1], np.int64 if wide else np.int32)[column.offset : column.offset + len(column) + 1]
    data = column.buffers()[2]
    return np.frombuffer(data, np.uint8) if data and data.size else np.zeros(0, np.uint8), offsets.astype(np.int64)


def word_hashes(data: np.ndarray) -> np.ndarray:
    """Hash each word of a text: A-Z in lower case, words parted by blanks, tabs and line ends."""
    found, at = [], 0
    while at < len(data):
        end = min(at + BLOCK, len(data))
        if end < len(data):  # end the block with a blank
            blanks = np.flatnonzero(_BLANK[data[at:end]])
            if len(blanks):
                end = at + int(blanks[-1]) + 1
            else:
                while end < len(data) and not _BLANK[data[end]]:
                    end += 1
        part = data[at:end]
        solid = ~_BLANK[part]
        starts = np.flatnonzero(solid & np.concatenate(([True], ~solid[:-1])))
        if len(starts):
            n = len(part)
            powers, inverses = (_POWERS, _INVERSES) if n <= BLOCK else (_powers(int(_STEP), n), _powers(pow(int(_STEP), -1, 1 << 64), n))
            letters = _LETTER[_LOWER[part]]
            letters *= solid
            letters *= powers[:n]
            found.append(mixed(np.add.reduceat(letters, starts) * inverses[starts]))
        at = end
    return np.concatenate(found) if found else np.zeros(0, np.uint64)


def word_shingles(data: np.ndarray, width: int = 5) -> np.ndarray:
    """The sorted distinct hashes of a text's ``width``-word shingles.

    A shorter text has one shingle, all its words; a text without words has none.
    """
    words = word_hashes(data)
    n = min(width, len(words))
    if not n:
        return words
    sums = np.full(len(words) - n + 1, n, dtype=np.uint64)
    for k in range(n):
        sums *= _STEP
        sums += words[k : len(words) - n + 1 + k]
    return np.unique(mixed(sums))


def character_hashes(data: np.ndarray, width: int) -> np.ndarray:
    """32-bit hashes of the ``width``-byte shingles of a text, by position."""
    letters = (_LETTER >> np.uint64(32)).astype(np.uint32)[data]
    sums = letters[: len(data) - width + 1].copy()
    for k in range(1, width):
        sums *= np.uint32(0x9E3779B1)
        sums += letters[k : len(data) - width + 1 + k]
    sums ^= sums >> np.uint32(16)
    sums *= np.uint32(0x85EBCA6B)
    sums ^= sums >> np.uint32(13)
    return sums


def character_shingles(data: np.ndarray, width: int) -> np.ndarray:
    """64-bit hashes of the ``width``-byte shingles of a text, for exact comparisons; a shorter text has none."""
    letters = _LETTER[data]
    sums = np.zeros(max(0, len(data) - width + 1), dtype=np.uint64)
    for k in range(width):
        sums *= _STEP
        sums += letters[k : len(data) - width + 1 + k]
    return mixed(sums)


class MinHash:
    """Signatures of ``bands`` times ``rows`` minima under universal hash functions, and their bands."""

    def __init__(self, bands: int, rows: int, seed: int = 7):
        rng = np.random.default_rng(seed)
        self.bands, self.rows = bands, rows
        self.factors = rng.integers(0, 2**31, bands * rows, dtype=np.uint32) * np.uint32(2) + np.uint32(1)
        self.shifts = rng.integers(0, 2**32, bands * rows, dtype=np.uint32)

    def signature(self, shingles: np.ndarray) -> np.ndarray:
        """The minima for a set of at least one shingle hash."""
        short = (shingles >> np.uint64(32)).astype(np.uint32)
        least = np.full(len(self.factors), 2**32 - 1, dtype=np.uint32)
        for at in range(0, len(short), 2048):
            values = np.multiply.outer(self.factors, short[at : at + 2048])
            values += self.shifts[:, None]
            np.minimum(least, values.min(axis=1), out=least)
        return least

    def text_signatures(self, data: np.ndarray, offsets: np.ndarray, width: int) -> np.ndarray:
        """A signature for each text between ``offsets`` from its ``width``-byte shingles; each has one at least."""
        signatures = np.empty((len(offsets) - 1, len(self.factors)), dtype=np.uint32)
        at = 0
        while at < len(signatures):
            end = max(at + 1, int(np.searchsorted(offsets, offsets[at] + SIGNED_BYTES, side="right")) - 1)
            counts = np.diff(offsets[at : end + 1]) - width + 1
            hashes = character_hashes(data[offsets[at] : offsets[end]], width)
            starts = np.concatenate(([0], np.cumsum(counts[:-1])))
            inside = np.ones(len(hashes), dtype=bool)  # not across two texts
            for k in range(1, width):
                inside[offsets[at + 1 : end] - offsets[at] - k] = False
            hashes = hashes[inside]
            values = np.empty_like(hashes)
            for k, (factor, shift) in enumerate(zip(self.factors, self.shifts, strict=True)):
                np.multiply(hashes, factor, out=values)
                values += shift
                signatures[at:end, k] = np.minimum.reduceat(values, starts)
            at = end
        return signatures

    @staticmethod
    def sketches(signatures: np.ndarray) -> pa.Array:
        """The low byte of every minimum, one binary value for each signature."""
        width, data = signatures.shape[1], signatures.astype(np.uint8)
        offsets = np.arange(0, data.size + 1, width, dtype=np.int32)
        return pa.Array.from_buffers(pa.binary(), len(data), [None, pa.py_buffer(offsets), pa.py_buffer(data.tobytes())])

    def band_keys(self, signatures: np.ndarray) -> np.ndarray:
        """A 64-bit key for each band of one signature or of several: equal minima in a band give equal keys."""
        parts = signatures.reshape(*signatures.shape[:-1], self.bands, self.rows)
        keys = np.broadcast_to(np.arange(1, self.bands + 1, dtype=np.uint64), parts.shape[:-1])
        for k in range(self.rows):
            keys = mixed(keys * _STEP + parts[..., k])
        return keys.view(np.int64)


def texts_of(column: pa.Array) -> Iterator[np.ndarray]:
    """The bytes of each text of a string column, without copies."""
    data, offsets = text_bytes(column)
    return (data[a:b] for a, b in zip(offsets[:-1], offsets[1:], strict=True))


def overlap(a: np.ndarray, b: np.ndarray) -> int:
    """Common values of two sorted arrays of distinct values."""
    a, b = (a, b) if len(a) <= len(b) else (b, a)
    at = np.searchsorted(b, a)
    at[at == len(b)] = 0
    return int(np.count_nonzero(b[at] == a)) if len(b) else 0
