"""Hashes of words and of word windows for whole blocks of texts at once.

A block is the concatenated UTF-8 of many texts. Word and window hashes are
polynomials modulo 2**64 read off prefix sums, so a block costs a handful of
array passes whatever its texts look like. Words are the maximal runs without
ASCII white space (space, tab to carriage return).
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa

#: Bytes of text hashed at a time; bounds the temporary arrays (about 60 bytes each).
BLOCK_BYTES = 1 << 17

_RNG = np.random.Generator(np.random.PCG64(20240607))
_BYTE_VALUES = _RNG.integers(1, 1 << 63, size=256, dtype=np.uint64) | np.uint64(1)
_BASE = 0x9E3779B97F4A7C15
_IS_SPACE = np.zeros(256, dtype=bool)
_IS_SPACE[[0x20, *range(0x09, 0x0E)]] = True
#: Everything in ASCII but letters and digits.
NOT_WORD = np.array([b < 128 and not chr(b).isalnum() for b in range(256)])
_LOWER = np.arange(256, dtype=np.uint8)
_LOWER[0x41:0x5B] += 32


def _powers(base: int, n: int) -> np.ndarray:
    steps = np.full(n, base & 0xFFFFFFFFFFFFFFFF, dtype=np.uint64)
    steps[:1] = 1
    return np.multiply.accumulate(steps)


_tables: dict[int, tuple[np.ndarray, np.ndarray]] = {}


def _power_tables(n: int) -> tuple[np.ndarray, np.ndarray]:
    """Powers of the base and of its inverse, at least ``n`` of each."""
    have = _tables.get(0)
    if have is None or len(have[0]) < n:
        size = max(n, BLOCK_BYTES + 1)
        have = _powers(_BASE, size), _powers(pow(_BASE, -1, 1 << 64), size)
        if size <= 4 * BLOCK_BYTES:
            _tables[0] = have
    return have


def mix(x: np.ndarray) -> np.ndarray:
    """Spread the entropy of 64-bit values over all their bits (one-to-one)."""
    x = x ^ (x >> np.uint64(33))
    x = x * np.uint64(0xFF51AFD7ED558CCD)
    x = x ^ (x >> np.uint64(33))
    x = x * np.uint64(0xC4CEB9FE1A85EC53)
    return x ^ (x >> np.uint64(33))


def ranges_hash(values: np.ndarray, starts: np.ndarray, ends: np.ndarray) -> np.ndarray:
    """A hash of ``values[start:end]`` for each pair of bounds."""
    power, inverse = _power_tables(len(values) + 1)
    sums = np.zeros(len(values) + 1, dtype=np.uint64)
    np.cumsum(values * power[: len(values)], out=sums[1:])
    return mix((sums[ends] - sums[starts]) * inverse[starts])


def window_hashes(words: np.ndarray, size: int) -> np.ndarray:
    """Hash of every run of ``size`` consecutive word hashes, by start."""
    starts = np.arange(max(len(words) - size + 1, 0))
    return ranges_hash(words, starts, starts + size)


def blocks(texts: pa.Array, size: int = BLOCK_BYTES) -> Iterator[tuple[int, int, np.ndarray, np.ndarray]]:
    """Cut a string array into blocks of about ``size`` bytes.

    Yields the first and last-plus-one text number, the bytes of the block and
    the byte bounds of its texts. A text longer than a block is its own block;
    a missing text counts as empty.
    """
    texts = texts.combine_chunks() if isinstance(texts, pa.ChunkedArray) else texts
    if texts.null_count:
        texts = texts.fill_null("")
    texts = texts.cast(pa.large_string())
    if not len(texts):
        return
    _, offsets, data = texts.buffers()
    bounds = np.frombuffer(offsets, dtype=np.int64)[texts.offset : texts.offset + len(texts) + 1]
    data = np.frombuffer(data, dtype=np.uint8) if data is not None else np.zeros(0, dtype=np.uint8)
    first = 0
    while first < len(texts):
        last = int(np.searchsorted(bounds, bounds[first] + size, side="right")) - 1
        last = min(max(last, first + 1), len(texts))
        yield first, last, data[bounds[first] : bounds[last]], bounds[first : last + 1] - bounds[first]
        first = last


def words_of(data: np.ndarray, bounds: np.ndarray, lower: bool = False, gaps: np.ndarray = _IS_SPACE):
    """Words of a block: hashes, byte starts, byte ends, and each text's first word number.

    ``lower`` lower-cases A-Z (and nothing else) before hashing; ``gaps`` says which
    bytes part words.
    """
    space = np.ones(len(data) + 2, dtype=bool)
    space[1:-1] = gaps[data]
    begins = space[:-1] & ~space[1:]  # at byte i: a word begins here unless it began in this text before
    begins = begins[: len(data)]
    inner = bounds[1:-1]
    inner = inner[inner < len(data)]
    begins[inner] |= ~space[1:-1][inner]
    starts = np.flatnonzero(begins)
    stops = ~space[1:-1] & space[2:]
    cut = inner[inner > 0] - 1
    stops[cut] |= ~space[1:-1][cut]
    ends = np.flatnonzero(stops) + 1
    hashes = ranges_hash(_BYTE_VALUES[_LOWER[data] if lower else data], starts, ends)
    return hashes, starts, ends, np.searchsorted(starts, bounds)


def joined_words(data: np.ndarray, bounds: np.ndarray, starts: np.ndarray, ends: np.ndarray, first: np.ndarray) -> pa.Array:
    """The chosen words of each text joined by single spaces.

    ``starts`` and ``ends`` bound the chosen words; ``first`` has the number of
    each text's first chosen word, and at its end how many there are.
    """
    stops = ends + 1  # a word takes the white space behind it along, but for a text's last
    last = first[1:][np.diff(first) > 0] - 1
    stops[last] -= 1
    marks = np.zeros(len(data) + 2, dtype=np.int8)
    marks[starts] += 1
    np.subtract.at(marks, stops, 1)
    keep = np.cumsum(marks[: len(data)], dtype=np.int8) > 0
    text = np.where(_IS_SPACE[data], np.uint8(0x20), data)[keep]
    offsets = np.concatenate([[0], np.cumsum(keep)])[bounds].astype(np.int32)
    return pa.StringArray.from_buffers(len(bounds) - 1, pa.py_buffer(offsets.tobytes()), pa.py_buffer(text.tobytes()))


def lower_case(data: np.ndarray) -> np.ndarray:
    """The bytes of a text with A-Z lower-cased, and nothing else."""
    return _LOWER[data]
