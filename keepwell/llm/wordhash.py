"""Hashing every word of many texts at once with numpy, on Arrow's own buffers.

Words are runs of bytes other than ASCII white space (space and 0x09-0x0D). A
word's 64-bit hash is a polynomial over its bytes, read off one running sum over
the whole buffer, so no Python object is made per word.
"""

from __future__ import annotations

from collections.abc import Iterator
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

# Bytes of text hashed together; keeps the working arrays at a few megabytes.
CHUNK_BYTES = 1 << 19
_BASE = 0x9E3779B97F4A7C15
_BASE_INVERSE = pow(_BASE, -1, 1 << 64)
_STEP = np.uint64(0xD1342543DE82EF95)

SPACE = np.zeros(256, bool)
SPACE[[0x20, *range(0x09, 0x0E)]] = True
_CODES = np.random.default_rng(7).integers(1, 1 << 63, 256, dtype=np.uint64) | np.uint64(1)
_LOWER = np.arange(256)
_LOWER[65:91] += 32
_CODES_LOWER = _CODES[_LOWER]

# Kinds of characters by bit: other ASCII signs, capitals, digits, signs one by one,
# and small letters with everything outside ASCII.
_SINGLE_SIGNS = ".,!?:;|#$%&*<>{}()-\"'/"
SIGNS = np.ones(256, np.uint32)
SIGNS[65:91] = 2
SIGNS[48:58] = 4
for _i, _sign in enumerate(_SINGLE_SIGNS):
    SIGNS[ord(_sign)] = 8 << _i
SIGNS[97:123] = SIGNS[128:] = 8 << len(_SINGLE_SIGNS)

_powers = np.ones(1, np.uint64)
_inverses = np.ones(1, np.uint64)


class Words(NamedTuple):
    """Words of the texts ``first`` to ``first + len(bounds) - 1`` of a column."""

    first: int
    hashes: np.ndarray
    bounds: np.ndarray  # words of text i: hashes[bounds[i] : bounds[i + 1]]
    signs: np.ndarray | None = None  # bits of SIGNS: the kinds of characters in each word


def mix(h: np.ndarray) -> np.ndarray:
    """Spreads the bits of 64-bit values (the SplitMix64 finalizer)."""
    h = h ^ (h >> np.uint64(30))
    h = h * np.uint64(0xBF58476D1CE4E5B9)
    h ^= h >> np.uint64(27)
    h = h * np.uint64(0x94D049BB133111EB)
    h ^= h >> np.uint64(31)
    return h


def power_tables(n: int) -> tuple[np.ndarray, np.ndarray]:
    """At least ``n`` powers of the hash base, and their inverses modulo 2^64."""
    global _powers, _inverses
    if len(_powers) < n:
        size = 1 << (n - 1).bit_length()
        _powers = np.full(size, _BASE, np.uint64)
        _inverses = np.full(size, _BASE_INVERSE, np.uint64)
        _powers[0] = _inverses[0] = 1
        np.multiply.accumulate(_powers, out=_powers)
        np.multiply.accumulate(_inverses, out=_inverses)
    return _powers, _inverses


def text_buffers(column: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """The UTF-8 bytes of a string column and each text's offsets; NULL reads as empty."""
    if isinstance(column, pa.ChunkedArray):
        column = column.combine_chunks()
    column = pc.fill_null(column, "")
    wide = pa.types.is_large_string(column.type)
    _, offsets, data = column.buffers()
    offsets = np.frombuffer(offsets, np.int64 if wide else np.int32)[column.offset : column.offset + len(column) + 1]
    return np.frombuffer(data, np.uint8) if data else np.zeros(0, np.uint8), offsets.astype(np.int64)


def hash_words(column: pa.Array, lower: bool = False, signs: bool = False) -> Iterator[Words]:
    """The word hashes of every text of ``column``, some texts at a time, in order.

    ``lower`` reads A-Z as a-z; ``signs`` adds the kinds of characters of each word.
    A text longer than a chunk is hashed on its own.
    """
    data, offsets = text_buffers(column)
    first, n = 0, len(offsets) - 1
    while first < n:
        last = max(first + 1, int(np.searchsorted(offsets, offsets[first] + CHUNK_BYTES, "right")) - 1)
        last = min(last, n)
        ends = offsets[first : last + 1] - offsets[first]
        part = data[offsets[first] : offsets[last]]
        yield Words(first, *_hash_part(part, ends, _CODES_LOWER if lower else _CODES, signs))
        first = last


def _hash_part(part: np.ndarray, ends: np.ndarray, codes: np.ndarray, signs: bool) -> tuple[np.ndarray, np.ndarray, np.ndarray | None]:
    size = len(part)
    if not size:
        return np.zeros(0, np.uint64), np.zeros(len(ends), np.int64), np.zeros(0, np.uint32)
    inside = np.zeros(size + 2, bool)
    inside[1:-1] = ~SPACE[part]
    begins = inside[1:-1] & ~inside[:-2]
    stops = inside[1:-1] & ~inside[2:]
    edge = ends[(ends > 0) & (ends < size)]  # a word never runs on into the next text
    begins[edge] = inside[edge + 1]
    stops[edge - 1] = inside[edge]
    starts, ends_at = np.flatnonzero(begins), np.flatnonzero(stops) + 1
    powers, inverses = power_tables(size)
    total = np.zeros(size + 1, np.uint64)
    np.cumsum(codes[part] * powers[:size], out=total[1:])
    hashes = mix((total[ends_at] - total[starts]) * inverses[starts])
    kinds = np.bitwise_or.reduceat(np.where(inside[1:-1], SIGNS[part], np.uint32(0)), starts) if signs and len(starts) else None
    return hashes, np.searchsorted(starts, ends), kinds


def windows(words: Words, width: int) -> tuple[np.ndarray, np.ndarray]:
    """Hashes of every ``width`` consecutive words, and each text's bounds in them.

    A text with fewer words has none.
    """
    count = np.maximum(np.diff(words.bounds) - width + 1, 0)
    bounds = np.concatenate([[0], np.cumsum(count)])
    if not bounds[-1]:
        return np.zeros(0, np.uint64), bounds
    n = len(words.hashes) - width + 1
    out = words.hashes[:n].copy()
    for j in range(1, width):
        out *= _STEP
        out += words.hashes[j : j + n]
    at = np.repeat(words.bounds[:-1] - bounds[:-1], count) + np.arange(bounds[-1])
    return mix(out[at]), bounds


def shingle_sets(words: Words, width: int) -> list[np.ndarray]:
    """Each text's sorted distinct shingles of ``width`` words; a shorter text has
    one shingle, its whole sequence, and a text without words none."""
    every, bounds = windows(words, width)
    sets = []
    for i, (a, b) in enumerate(zip(bounds[:-1], bounds[1:])):
        if b > a:
            sets.append(np.unique(every[a:b]))
            continue
        own = words.hashes[words.bounds[i] : words.bounds[i + 1]]
        if len(own):
            whole = Words(0, own, np.array([0, len(own)]))
            own = windows(whole, len(own))[0] + np.uint64(len(own))
        sets.append(own)
    return sets
