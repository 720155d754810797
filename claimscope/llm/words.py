"""Words of UTF-8 text as numpy arrays, for Arrow UDFs.

A word is a run of bytes other than space, tab, line feed, vertical tab, form
feed and carriage return. All bytes of several texts lie in one flat array;
hashes of any span come from prefix sums of a polynomial over the bytes
(a rolling hash modulo 2**64), so no Python code runs per word.
"""

from __future__ import annotations

from collections.abc import Iterator
from functools import cache

import numpy as np
import pyarrow as pa

#: The same definition of a word for Spark's regular expressions.
WORD_PATTERN = r"[^\x20\x09-\x0D]+"
BLANK_PATTERN = r"[\x20\x09-\x0D]+"

CHUNK_BYTES = 1 << 18

IS_BLANK = np.zeros(256, bool)
IS_BLANK[[0x20, *range(0x09, 0x0E)]] = True
LOWER = np.arange(256, dtype=np.uint8)
LOWER[ord("A"):ord("Z") + 1] += 32

_BYTE_VALUES = np.random.default_rng(7).integers(1, 2**63, 256, dtype=np.uint64)
_BASE = 0x9E3779B97F4A7C15
_GRAM_BASE = 0xD6E8FEB86659FD93


def text_chunks(texts: pa.Array) -> Iterator[tuple[np.ndarray, np.ndarray]]:
    """Bytes and row offsets of consecutive rows, about ``CHUNK_BYTES`` at a time.

    A null text counts as empty; a longer text than that is a chunk of its own.
    """
    flat = texts.cast(pa.large_string()).fill_null("")
    if not len(flat):
        return
    _, offset_buffer, data_buffer = flat.buffers()
    offsets = np.frombuffer(offset_buffer, np.int64)[flat.offset:flat.offset + len(flat) + 1]
    data = np.frombuffer(data_buffer if data_buffer is not None else b"", np.uint8)
    first = 0
    while first < len(flat):
        last = int(np.searchsorted(offsets, offsets[first] + CHUNK_BYTES, "right")) - 1
        last = max(first + 1, min(last, len(flat)))
        yield data[offsets[first]:offsets[last]], offsets[first:last + 1] - offsets[first]
        first = last


def word_bounds(data: np.ndarray, offsets: np.ndarray) -> tuple[np.ndarray, ...]:
    """Start and end of every word, and the index of each row's first word.

    The last array has one more entry than there are rows, as ``offsets`` has.
    """
    blank = IS_BLANK[data]
    begins, finishes = ~blank, ~blank
    begins[1:] &= blank[:-1]
    finishes[:-1] &= blank[1:]
    cuts = offsets[(offsets > 0) & (offsets < len(data))]
    begins[cuts] = ~blank[cuts]
    finishes[cuts - 1] = ~blank[cuts - 1]
    starts = np.flatnonzero(begins)
    return starts, np.flatnonzero(finishes) + 1, np.searchsorted(starts, offsets)


@cache
def _powers(size: int) -> tuple[np.ndarray, np.ndarray]:
    """Powers of the base and of its inverse modulo 2**64."""
    out = []
    for factor in (_BASE, pow(_BASE, -1, 2**64)):
        steps = np.full(size, factor, np.uint64)
        steps[0] = 1
        out.append(np.cumprod(steps))
    return out[0], out[1]


def mixed(values: np.ndarray) -> np.ndarray:
    """Each 64-bit value with its bits well mixed."""
    values = (values ^ (values >> np.uint64(32))) * np.uint64(0xFF51AFD7ED558CCD)
    values = (values ^ (values >> np.uint64(29))) * np.uint64(0xC4CEB9FE1A85EC53)
    return values ^ (values >> np.uint64(32))


def value_hashes(values: np.ndarray, starts: np.ndarray, ends: np.ndarray) -> np.ndarray:
    """A 64-bit hash of the 64-bit values of each span; equal spans have equal hashes."""
    powers, inverses = _powers(1 << max(19, (len(values) + 1).bit_length()))
    sums = np.zeros(len(values) + 1, np.uint64)
    np.cumsum(values * powers[:len(values)], out=sums[1:])
    return mixed((sums[ends] - sums[starts]) * inverses[starts])


def span_hashes(data: np.ndarray, starts: np.ndarray, ends: np.ndarray) -> np.ndarray:
    """A hash of the bytes of each span."""
    return value_hashes(_BYTE_VALUES[data], starts, ends)


def gram_hashes(hashes: np.ndarray, size: int) -> np.ndarray:
    """A hash of every run of ``size`` consecutive hashes."""
    count = len(hashes) - size + 1
    if count <= 0:
        return np.empty(0, np.uint64)
    total, factor = np.zeros(count, np.uint64), 1
    for step in range(size):
        total += hashes[step:step + count] * np.uint64(factor)
        factor = factor * _GRAM_BASE % 2**64
    return mixed(total)
