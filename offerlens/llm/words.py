"""Words and hashes of text columns, computed on whole Arrow batches.

A word is a longest run of bytes other than space and the control characters tab to
carriage return; A-Z count as a-z. Texts stay UTF-8 bytes in one buffer, and every step
handles the buffer at once, so no Python string is built per word.
"""

from __future__ import annotations

from collections.abc import Iterator
from typing import NamedTuple

import numpy as np
import pyarrow as pa

#: Bytes of text handled at once; a longer text is handled alone.
SLICE_BYTES = 1 << 20

_MULTIPLIER = 0x9E3779B97F4A7C15 | 5
_INVERSE = pow(_MULTIPLIER, -1, 1 << 64)
_SPACE = np.zeros(256, dtype=bool)
_SPACE[[0x20, *range(0x09, 0x0E)]] = True
#: White space and all other ASCII characters that aren't letters or digits.
NOT_ALPHANUMERIC = np.array([b < 128 and not chr(b).isalnum() for b in range(256)])
_FOLD = np.arange(256)
_FOLD[65:91] += 32


class Words(NamedTuple):
    """Words of several texts: their hashes, byte spans, and each text's first word."""

    hashes: np.ndarray
    starts: np.ndarray
    ends: np.ndarray
    first: np.ndarray  # text i has the words first[i] to first[i + 1]


def text_buffer(column: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """The UTF-8 bytes of a string or binary column and the bounds of each text; null is empty."""
    column = column.cast(pa.large_binary()).fill_null(b"")
    _, offsets, data = column.buffers()
    bounds = np.frombuffer(offsets, dtype=np.int64)[column.offset : column.offset + len(column) + 1]
    whole = np.frombuffer(data, dtype=np.uint8) if data is not None else np.zeros(0, np.uint8)
    return whole[bounds[0] : bounds[-1]], bounds - bounds[0]


def slices(bounds: np.ndarray, most: int = SLICE_BYTES) -> Iterator[tuple[int, int]]:
    """Ranges of texts of about `most` bytes each, at least one text."""
    at, n = 0, len(bounds) - 1
    while at < n:
        to = max(at + 1, int(np.searchsorted(bounds, bounds[at] + most, side="right")) - 1)
        yield at, min(to, n)
        at = min(to, n)


def mix(values: np.ndarray) -> np.ndarray:
    """Spread the bits of 64-bit values, so that any of them can be used as a hash."""
    values = (values ^ (values >> np.uint64(30))) * np.uint64(0xBF58476D1CE4E5B9)
    values = (values ^ (values >> np.uint64(27))) * np.uint64(0x94D049BB133111EB)
    return values ^ (values >> np.uint64(31))


_BYTE_CODES = mix(np.arange(1, 257, dtype=np.uint64))
_WORD_CODES = _BYTE_CODES[_FOLD]
_powers: dict[int, np.ndarray] = {}


def powers(base: int, n: int) -> np.ndarray:
    """The powers 0 to n - 1 of an odd number modulo 2^64."""
    known = _powers.get(base)
    if known is None or len(known) < n:
        size = max(n, SLICE_BYTES + 1)
        factors = np.full(size, base, dtype=np.uint64)
        factors[0] = 1
        known = np.multiply.accumulate(factors)
        if size <= 4 * SLICE_BYTES:
            _powers[base] = known
    return known[:n]


def prefix_codes(data: np.ndarray, codes: np.ndarray = _BYTE_CODES) -> np.ndarray:
    """Running polynomial sums; `span_hashes` takes the hash of any span from them."""
    sums = np.zeros(len(data) + 1, dtype=np.uint64)
    np.cumsum(codes[data] * powers(_MULTIPLIER, len(data)), out=sums[1:])
    return sums


def span_hashes(sums: np.ndarray, starts: np.ndarray, ends: np.ndarray) -> np.ndarray:
    """Hashes of byte spans, equal for equal bytes wherever they stand."""
    return mix((sums[ends] - sums[starts]) * powers(_INVERSE, len(sums))[starts])


def split_words(data: np.ndarray, bounds: np.ndarray, between: np.ndarray = _SPACE) -> Words:
    """All words of the texts `data[bounds[i]:bounds[i + 1]]`.

    between: which of the 256 byte values stand between words.
    """
    word = np.zeros(len(data) + 1, dtype=bool)
    np.logical_not(between[data], out=word[:-1])
    begins = word[:-1].copy()
    begins[1:] &= ~word[:-2]
    edges = bounds[(bounds > 0) & (bounds < len(data))]
    begins[edges] = word[edges]
    starts = np.flatnonzero(begins)
    stops = word[:-1] & ~word[1:]
    stops[edges - 1] = word[edges - 1]
    ends = np.flatnonzero(stops) + 1
    hashes = span_hashes(prefix_codes(data, _WORD_CODES), starts, ends)
    return Words(hashes, starts, ends, np.searchsorted(starts, bounds))


def shingles(words: Words, size: int) -> tuple[np.ndarray, np.ndarray]:
    """Hashes of all runs of `size` words and each text's first run.

    A text with fewer words has its whole sequence as its one run; one without words none.
    """
    n = np.diff(words.first)
    counts = np.where(n >= size, n - size + 1, np.minimum(n, 1))
    first = np.concatenate(([0], np.cumsum(counts)))
    at = np.arange(first[-1]) + np.repeat(words.first[:-1] - first[:-1], counts)
    last = np.repeat(words.first[1:], counts)
    total = np.zeros(len(at), dtype=np.uint64)
    padded = np.concatenate((words.hashes, np.zeros(size, np.uint64)))
    for k in range(size):
        total = total * np.uint64(_MULTIPLIER) + np.where(at + k < last, padded[at + k], np.uint64(0))
    return mix(total), first
