"""Words and word shingles of whole Arrow text columns, as 64-bit hashes.

A word is a longest run of characters other than space and tab to carriage
return (``[^\\x20\\x09-\\x0D]+``), with A-Z lower-cased.  Everything works on the
UTF-8 bytes of many texts at once, so no Python code runs per word.
"""

from __future__ import annotations

from collections.abc import Iterator
from functools import lru_cache

import numpy as np
import pyarrow as pa

# Texts are hashed in slices of about this many bytes, which bounds memory;
# one longer text makes a slice of its own.
SLICE_BYTES = 1 << 18

_BASE = np.uint64(0x9E3779B97F4A7C15)
_BASE_INVERSE = np.uint64(pow(0x9E3779B97F4A7C15, -1, 1 << 64))
_SPACE = np.isin(np.arange(256), [0x20, *range(0x09, 0x0E)])


def mix(x: np.ndarray) -> np.ndarray:
    """Spread 64-bit values over the whole range (one-to-one)."""
    x = (x ^ (x >> np.uint64(30))) * np.uint64(0xBF58476D1CE4E5B9)
    x = (x ^ (x >> np.uint64(27))) * np.uint64(0x94D049BB133111EB)
    return x ^ (x >> np.uint64(31))


def lowered() -> np.ndarray:
    """Maps each byte to itself, but A-Z to a-z."""
    table = np.arange(256, dtype=np.uint8)
    table[65:91] += 32
    return table


_BYTE_VALUES = mix(lowered().astype(np.uint64) + np.uint64(1))
_CASED_VALUES = mix(np.arange(1, 257, dtype=np.uint64))


@lru_cache(maxsize=2)
def _powers(size: int) -> tuple[np.ndarray, np.ndarray]:
    steps = np.full((2, size), _BASE, np.uint64)
    steps[1] = _BASE_INVERSE
    steps[:, 0] = 1
    return tuple(np.multiply.accumulate(steps, axis=1))


def text_bytes(texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """The UTF-8 bytes of all texts together, and where each begins and the last ends."""
    texts = texts.cast(pa.large_string()).fill_null("")
    if not len(texts):
        return np.zeros(0, np.uint8), np.zeros(1, np.int64)
    bounds = np.frombuffer(texts.buffers()[1], np.int64)[texts.offset:texts.offset + len(texts) + 1]
    data = texts.buffers()[2]
    data = np.frombuffer(data, np.uint8) if data else np.zeros(0, np.uint8)
    return data[bounds[0]:bounds[-1]], bounds - bounds[0]


def slices(batch: pa.RecordBatch, text: str = "text", size: int = SLICE_BYTES) -> Iterator[pa.RecordBatch]:
    """Cut a batch into runs of rows with about ``size`` bytes of text."""
    _, bounds = text_bytes(batch[text])
    at = 0
    while at < len(batch):
        end = max(at + 1, int(np.searchsorted(bounds, bounds[at] + size, "right")) - 1)
        yield batch.slice(at, end - at)
        at = end


def span_hashes(data: np.ndarray, starts: np.ndarray, ends: np.ndarray, cased: bool = False) -> np.ndarray:
    """A hash for the bytes of each span, without regard to the case of A-Z unless ``cased``."""
    power, inverse = _powers(1 << int(len(data)).bit_length())
    sums = np.zeros(len(data) + 1, np.uint64)
    np.cumsum((_CASED_VALUES if cased else _BYTE_VALUES)[data] * power[:len(data)], out=sums[1:])
    return mix((sums[ends] - sums[starts]) * inverse[np.minimum(starts, len(inverse) - 1)])


def word_hashes(texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """A hash for each word of all texts in order, and where each text's words begin and end."""
    data, bounds = text_bytes(texts)
    if not len(data):
        return np.zeros(0, np.uint64), np.zeros(len(bounds), np.int64)
    inside = np.concatenate([[False], ~_SPACE[data], [False]])
    cut = np.zeros(len(data) + 1, bool)
    cut[bounds] = True
    starts = np.flatnonzero(inside[1:-1] & (~inside[:-2] | cut[:-1]))
    ends = np.flatnonzero(inside[1:-1] & (~inside[2:] | cut[1:])) + 1
    return span_hashes(data, starts, ends), np.searchsorted(starts, bounds)


def shingle_sets(texts: pa.Array, width: int = 5) -> list[np.ndarray]:
    """Each text's distinct ``width``-word shingles as sorted hashes.

    A text with fewer words has its whole word sequence as its one shingle; one
    without words (or null) has none.
    """
    words, bounds = word_hashes(texts)
    count = len(words)
    rolled = np.zeros(count, np.uint64)
    for k in range(width):
        rolled[:max(0, count - k)] += words[k:] * _powers(64)[0][k + 1]
    rolled = mix(rolled)
    sets = []
    for first, last in zip(bounds[:-1].tolist(), bounds[1:].tolist(), strict=True):
        if last - first >= width:
            hashes = np.sort(rolled[first:last - width + 1])
            sets.append(hashes[np.concatenate([[True], hashes[1:] != hashes[:-1]])])
        elif last > first:
            short = words[first:last] * _powers(64)[0][1:last - first + 1]
            sets.append(mix(short.sum(keepdims=True, dtype=np.uint64) + np.uint64(last - first)))
        else:
            sets.append(np.zeros(0, np.uint64))
    return sets
