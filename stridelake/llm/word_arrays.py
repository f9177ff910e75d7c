"""Words of whole Arrow columns as arrays of 64-bit hashes."""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa

SLICE_BYTES = 2_000_000
SLICE_TEXTS = 4096
BASE = np.uint64(0x9E3779B97F4A7C15)  # odd, so that its powers have inverses modulo 2^64
INVERSE = np.uint64(pow(int(BASE), -1, 1 << 64))

_blank = np.zeros(256, bool)
_blank[[9, 10, 11, 12, 13, 32]] = True
_letter = np.random.default_rng(20).integers(1, 1 << 63, 256, dtype=np.uint64)
_letter[65:91] = _letter[97:123]  # A-Z count as a-z
_powers = {base: np.ones(1, np.uint64) for base in (BASE, INVERSE)}


def mix(x: np.ndarray) -> np.ndarray:
    """Spread every bit of 64-bit values over all bits."""
    x = (x ^ (x >> np.uint64(30))) * np.uint64(0xBF58476D1CE4E5B9)
    x = (x ^ (x >> np.uint64(27))) * np.uint64(0x94D049BB133111EB)
    return x ^ (x >> np.uint64(31))


def powers(base: np.uint64, n: int) -> np.ndarray:
    if len(_powers[base]) < n:
        series = np.full(n, base, np.uint64)
        series[0] = 1
        _powers[base] = np.multiply.accumulate(series)
    return _powers[base][:n]


def text_slices(texts: pa.Array) -> Iterator[tuple[int, np.ndarray, np.ndarray]]:
    """Cut a text column so that each part has about ``SLICE_BYTES``: first row, bytes, text offsets."""
    texts = texts.cast(pa.large_string()).fill_null("")
    _, offsets, data = texts.buffers()
    offsets = np.frombuffer(offsets, np.int64)[texts.offset : texts.offset + len(texts) + 1]
    data = np.frombuffer(data, np.uint8) if data else np.zeros(0, np.uint8)
    at = 0
    while at < len(texts):
        to = int(np.searchsorted(offsets, offsets[at] + SLICE_BYTES, "right")) - 1
        to = min(max(to, at + 1), at + SLICE_TEXTS, len(texts))
        yield at, data[offsets[at] : offsets[to]], offsets[at : to + 1] - offsets[at]
        at = to


def word_hashes(data: np.ndarray, offsets: np.ndarray, inside: np.ndarray | None = None) -> tuple[np.ndarray, np.ndarray]:
    """Hash of every word, A-Z lower-cased, and the number of words of each text.

    Words are runs of bytes other than ASCII white space, or of the bytes marked by
    ``inside``. Each byte adds its own random value times a power of its position, so
    a word's hash is a difference of running sums, moved to position 0.
    """
    n = len(data)
    if not n:
        return np.zeros(0, np.uint64), np.zeros(len(offsets) - 1, np.int64)
    inside = ~_blank[data] if inside is None else inside
    edge = np.zeros(n + 1, bool)  # a text begins here
    edge[offsets] = True
    before, after = np.empty(n, bool), np.empty(n, bool)
    before[0], after[-1] = False, False
    before[1:], after[:-1] = inside[:-1], inside[1:]
    starts = np.flatnonzero(inside & (~before | edge[:-1]))
    ends = np.flatnonzero(inside & (~after | edge[1:])) + 1
    sums = np.zeros(n + 1, np.uint64)
    np.cumsum(_letter[data] * powers(BASE, n), out=sums[1:])
    hashes = mix((sums[ends] - sums[starts]) * powers(INVERSE, n)[starts])
    return hashes, np.diff(np.searchsorted(starts, offsets))
