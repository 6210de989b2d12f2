"""Word and shingle hashes of whole Arrow text columns, without a Python loop over words.

A word's hash is a polynomial over its bytes, read off a running sum, so a
batch of documents costs a few array passes however its text is divided.
"""

from __future__ import annotations

from collections.abc import Iterable, Iterator
from typing import NamedTuple

import numpy as np
import pyarrow as pa

SHINGLE_WORDS = 5
WHITE_SPACE = bytes([0x20, *range(0x09, 0x0E)])
PUNCTUATION = bytes(b for b in range(128) if not chr(b).isalnum())

_BLOCK = 1 << 18
_MOST_ROWS = 10_000
_BASE = np.uint64(0x9E3779B97F4A7C15)
_BASE_INVERSE = np.uint64(pow(0x9E3779B97F4A7C15, -1, 1 << 64))
_SHINGLE_WEIGHTS = np.random.default_rng(11).integers(1, 1 << 63, SHINGLE_WORDS, dtype=np.uint64) | np.uint64(1)


def mix(h: np.ndarray) -> np.ndarray:
    """Spread every input bit over all 64 output bits."""
    h = (h ^ (h >> np.uint64(30))) * np.uint64(0xBF58476D1CE4E5B9)
    h = (h ^ (h >> np.uint64(27))) * np.uint64(0x94D049BB133111EB)
    return h ^ (h >> np.uint64(31))


def _byte_codes(separators: bytes) -> np.ndarray:
    """A random number per byte, equal for A-Z and a-z, 0 for separators."""
    codes = np.random.default_rng(7).integers(1, 1 << 63, 256, dtype=np.uint64)
    codes[65:91] = codes[97:123]
    codes[list(separators)] = 0
    return codes


_CODES = {s: _byte_codes(s) for s in (WHITE_SPACE, PUNCTUATION)}


def _powers(base: np.uint64, n: int) -> np.ndarray:
    out = np.full(n, base, dtype=np.uint64)
    out[0] = 1
    return np.multiply.accumulate(out)


_UP, _DOWN = _powers(_BASE, _BLOCK + 1), _powers(_BASE_INVERSE, _BLOCK + 1)


def text_slices(batches: Iterable[pa.RecordBatch], max_bytes: int = 1 << 20) -> Iterator[pa.RecordBatch]:
    """Cut batches so that each holds about ``max_bytes`` of ``text``, or one longer text."""
    for batch in batches:
        ends = np.cumsum(_lengths(batch.column("text")))
        start = 0
        while start < batch.num_rows:
            before = ends[start - 1] if start else 0
            stop = max(start + 1, int(np.searchsorted(ends, before + max_bytes, side="right")))
            stop = min(stop, start + _MOST_ROWS)
            yield batch.slice(start, stop - start)
            start = stop


def _lengths(texts: pa.Array) -> np.ndarray:
    return np.diff(text_buffer(texts)[1])


def text_buffer(texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """The UTF-8 bytes of all texts in a row and where each begins; null counts as empty."""
    if texts.null_count:
        texts = texts.fill_null("")
    wide = pa.types.is_large_string(texts.type)
    _, offsets, data = texts.buffers()
    ends = np.frombuffer(offsets, dtype=np.int64 if wide else np.int32)[texts.offset:texts.offset + len(texts) + 1]
    if len(ends) == 0:
        ends = np.zeros(1, np.int64)
    raw = np.frombuffer(data, dtype=np.uint8)[ends[0]:ends[-1]] if data is not None else np.empty(0, np.uint8)
    return raw, ends.astype(np.int64) - int(ends[0])


class Words(NamedTuple):
    """The words of a batch of texts: ``begins`` tells where each text's words
    start in the other arrays and ends with their total."""

    hashes: np.ndarray
    starts: np.ndarray
    ends: np.ndarray
    begins: np.ndarray


def words_of(texts: pa.Array, separators: bytes = WHITE_SPACE) -> Words:
    """Hashes of the words of every text, A-Z folded to a-z, with the bytes
    each word covers in ``text_buffer``."""
    raw, text_ends = text_buffer(texts)
    codes = _CODES[separators]
    is_cut = np.zeros(len(raw) + 1, dtype=bool)
    is_cut[text_ends] = True
    found = [(np.empty(0, np.uint64), np.empty(0, np.int64), np.empty(0, np.int64))]
    low = 0
    while low < len(raw):
        high = min(len(raw), low + _BLOCK)
        if high < len(raw):
            gaps = np.flatnonzero(codes[raw[low:high]] == 0)
            if len(gaps):
                high = low + int(gaps[-1]) + 1
            else:  # one word fills the block: take it whole
                while high < len(raw) and codes[raw[high]] and not is_cut[high]:
                    high += 1
        code = codes[raw[low:high]]
        inside = code != 0
        cut = is_cut[low:high + 1]
        first, last = inside.copy(), inside.copy()
        first[1:] &= ~inside[:-1] | cut[1:-1]
        last[:-1] &= ~inside[1:] | cut[1:-1]
        first, last = np.flatnonzero(first), np.flatnonzero(last)
        n = high - low
        up, down = (_UP, _DOWN) if n <= _BLOCK else (_powers(_BASE, n), _powers(_BASE_INVERSE, n))
        total = np.zeros(n + 1, dtype=np.uint64)
        np.cumsum(code * up[:n], out=total[1:])
        found.append((mix((total[last + 1] - total[first]) * down[first]), first + low, last + low + 1))
        low = high
    hashes, starts, ends = (np.concatenate(x) for x in zip(*found))
    return Words(hashes, starts, ends, np.searchsorted(starts, text_ends))


def shingle_sets(texts: pa.Array) -> Iterator[np.ndarray]:
    """For each text, the sorted distinct hashes of its five-word shingles.

    A text of one to four words has its whole word sequence as its one
    shingle; a text without words, or null, has none.
    """
    words, _, _, begins = words_of(texts)
    n = len(words) - SHINGLE_WORDS + 1
    runs = np.zeros(max(n, 0), dtype=np.uint64)
    for k, weight in enumerate(_SHINGLE_WEIGHTS):
        if n > 0:
            runs += words[k:k + n] * weight
    runs = mix(runs)
    for start, stop in zip(begins[:-1].tolist(), begins[1:].tolist()):
        if stop - start >= SHINGLE_WORDS:
            found = np.sort(runs[start:stop - SHINGLE_WORDS + 1])
            keep = np.empty(len(found), dtype=bool)
            keep[0] = True
            np.not_equal(found[1:], found[:-1], out=keep[1:])
            yield found[keep]
        elif stop > start:
            part = words[start:stop]
            yield mix((part * _SHINGLE_WEIGHTS[:len(part)]).sum(keepdims=True) + np.uint64(stop - start))
        else:
            yield np.empty(0, np.uint64)
