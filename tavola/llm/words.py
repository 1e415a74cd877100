"""Word sequences as arrays of 64-bit hashes, for operators that compare texts.

A text is hashed from its UTF-8 bytes with A-Z lower-cased, in array operations over
blocks of bounded size, so very long texts need little more memory than they take.
Equal words have equal hashes in every task and every run.
"""

from __future__ import annotations

import numpy as np

_FINISH = np.uint64(0xD6E8FEB86659FD93)
_STEP = np.uint64(0x9E3779B97F4A7C15)
_BLOCK = 1 << 15

_LOWER = np.arange(256, dtype=np.uint8)
_LOWER[65:91] += 32

# Bytes that end a word: ASCII white space, or every ASCII character that is no letter or digit.
WHITE_SPACE = np.isin(np.arange(256), [9, 10, 11, 12, 13, 32])
PUNCTUATION = np.array([b < 128 and not chr(b).isalnum() for b in range(256)])


def mix(values: np.ndarray) -> np.ndarray:
    """Scramble 64-bit values so that every bit depends on all bits."""
    values = (values ^ (values >> np.uint64(32))) * _FINISH
    values = (values ^ (values >> np.uint64(29))) * _FINISH
    return values ^ (values >> np.uint64(32))


_CODES = mix(_LOWER.astype(np.uint64) + np.uint64(1)) | np.uint64(1)


def _powers(base: np.uint64, n: int) -> np.ndarray:
    out = np.full(n, base, np.uint64)
    out[:1] = 1
    return np.cumprod(out, dtype=np.uint64)


_BASE = np.uint64(0x5851F42D4C957F2D)
_INVERSE = np.uint64(pow(int(_BASE), -1, 1 << 64))
_UP, _DOWN = _powers(_BASE, _BLOCK), _powers(_INVERSE, _BLOCK)


def word_spans(data: bytes, separators: np.ndarray = WHITE_SPACE) -> tuple[np.ndarray, np.ndarray]:
    """Start and end byte of every word."""
    inside = np.zeros(len(data) + 2, np.int8)
    inside[1:-1] = ~separators[np.frombuffer(data, np.uint8)]
    edges = np.flatnonzero(np.diff(inside))
    return edges[::2], edges[1::2]


def word_hashes(text: str | None, separators: np.ndarray = WHITE_SPACE) -> np.ndarray:
    """The hash of every word of a text, in order. A null text has no words."""
    data = (text or "").encode("utf-8", "replace")
    starts, ends = word_spans(data, separators)
    out = np.empty(len(starts), np.uint64)
    first = 0
    while first < len(starts):
        start = starts[first]
        last = max(first + 1, int(np.searchsorted(ends, start + _BLOCK, "right")))
        size = int(ends[last - 1] - start)
        up, down = (_UP, _DOWN) if size <= _BLOCK else (_powers(_BASE, size), _DOWN)
        block = np.frombuffer(data, np.uint8, size, start)
        codes = _CODES[block]
        codes[separators[block]] = 0
        codes *= up[:size]
        at = starts[first:last] - start
        out[first:last] = np.add.reduceat(codes, at) * down[at]
        first = last
    return mix(out)


def window_hashes(hashes: np.ndarray, size: int) -> np.ndarray:
    """One hash for every window of ``size`` consecutive words.

    A sequence of fewer words, but not none, is one window as a whole.
    """
    size = min(size, len(hashes))
    if not size:
        return hashes
    n = len(hashes) - size + 1
    total = np.full(n, size, np.uint64)
    for k in range(size):
        total ^= total >> np.uint64(29)
        total = total * _STEP + hashes[k:k + n]
    return mix(total)
