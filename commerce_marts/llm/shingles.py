"""Word shingles of a text as 64-bit hashes, and MinHash signatures of them, in numpy."""

from __future__ import annotations

import numpy as np

_RANDOM = np.random.default_rng(20240229)
_BYTE = _RANDOM.integers(0, 1 << 63, 256, np.uint64) * np.uint64(2) + np.uint64(1)
_BASE = 0x5851F42D4C957F2D
_POWERS = {_BASE: np.ones(1, np.uint64), pow(_BASE, -1, 1 << 64): np.ones(1, np.uint64)}


def _powers(base: int, n: int) -> np.ndarray:
    """The first ``n`` powers of ``base`` modulo 2**64; the table doubles when too short."""
    table = _POWERS[base]
    while len(table) < n:
        table = np.concatenate([table, table * np.uint64(pow(base, len(table), 1 << 64))])
    if len(table) <= 1 << 22:
        _POWERS[base] = table
    return table[:n]


def mixed(h: np.ndarray) -> np.ndarray:
    h = (h ^ (h >> np.uint64(32))) * np.uint64(0xD6E8FEB86659FD93)
    return h ^ (h >> np.uint64(32))


def shingle_set(text: bytes, size: int = 3) -> np.ndarray:
    """Sorted distinct hashes of the runs of ``size`` words in ``text``.

    ASCII letters count in either case, and words end at ASCII white space. A text of
    fewer words is one shingle; a text without words has none. The hash of a run is
    taken from a running sum over the text's bytes, so its cost doesn't depend on ``size``.
    """
    words = text.lower().split()
    if not words:
        return np.empty(0, np.uint64)
    data = np.frombuffer(b" ".join(words) + b" ", np.uint8)
    sums = np.zeros(len(data) + 1, np.uint64)
    np.cumsum(_BYTE[data] * _powers(_BASE, len(data)), out=sums[1:])
    ends = np.flatnonzero(data == 32)
    starts = np.concatenate([[0], ends[:-1] + 1])
    size = min(size, len(words))
    first, last = starts[: len(words) - size + 1], ends[size - 1 :]
    inverse = _powers(pow(_BASE, -1, 1 << 64), len(data))
    return np.unique(mixed((sums[last] - sums[first]) * inverse[first]))


class MinHash:
    """Signatures of ``n`` unsigned 32-bit minima; equal in a share of places near the Jaccard similarity."""

    def __init__(self, n: int) -> None:
        random = np.random.default_rng(n)
        self.factors = random.integers(0, 1 << 31, n, np.uint32) * np.uint32(2) + np.uint32(1)
        self.masks = random.integers(0, 1 << 32, n, np.uint32)

    def __call__(self, shingles: np.ndarray, block: int = 4096) -> np.ndarray:
        low = (shingles >> np.uint64(32)).astype(np.uint32)
        least = np.full(len(self.factors), 0xFFFFFFFF, np.uint32)
        for i in range(0, len(low), block):
            part = (low[i : i + block, None] ^ self.masks) * self.factors
            np.minimum(least, part.min(axis=0), out=least)
        return least
