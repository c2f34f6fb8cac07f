"""Sets of word-shingle hashes, worked out for many texts at a time."""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np

SHINGLE_WORDS = 5
#: Texts are joined up to so many bytes to be hashed together.
GROUP_BYTES = 1 << 20

_BASE = 0x9E3779B97F4A7C15
_ORDER = np.array([pow(0xD6E8FEB86659FD93, k + 1, 1 << 64) for k in range(64)], np.uint64)
_IS_SPACE = np.zeros(256, bool)
_IS_SPACE[[0x20, *range(0x09, 0x0E)]] = True
_LOWER = np.array([b + 32 if 65 <= b <= 90 else b for b in range(256)], np.uint8)


def mix(h: np.ndarray) -> np.ndarray:
    """Spread 64-bit numbers evenly."""
    h = (h ^ (h >> np.uint64(30))) * np.uint64(0xBF58476D1CE4E5B9)
    h = (h ^ (h >> np.uint64(27))) * np.uint64(0x94D049BB133111EB)
    return h ^ (h >> np.uint64(31))


def powers(base: int, count: int) -> np.ndarray:
    """1, base, base², … in 64-bit arithmetic."""
    p = np.full(count, base & (2 ** 64 - 1), np.uint64)
    p[:1] = 1
    return np.multiply.accumulate(p)


def _word_hashes(data: bytes) -> tuple[np.ndarray, np.ndarray]:
    """Hash and start of each word, A-Z in lower case, split at ASCII white space."""
    letters = np.frombuffer(data, np.uint8)
    word = ~_IS_SPACE[letters]
    edges = np.flatnonzero(np.diff(np.concatenate([[False], word, [False]])))
    starts, ends = edges[::2], edges[1::2]
    # A word's hash is its bytes' polynomial, cut from the running sum over all bytes.
    sums = np.cumsum((_LOWER[letters].astype(np.uint64) + np.uint64(1)) * powers(_BASE, len(letters)))
    sums = np.concatenate([np.zeros(1, np.uint64), sums])
    shift = powers(pow(_BASE, -1, 1 << 64), len(letters) + 1)
    return mix((sums[ends] - sums[starts]) * shift[starts]), starts


def _groups(texts: list[str | None]) -> Iterator[list[bytes]]:
    group, size = [], 0
    for text in texts:
        group.append((text or "").encode())
        size += len(group[-1]) + 1
        if size > GROUP_BYTES:
            yield group
            group, size = [], 0
    yield group


def word_groups(texts: list[str | None]) -> Iterator[tuple[np.ndarray, list[int]]]:
    """Hashes of the words of some texts after each other, and where each text's words begin and end."""
    for group in _groups(texts):
        if group:
            hashes, starts = _word_hashes(b"\n".join(group))
            yield hashes, [0, *np.searchsorted(starts, np.cumsum([len(data) + 1 for data in group])).tolist()]


def shingle_sets(texts: list[str | None], size: int = SHINGLE_WORDS) -> Iterator[np.ndarray]:
    """The sorted distinct shingle hashes of each text.

    A text with fewer than ``size`` words has one shingle of them all; one
    without words, or null, has none.
    """
    for hashes, bounds in word_groups(texts):
        if len(hashes) >= size:
            runs = len(hashes) - size + 1
            shingles = mix(sum((hashes[k:k + runs] * _ORDER[k] for k in range(size)), np.zeros(runs, np.uint64)))
        for a, b in zip(bounds, bounds[1:]):
            if b - a >= size:
                yield np.unique(shingles[a:b - size + 1])
            elif b > a:
                short = (hashes[a:b] * _ORDER[:b - a]).sum(dtype=np.uint64) + np.uint64(b - a)
                yield mix(np.array([short], np.uint64))
            else:
                yield np.zeros(0, np.uint64)
