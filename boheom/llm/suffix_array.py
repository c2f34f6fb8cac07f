"""Suffix arrays by induced sorting, and common prefixes of neighbours in them.

Suffixes fall into those smaller and those larger than the next one. It is
enough to sort the leftmost smaller ones; the order of all others follows from
theirs in two sweeps over the array (Nong, Zhang and Chan, 2009). The sweeps
run bucket by bucket, so each step moves many suffixes at once.
"""

from __future__ import annotations

import numpy as np

_SYMBOLS = 256


class _Sweeps:
    """The two sweeps that put all suffixes in order, given the leftmost smaller ones."""

    def __init__(self, s: np.ndarray, smaller: np.ndarray):
        self.s, self.smaller = s, smaller
        sizes = np.bincount(s, minlength=_SYMBOLS)
        self.ends = np.cumsum(sizes)
        self.starts = self.ends - sizes
        self.present = np.flatnonzero(sizes)

    def _before(self, batch: np.ndarray, smaller: bool) -> tuple[np.ndarray, np.ndarray, np.ndarray, np.ndarray]:
        """Suffixes of a type one symbol longer than those of a batch, grouped by
        that symbol, with their rank in the group and the groups' sizes."""
        longer = batch[batch > 0] - 1
        longer = longer[self.smaller[longer] == smaller]
        symbols = self.s[longer]
        order = np.argsort(symbols, kind="stable")
        symbols = symbols[order]
        sizes = np.bincount(symbols, minlength=_SYMBOLS)
        rank = np.arange(len(order)) - (np.cumsum(sizes) - sizes)[symbols]
        return longer[order], symbols, rank, sizes

    def run(self, leftmost: np.ndarray) -> np.ndarray:
        """``leftmost``: the leftmost smaller suffixes, in order at least within each first symbol."""
        order = np.empty(len(self.s), np.int32)
        firsts = self.s[leftmost]
        leftmost = leftmost[np.argsort(firsts, kind="stable")]
        cuts = np.searchsorted(np.sort(firsts), np.arange(_SYMBOLS + 1))
        head = self.starts.copy()
        for c in self.present:  # larger suffixes, from the front of each bucket
            done = self.starts[c]
            while done < head[c]:
                batch, done = order[done:head[c]], head[c]
                self._fill_front(order, head, batch)
            self._fill_front(order, head, leftmost[cuts[c]:cuts[c + 1]])
        tail = self.ends.copy()
        for c in self.present[::-1]:  # smaller suffixes, from the back
            done = self.ends[c]
            while done > tail[c]:
                batch, done = order[tail[c]:done][::-1], tail[c]
                self._fill_back(order, tail, batch)
            self._fill_back(order, tail, order[self.starts[c]:head[c]][::-1])
        order[0] = len(self.s) - 1
        return order

    def _fill_front(self, order: np.ndarray, head: np.ndarray, batch: np.ndarray) -> None:
        longer, symbols, rank, sizes = self._before(batch, False)
        order[head[symbols] + rank] = longer
        head += sizes

    def _fill_back(self, order: np.ndarray, tail: np.ndarray, batch: np.ndarray) -> None:
        longer, symbols, rank, sizes = self._before(batch, True)
        order[tail[symbols] - 1 - rank] = longer
        tail -= sizes


def _names(s: np.ndarray, ordered: np.ndarray, lengths: np.ndarray) -> np.ndarray:
    """Numbers for substrings in sorted order; equal ones get the same."""
    same = lengths[1:] == lengths[:-1]
    open_ = np.flatnonzero(same)
    at = 0
    while len(open_):
        equal = s[ordered[open_] + at] == s[ordered[open_ + 1] + at]
        same[open_[~equal]] = False
        at += 1
        open_ = open_[equal]
        open_ = open_[lengths[open_] > at]
    return np.concatenate([[0], np.cumsum(~same)])


def _sort_reduced(names: np.ndarray, depth: int) -> np.ndarray:
    """Order of the suffixes of the string of names, by their first ``depth`` names at least.

    Each round doubles the names that count, and sorts only suffixes that are still tied.
    """
    sizes = np.bincount(names)
    rank, known = (np.cumsum(sizes) - sizes)[names], 1  # a suffix ranks where its ties begin
    tied = np.flatnonzero(sizes[names] > 1)
    while len(tied) and known < min(depth, len(rank)):
        after = tied + known
        key = rank[tied] * (len(rank) + 2) + np.where(after < len(rank), rank[np.minimum(after, len(rank) - 1)] + 1, 0)
        order = np.argsort(key, kind="stable")
        tied, key = tied[order], key[order]
        old = rank[tied]
        starts = np.append(True, key[1:] != key[:-1])
        first_of = lambda new: np.maximum.accumulate(np.where(new, np.arange(len(tied)), 0))
        rank[tied] = old + first_of(starts) - first_of(np.append(True, old[1:] != old[:-1]))
        tied = tied[~(starts & np.append(starts[1:], True))]
        known *= 2
    return np.argsort(rank, kind="stable")


def suffix_array(s: np.ndarray, depth: int) -> np.ndarray:
    """Starts of all suffixes of ``s``, ordered by their first ``depth`` symbols at least.

    ``s`` holds bytes and ends with its only 0.
    """
    if len(s) < 3:
        return np.arange(len(s) - 1, -1, -1) if len(s) < 2 or s[0] else np.arange(len(s))
    changes = np.flatnonzero(s[1:] != s[:-1])
    smaller = np.ones(len(s), bool)
    smaller[:-1] = np.repeat(s[changes] < s[changes + 1], np.diff(changes, prepend=-1))
    leftmost = np.flatnonzero(smaller[1:] & ~smaller[:-1]) + 1
    sweeps = _Sweeps(s, smaller)
    if len(leftmost) > 1:
        is_leftmost = np.zeros(len(s), bool)
        is_leftmost[leftmost] = True
        by_substring = sweeps.run(leftmost)
        by_substring = by_substring[is_leftmost[by_substring]]
        place = np.empty(len(s), np.int32)
        place[leftmost] = np.arange(len(leftmost))
        lengths = np.append(np.diff(leftmost) + 1, 1)[place[by_substring]]
        names = np.empty(len(leftmost), np.int64)
        names[place[by_substring]] = _names(s, by_substring, lengths)
        leftmost = leftmost[_sort_reduced(names, depth // 2 + 2)]  # a name takes two symbols further at least
    return sweeps.run(leftmost)


def common_prefixes(s: np.ndarray, order: np.ndarray, most: int) -> np.ndarray:
    """For each suffix, in text order, the length of what it has in common with
    the one before it in ``order``, or ``most`` if that is less.

    While a suffix and its neighbour both move on by one symbol, what they have
    in common shrinks by one. So only the last of such a stretch is compared.
    """
    n = len(s)
    other = np.empty(n, np.int64)
    other[order[0]] = n - 1
    other[order[1:]] = order[:-1]
    last = np.flatnonzero(np.append(other[1:] != other[:-1] + 1, True))
    padded = np.concatenate([s, np.zeros(most + 8, np.uint8)])
    words = np.ndarray(len(padded) - 7, "<u8", padded, strides=(1,))  # the eight bytes from each place on
    length, open_ = np.zeros(len(last), np.int64), np.arange(len(last))
    while len(open_):
        apart = words[last[open_] + length[open_]] ^ words[other[last[open_]] + length[open_]]
        length[open_] += np.where(apart == 0, 8, np.bitwise_count((apart & (~apart + np.uint64(1))) - np.uint64(1)) >> 3)
        open_ = open_[(apart == 0) & (length[open_] < most)]
    stretch = np.repeat(np.arange(len(last)), np.diff(last, prepend=-1))
    differs = np.flatnonzero(s != s[other])
    next_difference = np.append(differs, 2 * n)[np.searchsorted(differs, np.arange(n))]
    to_last = last[stretch] - np.arange(n)
    common = np.where(next_difference < last[stretch], next_difference - np.arange(n), to_last + length[stretch])
    common[order[0]] = 0
    return np.minimum(common, most)
