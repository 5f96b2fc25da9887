"""A cuckoo filter: a compact multiset of hashes that also forgets them.

Buckets of four slots hold 32 bits of each hash, which also name both buckets
where it may lie. So a full filter doubles by inserting its own slots again,
and equal hashes can be stored more than once. ``count`` never gives less than
the stored copies of a hash; for other hashes it may give more.
"""

from __future__ import annotations

import numpy as np

from salesflow.llm import words

SLOTS, FULL = 4, 0.85


def marks(hashes: np.ndarray) -> np.ndarray:
    """The 32 bits that stand for each 64-bit hash; 0 stands for a free slot."""
    return np.maximum(hashes.view(np.uint64) >> np.uint64(32), np.uint64(1)).astype(np.uint32)


def buckets(mark: np.ndarray, size: int) -> tuple[np.ndarray, np.ndarray]:
    """Both buckets of each mark; they differ."""
    spread = words.mix(mark.astype(np.uint64))
    first = (spread % np.uint64(size)).astype(np.int64)
    return first, (first + 1 + ((spread >> np.uint64(32)) % np.uint64(size - 1)).astype(np.int64)) % size


def empty() -> np.ndarray:
    return np.zeros((16, SLOTS), np.uint32)


def count(table: np.ndarray, mark: np.ndarray) -> np.ndarray:
    """How many copies of each mark the filter holds."""
    return sum((table[bucket] == mark[:, None]).sum(1) for bucket in buckets(mark, len(table)))


def insert(table: np.ndarray, mark: np.ndarray) -> np.ndarray:
    """The filter with one more copy of each mark, larger if it has to be."""
    size = len(table)
    while np.count_nonzero(table) + len(mark) > FULL * SLOTS * size:
        size *= 2
    if size > len(table):
        mark = np.concatenate([table[table > 0], mark])
        table = np.zeros((size, SLOTS), np.uint32)
    table, waiting, place = table.copy(), mark, buckets(mark, size)[0]
    for turn in range(500):
        if not len(waiting):
            return table
        order = np.argsort(place, kind="stable")
        waiting, place = waiting[order], place[order]
        rank = np.arange(len(place)) - np.searchsorted(place, place)
        free = table[place] == 0
        fits = rank < free.sum(1)
        slot = np.argsort(~free, axis=1, kind="stable")[np.arange(len(place)), np.minimum(rank, SLOTS - 1)]
        table[place[fits], slot[fits]] = waiting[fits]
        waiting, place = waiting[~fits], place[~fits]
        # One of those left in each full bucket takes the place of a stored mark; all that are out try their other bucket.
        new = np.append(True, place[1:] != place[:-1])[: len(place)]
        out = table[place[new], turn % SLOTS]
        table[place[new], turn % SLOTS] = waiting[new]
        waiting = np.where(new, 0, waiting)
        waiting[new] = out
        first, second = buckets(waiting, size)
        place = np.where(place == first, second, first)
    return insert(np.zeros((2 * size, SLOTS), np.uint32), np.concatenate([table[table > 0], waiting]))


def remove(table: np.ndarray, mark: np.ndarray) -> np.ndarray:
    """The filter with one copy less of each mark; marks that it does not hold change nothing."""
    table = table.copy()
    while len(mark):
        mark, copies = np.unique(mark, return_counts=True)
        left = np.ones(len(mark), bool)
        for bucket in buckets(mark, len(table)):
            held = table[bucket] == mark[:, None]
            found = np.flatnonzero(left & held.any(1))
            table[bucket[found], held[found].argmax(1)] = 0
            left[found] = False
        mark = np.repeat(mark, copies - 1)
    return table
