"""Cuckoo filters: small sets of 64-bit keys that allow deletion.

A filter never misses a key it holds and reports one in several thousand
others by mistake. Keys are handled in whole arrays.
"""

from __future__ import annotations

import numpy as np

BUCKETS = 1 << 13
SLOTS = 4
MAX_ROUNDS = 200


def _places(keys: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """First bucket and 16-bit mark of each key; 0 marks an empty slot."""
    bits = keys.astype(np.int64).view(np.uint64)
    return (bits % np.uint64(BUCKETS)).astype(np.int64), ((bits >> np.uint64(32)) % np.uint64(65535) + np.uint64(1)).astype(np.uint16)


def _other(bucket: np.ndarray, mark: np.ndarray) -> np.ndarray:
    """The second bucket of a mark, from either of its two."""
    return bucket ^ (mark.astype(np.int64) * 0x5BD1 % BUCKETS)


def _turn(buckets: np.ndarray) -> np.ndarray:
    """How many earlier entries of the array name the same bucket."""
    order = np.argsort(buckets, kind="stable")
    ranked = buckets[order]
    first = np.searchsorted(ranked, ranked)
    turn = np.empty(len(buckets), np.int64)
    turn[order] = np.arange(len(buckets)) - first
    return turn


class CuckooFilter:
    """A filter of fixed size; ``table`` is its whole state."""

    def __init__(self, table: bytes | None = None):
        self.table = np.zeros((BUCKETS, SLOTS), np.uint16) if table is None else np.frombuffer(table, np.uint16).reshape(BUCKETS, SLOTS).copy()

    def insert(self, keys: np.ndarray) -> np.ndarray:
        """Add distinct keys; returns those that found no room and aren't in the filter."""
        room = int(0.9 * self.table.size) - np.count_nonzero(self.table)
        added, rest = keys[: max(room, 0)], keys[max(room, 0) :]
        before = self.table.copy()
        bucket, mark = _places(added)
        for step in range(MAX_ROUNDS):
            if not len(bucket):
                return rest
            turn = _turn(bucket)
            full = self.table[bucket] != 0
            fits = turn < SLOTS - full.sum(1)
            slot = np.argsort(full, axis=1, kind="stable")[np.arange(len(bucket)), np.minimum(turn, SLOTS - 1)]
            self.table[bucket[fits], slot[fits]] = mark[fits]
            bucket, mark, turn = bucket[~fits], mark[~fits], turn[~fits]
            if step:  # both buckets are full: the first in line takes the place of another
                pushes, at = turn == turn.min(initial=0), step % SLOTS
                pushes &= _turn(bucket) == 0
                out = self.table[bucket[pushes], at].copy()
                self.table[bucket[pushes], at] = mark[pushes]
                mark = mark.copy()
                mark[pushes] = out
            bucket = _other(bucket, mark)
        self.table = before
        half = len(added) // 2  # too crowded to settle: take fewer
        return np.concatenate([self.insert(added[:half]), added[half:], rest]) if half else keys

    def may_hold(self, keys: np.ndarray) -> np.ndarray:
        bucket, mark = _places(keys)
        return (self.table[bucket] == mark[:, None]).any(1) | (self.table[_other(bucket, mark)] == mark[:, None]).any(1)

    def delete(self, keys: np.ndarray) -> np.ndarray:
        """Take distinct keys out; returns those that the filter doesn't hold."""
        missing = []
        for key, bucket, mark in zip(keys, *_places(keys), strict=True):
            for b in (bucket, _other(bucket, mark)):
                if len(at := np.flatnonzero(self.table[b] == mark)):
                    self.table[b, at[0]] = 0
                    break
            else:
                missing.append(key)
        return np.array(missing, np.int64)
