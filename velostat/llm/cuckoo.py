"""A cuckoo filter: approximate membership with deletion, as plain bytes."""

from __future__ import annotations

import numpy as np

SLOTS = 4
MAX_KICKS = 200


class CuckooFilter:
    """16-bit fingerprints in buckets of four. A key's two buckets are found
    from its hash; entries that find no room go to a small overflow list, so
    no inserted key is ever missed. Keys are given as unsigned 64-bit hashes.
    """

    def __init__(self, capacity: int):
        buckets = 1 << max(1, int(np.ceil(np.log2(max(capacity, 1) / (SLOTS * 0.8)))))
        self.table = np.zeros((buckets, SLOTS), np.uint16)
        self.overflow: list[tuple[int, int]] = []

    def _places(self, hashes: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        prints = (hashes >> np.uint64(48)).astype(np.uint16) | np.uint16(1)
        first = hashes & np.uint64(len(self.table) - 1)
        return prints, first.astype(np.int64), self._other(first.astype(np.int64), prints)

    def _other(self, bucket, fingerprint):
        return bucket ^ (fingerprint.astype(np.int64) * 0x5BD1E995 & len(self.table) - 1)

    def insert(self, hashes: np.ndarray) -> None:
        for fingerprint, first, second in zip(*self._places(hashes)):
            bucket = first if (self.table[first] == 0).any() else second
            for kick in range(MAX_KICKS):
                free = np.flatnonzero(self.table[bucket] == 0)
                if len(free):
                    self.table[bucket, free[0]] = fingerprint
                    break
                slot = kick % SLOTS
                evicted = self.table[bucket, slot]
                self.table[bucket, slot] = fingerprint
                fingerprint, bucket = evicted, self._other(bucket, evicted)
            else:
                self.overflow.append((int(fingerprint), int(bucket)))

    def delete(self, hashes: np.ndarray) -> None:
        """Remove one entry for each key; the keys must have been inserted."""
        for fingerprint, first, second in zip(*self._places(hashes)):
            for bucket in (first, second):
                found = np.flatnonzero(self.table[bucket] == fingerprint)
                if len(found):
                    self.table[bucket, found[0]] = 0
                    break
            else:
                self.overflow.remove(next(entry for entry in self.overflow if entry in (
                    (int(fingerprint), int(first)), (int(fingerprint), int(second)))))

    def contains(self, hashes: np.ndarray) -> np.ndarray:
        prints, first, second = self._places(hashes)
        found = ((self.table[first] == prints[:, None]).any(axis=1)
                 | (self.table[second] == prints[:, None]).any(axis=1))
        for fingerprint, bucket in self.overflow:
            found |= (prints == fingerprint) & ((first == bucket) | (second == bucket))
        return found

    def to_bytes(self) -> bytes:
        overflow = np.array(self.overflow, np.int64).reshape(-1, 2)
        return (np.array([len(self.table), len(overflow)], np.int64).tobytes()
                + self.table.tobytes() + overflow.tobytes())

    @classmethod
    def from_bytes(cls, data: bytes) -> CuckooFilter:
        buckets, _ = np.frombuffer(data, np.int64, 2)
        end = 16 + int(buckets) * SLOTS * 2
        result = cls(0)
        result.table = np.frombuffer(data[16:end], np.uint16).reshape(-1, SLOTS).copy()
        result.overflow = [tuple(map(int, entry))
                           for entry in np.frombuffer(data[end:], np.int64).reshape(-1, 2)]
        return result
