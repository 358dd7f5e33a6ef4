"""A cuckoo filter (Fan et al., CoNEXT 2014): a compact approximate set of hashes that supports deletion.

Each member is a 16-bit fingerprint in one of two buckets, each derivable from the other and the fingerprint. There
are no false negatives, and the false positive rate is about 1 in 10,000. Only existing members may be removed.
"""

from __future__ import annotations

import numpy as np

SLOTS_PER_BUCKET = 4
BYTES_PER_BUCKET = 2 * SLOTS_PER_BUCKET

_MAX_KICKS = 200
_EMPTY_SLOT = 0


class CuckooFilter:
    """A cuckoo filter with an overflow stash, so inserts never fail. ``num_buckets`` must be a power of two."""

    def __init__(self, num_buckets: int, data: bytes | None = None):
        table_bytes = num_buckets * BYTES_PER_BUCKET
        data = data or bytes(table_bytes)
        self._mask = num_buckets - 1
        self._table = np.frombuffer(
            data, "<u2", num_buckets * SLOTS_PER_BUCKET
        ).reshape(num_buckets, SLOTS_PER_BUCKET)
        self._stash = np.frombuffer(data, "<i8", offset=table_bytes).tolist()

    def to_bytes(self) -> bytes:
        return self._table.tobytes() + np.array(self._stash, "<i8").tobytes()

    def might_hold(self, hashes: np.ndarray) -> np.ndarray:
        """Test each 64-bit hash for membership. False means it is definitely absent."""
        bucket, fingerprint = self._place(hashes)
        slots = np.hstack(
            [self._table[bucket], self._table[self._other(bucket, fingerprint)]]
        )
        return (slots == fingerprint[:, None]).any(1) | np.isin(
            self._stash_entry(bucket, fingerprint), self._stash
        )

    def update(self, added: np.ndarray, removed: np.ndarray) -> None:
        """Delete the existing members in ``removed``, then insert the hashes in ``added``."""
        self._table = self._table.copy()
        for bucket, fingerprint in zip(
            *(values.tolist() for values in self._place(removed))
        ):
            if not self._swap(bucket, fingerprint, _EMPTY_SLOT) and not self._swap(
                self._other(bucket, fingerprint), fingerprint, _EMPTY_SLOT
            ):
                self._stash.remove(self._stash_entry(bucket, fingerprint))
        for bucket, fingerprint in zip(
            *(values.tolist() for values in self._place(added))
        ):
            if not self._swap(bucket, _EMPTY_SLOT, fingerprint):
                self._push(self._other(bucket, fingerprint), fingerprint)

    def _push(self, bucket: int, fingerprint: int) -> None:
        """Insert ``fingerprint`` into ``bucket``, evicting entries to their alternate buckets until a slot is free."""
        for kick in range(_MAX_KICKS):
            if self._swap(bucket, _EMPTY_SLOT, fingerprint):
                return
            slot = (fingerprint + kick) % SLOTS_PER_BUCKET
            fingerprint, self._table[bucket, slot] = (
                int(self._table[bucket, slot]),
                fingerprint,
            )
            bucket = self._other(bucket, fingerprint)
        self._stash.append(self._stash_entry(bucket, fingerprint))

    def _swap(self, bucket: int, old: int, new: int) -> bool:
        slots = self._table[bucket].tolist()
        if old in slots:
            self._table[bucket, slots.index(old)] = new
        return old in slots

    def _place(self, hashes: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        return hashes & self._mask, (hashes >> 32) % 0xFFFF + 1

    def _other(self, bucket, fingerprint):
        return (bucket ^ (fingerprint * 0x9E3779B1 >> 12)) & self._mask

    def _stash_entry(self, bucket, fingerprint):
        return np.minimum(bucket, self._other(bucket, fingerprint)) << 16 | fingerprint
