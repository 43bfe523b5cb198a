"""A vectorized cuckoo filter over 64-bit hashes (Fan, Andersen, Kaminsky and Mitzenmacher, 2014)."""

from typing import Self

import numpy as np

from scenebook.llm.batches import GOLDEN_RATIO_64

BUCKET_SIZE = 4
EMPTY = 0
MAX_ROUNDS = 500


class CuckooFilter:
    """An approximate set with deletion, no false negatives, and a false positive rate of about 1 in 10,000.

    Each hash is stored as a 16-bit fingerprint in one of two buckets. Either bucket can be computed from the other
    bucket and the fingerprint, so a fingerprint can be relocated without the original hash.
    """

    def __init__(self, table: bytes):
        self._buckets = np.frombuffer(table, "<u2").reshape(-1, BUCKET_SIZE).copy()

    @classmethod
    def of(cls, hashes: np.ndarray) -> Self:
        """Build a filter containing `hashes` with a load factor of at most 0.5."""
        n_buckets = 4 << (len(hashes) // (2 * BUCKET_SIZE)).bit_length()
        while not (cuckoo_filter := cls(bytes(2 * BUCKET_SIZE * n_buckets))).insert(
            hashes
        ):
            n_buckets *= 2
        return cuckoo_filter

    def to_bytes(self) -> bytes:
        return self._buckets.tobytes()

    def _locate(self, hashes: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        hashes = hashes.astype(np.uint64)
        fingerprints = (
            (hashes >> np.uint64(40)) % np.uint64(0xFFFF) + np.uint64(1)
        ).astype(np.uint16)
        return fingerprints, hashes.astype(np.int64) & (len(self._buckets) - 1)

    def _other(self, buckets: np.ndarray, fingerprints: np.ndarray) -> np.ndarray:
        fingerprint_hashes = (
            fingerprints.astype(np.uint64) * GOLDEN_RATIO_64 >> np.uint64(24)
        ).astype(np.int64)
        return (buckets ^ fingerprint_hashes) & (len(self._buckets) - 1)

    def _holds(self, buckets: np.ndarray, fingerprints: np.ndarray) -> np.ndarray:
        return (self._buckets[buckets] == fingerprints[:, None]).any(axis=1)

    def contains(self, hashes: np.ndarray) -> np.ndarray:
        fingerprints, buckets = self._locate(hashes)
        return self._holds(buckets, fingerprints) | self._holds(
            self._other(buckets, fingerprints), fingerprints
        )

    def insert(self, hashes: np.ndarray) -> bool:
        """Insert `hashes`. Return False on overflow, in which case entries were lost and the filter must be rebuilt.

        In each round, every target bucket accepts one fingerprint, evicting another if it is full. Evicted and
        unplaced fingerprints are retried in their alternate bucket in the next round.
        """
        fingerprints, buckets = self._locate(hashes)
        rng = np.random.default_rng(0)
        for _ in range(MAX_ROUNDS):
            if not len(fingerprints):
                return True
            targets, indices = np.unique(buckets, return_index=True)
            is_empty = self._buckets[targets] == EMPTY
            slots = np.where(
                is_empty.any(axis=1),
                is_empty.argmax(axis=1),
                rng.integers(BUCKET_SIZE, size=len(targets)),
            )
            self._buckets[targets, slots], fingerprints[indices] = (
                fingerprints[indices],
                self._buckets[targets, slots],
            )
            is_pending = fingerprints != EMPTY
            fingerprints, buckets = fingerprints[is_pending], self._other(
                buckets[is_pending], fingerprints[is_pending]
            )
        return not len(fingerprints)

    def delete(self, hashes: np.ndarray) -> None:
        """Delete `hashes`. Deleting a hash that was never inserted could remove another entry's fingerprint."""
        fingerprints, buckets = self._locate(hashes)
        while len(fingerprints):
            buckets = np.where(
                self._holds(buckets, fingerprints),
                buckets,
                self._other(buckets, fingerprints),
            )
            targets, indices = np.unique(buckets, return_index=True)
            is_match = self._buckets[targets] == fingerprints[indices, None]
            if not is_match.any(axis=1).all():
                raise KeyError("A hash to delete is not in the filter")
            self._buckets[targets, is_match.argmax(axis=1)] = EMPTY
            fingerprints = np.delete(fingerprints, indices)
            buckets = np.delete(buckets, indices)
