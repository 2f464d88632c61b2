"""Weighted Jaccard similarity and locality-sensitive hashing (LSH) for weighted shingle sets."""

from collections.abc import Sequence
from functools import lru_cache

import numpy as np
import pyarrow as pa

# Each set is stored as an array of entries sorted by shingle.
ENTRY_DTYPE = np.dtype([("shingle", "<u8"), ("weight", "<f4")])

_POOL_BITS = 13
_ROWS_PER_CHUNK = 512


def unpack_sets(column: pa.Array | pa.ChunkedArray) -> list[np.ndarray]:
    """Deserialise weighted sets from a binary column."""
    return [np.frombuffer(packed, ENTRY_DTYPE) for packed in column.to_pylist()]


def splitmix64(values: np.ndarray) -> np.ndarray:
    """Apply the SplitMix64 finaliser, a bijective bit mixer for 64-bit integers."""
    values = (values ^ values >> 30) * 0xBF58476D1CE4E5B9
    values = (values ^ values >> 27) * 0x94D049BB133111EB
    return values ^ values >> 31


def weighted_jaccard(ours: np.ndarray, theirs: np.ndarray) -> float:
    """Return the sum of minimum weights over the sum of maximum weights for two non-empty sets."""
    aligned = theirs[np.searchsorted(theirs["shingle"], ours["shingle"]) % len(theirs)]
    min_weights = np.minimum(ours["weight"], aligned["weight"])[
        aligned["shingle"] == ours["shingle"]
    ]
    intersection, left_sum, right_sum = (
        w.sum(dtype=float) for w in (min_weights, ours["weight"], theirs["weight"])
    )
    return intersection / (left_sum + right_sum - intersection)


class SetBatch:
    """A batch of non-empty weighted sets, stored for vectorised one-to-all comparison."""

    def __init__(self, sets: Sequence[np.ndarray]):
        entries = np.concatenate(sets)
        unique_shingles, self._columns = np.unique(
            entries["shingle"], return_inverse=True
        )
        self._weights = entries["weight"].astype(float)
        self._bounds = np.cumsum([0, *map(len, sets)])
        self._totals = np.add.reduceat(self._weights, self._bounds[:-1])
        self._dense = np.zeros(len(unique_shingles))

    def similarities(self, index: int) -> np.ndarray:
        """Return the weighted Jaccard similarity of the set at ``index`` to every set."""
        set_slice = slice(*self._bounds[index : index + 2])
        self._dense[self._columns[set_slice]] = self._weights[set_slice]
        min_weights = np.minimum(self._dense[self._columns], self._weights)
        self._dense[self._columns[set_slice]] = 0
        intersection = np.add.reduceat(min_weights, self._bounds[:-1])
        return intersection / (self._totals + self._totals[index] - intersection)


def consistent_weighted_samples(
    entries: np.ndarray, count: int, seed: int
) -> np.ndarray:
    """Sample a non-empty set using improved consistent weighted sampling (Ioffe, 2010).

    For each of the ``count`` samples, the collision probability of two sets equals their weighted
    Jaccard similarity. A sample is a hash of the selected shingle and its quantised weight t.
    """
    rates, offsets, log_scales = _random_pools(count, seed)
    columns = np.arange(count)
    min_log_a = np.full(count, np.inf, np.float32)
    samples = np.zeros(count, np.uint64)
    for start in range(0, len(entries), _ROWS_PER_CHUNK):
        chunk = entries[start : start + _ROWS_PER_CHUNK]
        r, beta, log_c = (
            pool.take(
                (chunk["shingle"] >> pool_idx * _POOL_BITS).astype(np.intp) % len(pool),
                axis=0,
            )
            for pool_idx, pool in enumerate((rates, offsets, log_scales))
        )
        t = np.floor(np.log(chunk["weight"])[:, None] / r + beta)
        log_a = log_c - r * (t - beta + 1)
        min_rows = log_a.argmin(axis=0)
        is_new_min = log_a[min_rows, columns] < min_log_a
        levels = t[min_rows, columns].astype(np.int64).view(np.uint64)
        samples[is_new_min] = (chunk["shingle"][min_rows] + splitmix64(levels))[
            is_new_min
        ]
        min_log_a[is_new_min] = log_a[min_rows, columns][is_new_min]
    return samples


def band_keys(entries: np.ndarray, bands: int, rows: int, seed: int) -> np.ndarray:
    """Return one LSH key per band of ``rows`` samples. Different bands get different keys."""
    samples = consistent_weighted_samples(entries, bands * rows, seed)
    salted_hashes = splitmix64(
        samples + splitmix64(np.arange(1, len(samples) + 1, dtype=np.uint64))
    )
    return salted_hashes.reshape(bands, rows).sum(axis=1).view(np.int64)


@lru_cache(maxsize=2)
def _random_pools(count: int, seed: int) -> tuple[np.ndarray, ...]:
    """Precompute draws of r ~ Gamma(2), beta ~ Uniform and ln c, c ~ Gamma(2), for each sample.

    Each pool is indexed by different bits of the shingle, which saves five logarithms per draw.
    """
    rng = np.random.default_rng(seed)
    shape = (1 << _POOL_BITS, count)
    pools = (
        rng.gamma(2, size=shape),
        rng.random(shape),
        np.log(rng.gamma(2, size=shape)),
    )
    return tuple(pool.astype(np.float32) for pool in pools)
