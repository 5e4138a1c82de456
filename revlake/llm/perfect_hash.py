"""Minimal perfect hashing: n keys, given as distinct 64-bit digests, get the slots 0 to n - 1."""

from __future__ import annotations

import numpy as np

_SEEDS_PER_KEY = 0.3


def mix(digests: np.ndarray, seed) -> np.ndarray:
    """Another 64-bit hash of the digests for each seed."""
    x = digests.astype(np.uint64) ^ (np.asarray(seed, np.uint64) * np.uint64(0x9E3779B97F4A7C15))
    x = (x ^ (x >> np.uint64(33))) * np.uint64(0xFF51AFD7ED558CCD)
    x = (x ^ (x >> np.uint64(33))) * np.uint64(0xC4CEB9FE1A85EC53)
    return x ^ (x >> np.uint64(33))


def build(digests: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Hash and displace: groups of keys, the largest first, each try seeds until
    all their keys fall into free slots. Returns the groups' seeds and the keys' slots."""
    n = len(digests)
    seeds = np.zeros(max(1, round(n * _SEEDS_PER_KEY)), "<u4")
    group = mix(digests, 0) % np.uint64(len(seeds))
    order = np.argsort(group, kind="stable")
    bounds = np.searchsorted(group[order], np.arange(len(seeds) + 1))
    free, slot = np.ones(n, bool), np.zeros(n, np.int64)
    for g in np.argsort(-np.diff(bounds), kind="stable"):
        members = order[bounds[g]:bounds[g + 1]]
        seed = 1
        while len(members):
            # Many seeds at a time: a key alone may find few free slots.
            tried = np.arange(seed, seed + 64)
            at = (mix(digests[members][None, :], tried[:, None]) % np.uint64(n)).astype(np.int64)
            ranked = np.sort(at, axis=1)
            fits = free[at].all(axis=1) & (ranked[:, 1:] != ranked[:, :-1]).all(axis=1)
            if fits.any():
                k = int(np.argmax(fits))
                seeds[g], slot[members], free[at[k]] = tried[k], at[k], False
                break
            seed += 64
    return seeds, slot


def find(digests: np.ndarray, seeds: np.ndarray, n: int) -> np.ndarray:
    """The slots of the keys; one that was not among the n keys gets any slot."""
    seed = seeds[(mix(digests, 0) % np.uint64(len(seeds))).astype(np.int64)]
    return (mix(digests, seed) % np.uint64(n)).astype(np.int64)
