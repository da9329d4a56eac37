"""MinHash signatures from two permutations (circulant MinHash), and their band keys.

The first permutation scatters a set's members over a ring of positions; the
second gives every position a rank.  Coordinate k of the signature is the
least rank over the set after turning the ring by k places, so two fixed
permutations yield as many coordinates as wanted.  Two sets agree in a
coordinate with a probability equal to their Jaccard similarity.
"""

from __future__ import annotations

from dataclasses import dataclass

import numpy as np

from pagelake.llm.textarrays import mix

RING = 1 << 20


@dataclass(frozen=True)
class Banding:
    """``bands`` keys of ``rows`` coordinates each.

    A pair of similarity s shares no key with probability
    (1 - s**rows)**bands: with 28 bands of 5 rows that is 1 in 10 million at
    s = 0.85 and 1 in 70,000 at s = 0.8.
    """

    bands: int = 28
    rows: int = 5

    @property
    def coordinates(self) -> int:
        return self.bands * self.rows


class CirculantMinHash:
    def __init__(self, banding: Banding, seed: int = 1):
        rng = np.random.default_rng(seed)
        self.banding = banding
        self.scatter = rng.permutation(RING).astype(np.uint32)
        rank = rng.permutation(RING).astype(np.uint32)
        k = banding.coordinates
        self.turned = np.lib.stride_tricks.sliding_window_view(np.concatenate([rank, rank[:k]]), k)
        self.factors = rng.integers(1 << 62, 1 << 63, banding.rows, dtype=np.uint64) | np.uint64(1)

    def signature(self, members: np.ndarray) -> np.ndarray:
        """The signature of a non-empty set of 64-bit hashes; long sets are taken in slices."""
        at = self.scatter[(members >> np.uint64(44)).astype(np.int64)]
        least = self.turned[at[:4096]].min(axis=0)
        for i in range(4096, len(at), 4096):
            np.minimum(least, self.turned[at[i : i + 4096]].min(axis=0), out=least)
        return least

    def band_keys(self, members: list[np.ndarray]) -> np.ndarray:
        """One row of band keys (int64) for each set."""
        b = self.banding
        if not members:
            return np.zeros((0, b.bands), np.int64)
        ranks = np.stack([self.signature(m) for m in members]).astype(np.uint64)
        sums = (ranks.reshape(len(members), b.bands, b.rows) * self.factors).sum(axis=2, dtype=np.uint64)
        return mix(sums + np.arange(1, b.bands + 1, dtype=np.uint64) * np.uint64(0x9E3779B97F4A7C15)).view(np.int64)
