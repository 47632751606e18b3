"""MinHash signatures and Bayesian pruning of candidate pairs from partial signature comparisons.

Two sets match on each MinHash value with a probability equal to their Jaccard similarity. Given
``m`` matches in ``n`` values and a uniform prior, the similarity has the posterior distribution
Beta(m + 1, n - m + 1) (Satuluri and Parthasarathy, 2012).
"""

from __future__ import annotations

import math
from dataclasses import dataclass

import numpy as np

from stagelake.llm import arrays

VALUES_PER_BAND = 4
VALUES_PER_STEP = 32
# Multiplier and increment of a full-period 32-bit linear congruential generator.
PERMUTATION = (np.uint32(747796405), np.uint32(2891336453))


def similarity_tail_probability(
    threshold: float, n_matches: int, n_compared: int
) -> float:
    """Return the posterior probability that the similarity is at least ``threshold``."""
    trials = n_compared + 1
    return sum(
        math.comb(trials, m) * threshold**m * (1 - threshold) ** (trials - m)
        for m in range(n_matches + 1)
    )


@dataclass(frozen=True)
class PairTest:
    """A candidate pruning test, holding the LSH band count and the minimum matches required at each step."""

    threshold: float
    bands: int
    least_matches: tuple[int, ...]

    @classmethod
    def of(cls, threshold: float, tolerance: float) -> PairTest:
        """Build a test that prunes a pair once its probability of reaching ``threshold`` is below ``tolerance``.

        The band count ensures that a pair at the threshold shares no band with at most that probability.
        """
        if not (0.55 <= threshold <= 1 and 1e-9 <= tolerance < 1):
            raise ValueError(
                "the threshold must be from 0.55 to 1, and the tolerance from 1e-9 to below 1"
            )
        # A continuous posterior assigns zero probability to exactly 1, so cap the threshold just below it.
        capped_threshold = min(threshold, 0.99)
        min_bands = math.log(tolerance) / math.log1p(
            -(capped_threshold**VALUES_PER_BAND)
        )
        n_steps = math.ceil(min_bands * VALUES_PER_BAND / VALUES_PER_STEP)
        min_matches = [
            next(
                (
                    m
                    for m in range(n)
                    if similarity_tail_probability(capped_threshold, m, n) >= tolerance
                ),
                n,
            )
            for n in range(
                VALUES_PER_STEP, (n_steps + 1) * VALUES_PER_STEP, VALUES_PER_STEP
            )
        ]
        return cls(
            threshold, n_steps * VALUES_PER_STEP // VALUES_PER_BAND, tuple(min_matches)
        )

    def signatures(self, sets: list[np.ndarray]) -> np.ndarray:
        """Return one signature row per non-empty set of hashes. Each column packs a band of four 16-bit values."""
        minhashes = np.empty((len(sets), self.bands * VALUES_PER_BAND), np.uint16)
        if sets:
            offsets = arrays.lengths_to_offsets(
                np.array([len(hashes) for hashes in sets])
            )
            permuted = np.concatenate(sets).astype(np.uint32)
            for column in minhashes.T:
                permuted *= PERMUTATION[0]
                permuted += PERMUTATION[1]
                column[:] = np.minimum.reduceat(permuted, offsets)
        return minhashes.view(np.int64)

    def survivors(
        self, signatures: np.ndarray, left: np.ndarray, right: np.ndarray
    ) -> tuple[np.ndarray, np.ndarray]:
        """Compare signatures incrementally and return the pairs that pass every pruning step."""
        steps = signatures.view(np.uint16).reshape(len(signatures), -1, VALUES_PER_STEP)
        match_counts = np.zeros(len(left), np.int16)
        for step, min_matches in enumerate(self.least_matches):
            values = np.ascontiguousarray(steps[:, step])
            match_counts += (
                values.take(left, axis=0) == values.take(right, axis=0)
            ).sum(axis=1, dtype=np.int16)
            keep_mask = match_counts >= min_matches
            left = left[keep_mask]
            right = right[keep_mask]
            match_counts = match_counts[keep_mask]
        return left, right
