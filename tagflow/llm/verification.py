"""Candidate pair verification for a bounded number of shingle sets within a single task."""

from collections.abc import Iterator

import numpy as np

from tagflow.llm.pigeonhole import ShingleSets, JaccardThreshold
from tagflow.llm.words import sizes_to_bounds, segment_ids, concat_ranges, segment_sums


class Tile:
    """Shingle sets with an inverted index of their probe signatures. Sets sharing a signature are candidates."""

    def __init__(
        self,
        sets: ShingleSets,
        probes: np.ndarray,
        probe_bounds: np.ndarray,
        threshold: JaccardThreshold,
    ):
        self.sizes = sets.sizes
        self._threshold = threshold
        _, self._lists, lengths = np.unique(
            probes, return_inverse=True, return_counts=True
        )
        self._probe_bounds = probe_bounds
        self._list_bounds = sizes_to_bounds(lengths)
        self._list_lengths = lengths
        self._holders = segment_ids(probe_bounds)[np.argsort(self._lists)]

        # Drop shingles that occur in only one set, since they cannot contribute to any overlap.
        _, shingle_ids, counts = np.unique(
            sets.hashes, return_inverse=True, return_counts=True
        )
        is_common = counts[shingle_ids] > 1
        self._common = shingle_ids[is_common]
        self._n_common = segment_sums(is_common, sets.bounds)
        self._common_bounds = sizes_to_bounds(self._n_common)
        self._marks = np.zeros(len(counts), bool)

    def links(self) -> Iterator[tuple[int, np.ndarray, np.ndarray]]:
        """Yield each set's index, the indices of all earlier similar sets, and their overlap sizes."""
        for set_idx in range(len(self.sizes)):
            yield set_idx, *self._similar(set_idx, self._candidates(set_idx))

    def components(self, n_connected: int) -> np.ndarray:
        """Return the lowest index in each set's connected component.

        The first ``n_connected`` sets are already known to be connected. Candidates are verified in growing
        batches, skipping those already in the same component, so a cluster of near-duplicates needs about
        one comparison per set.
        """
        roots = np.arange(len(self.sizes))
        roots[:n_connected] = 0
        for set_idx in range(n_connected, len(roots)):
            candidates = self._candidates(set_idx)
            batch_size = 1
            while len(candidates):
                matches, _ = self._similar(set_idx, candidates[:batch_size])
                if len(matches):
                    roots_to_merge = np.append(roots[matches], roots[set_idx])
                    roots[np.isin(roots, roots_to_merge)] = roots_to_merge.min()
                candidates = candidates[batch_size:][
                    roots[candidates[batch_size:]] != roots[set_idx]
                ]
                batch_size *= 8
        return roots

    def _candidates(self, set_idx: int) -> np.ndarray:
        list_ids = self._lists[
            self._probe_bounds[set_idx] : self._probe_bounds[set_idx + 1]
        ]
        is_candidate = np.zeros(len(self.sizes), bool)
        is_candidate[
            self._holders[
                concat_ranges(self._list_bounds[list_ids], self._list_lengths[list_ids])
            ]
        ] = True
        candidates = np.flatnonzero(is_candidate[:set_idx])
        max_overlaps = np.minimum(self._n_common[candidates], self._n_common[set_idx])
        return candidates[
            self._threshold.is_reached(
                max_overlaps, self.sizes[candidates] + self.sizes[set_idx]
            )
        ]

    def _similar(
        self, set_idx: int, candidates: np.ndarray
    ) -> tuple[np.ndarray, np.ndarray]:
        query_shingles = self._common[
            self._common_bounds[set_idx] : self._common_bounds[set_idx + 1]
        ]
        candidate_shingles = self._common[
            concat_ranges(self._common_bounds[candidates], self._n_common[candidates])
        ]
        self._marks[query_shingles] = True
        overlaps = segment_sums(
            self._marks[candidate_shingles], sizes_to_bounds(self._n_common[candidates])
        )
        self._marks[query_shingles] = False
        is_similar = self._threshold.is_reached(
            overlaps, self.sizes[candidates] + self.sizes[set_idx]
        )
        return candidates[is_similar], overlaps[is_similar]
