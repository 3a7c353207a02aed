"""Generate pigeonhole signatures such that similar shingle sets always share at least one.

Sets with high Jaccard similarity differ in at most some number H of shingles. The shingle hash space
is partitioned into segments, whose count depends on the size band of the larger set. If two sets have
different subsets in a segment, that accounts for at least one difference. If deleting one shingle from
either subset cannot make them equal, it accounts for at least two. A set that allocates H + 1 such units
across its segments therefore matches every similar set in at least one of them, and can choose the units
that generate the fewest candidates
(Deng et al., "An efficient partition based method for exact set similarity joins", 2015).
"""

from dataclasses import dataclass
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

from tagflow.llm.words import (
    Words,
    sizes_to_bounds,
    changes,
    distinct,
    segment_ids,
    pair_hash,
    concat_ranges,
    segment_sums,
    window_hashes,
)

# Using 1.5 segments per allowed difference leaves a choice of segments to probe; small sets need a few more.
_SPARE_SEGMENTS = 8


class ShingleSets(NamedTuple):
    """Shingle hashes, sorted ascending within each set, and the bounds delimiting the sets."""

    hashes: np.ndarray
    bounds: np.ndarray

    @classmethod
    def of(cls, texts: pa.Array, width: int) -> "ShingleSets":
        """Build word shingles from ASCII-lowercased texts. A text with fewer than ``width`` words is one shingle."""
        words = Words.of(pc.ascii_lower(texts))
        padded = np.insert(words.hashes(), np.repeat(words.bounds[1:], width), 0)
        counts = np.maximum(words.counts - width + 1, np.minimum(words.counts, 1))
        starts = concat_ranges(
            words.bounds[:-1] + width * np.arange(len(counts)), counts
        )
        return cls(
            *distinct(window_hashes(padded, width)[starts], sizes_to_bounds(counts))
        )

    @property
    def sizes(self) -> np.ndarray:
        return np.diff(self.bounds)


@dataclass(frozen=True)
class JaccardThreshold:
    """A minimum Jaccard similarity. Band b covers pairs whose larger set has up to 2^b shingles."""

    percent: int

    def __post_init__(self):
        if not 0 < self.percent <= 100:
            raise ValueError("the threshold is a percentage above 0")

    def is_reached(self, overlap: np.ndarray, total_size: np.ndarray) -> np.ndarray:
        return 100 * overlap >= self.percent * (total_size - overlap)

    def bands(self, sizes: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Return the bands in which sets of these sizes can match, and the bounds of each set's bands."""
        min_band, max_band = (
            np.frexp(size - 1)[1].astype(np.int64)
            for size in (sizes, self._largest_partner(sizes))
        )
        counts = np.where(sizes > 0, max_band - min_band + 1, 0)
        return concat_ranges(min_band, counts), sizes_to_bounds(counts)

    def max_difference(self, sizes: np.ndarray, bands: np.ndarray) -> np.ndarray:
        max_match_sizes = np.minimum(self._largest_partner(sizes), 1 << bands)
        return (sizes + max_match_sizes) * (100 - self.percent) // (100 + self.percent)

    def n_segments(self, bands: np.ndarray) -> np.ndarray:
        return self.max_difference(1 << bands, bands) * 3 // 2 + _SPARE_SEGMENTS

    def _largest_partner(self, sizes: np.ndarray) -> np.ndarray:
        return sizes * 100 // self.percent


class SegmentPartition:
    """Shingle sets partitioned by segment into non-empty subsets. An entry is a (set, band) pair."""

    def __init__(
        self,
        sets: ShingleSets,
        threshold: JaccardThreshold,
        bands: np.ndarray,
        entry_bounds: np.ndarray,
    ):
        self.bands = bands
        self.set_of_entry = segment_ids(entry_bounds)
        sizes = sets.sizes[self.set_of_entry]
        self.units_needed = threshold.max_difference(sizes, bands) + 1

        # Each segment is a hash range, so a subset's shingles are contiguous.
        self._hashes = sets.hashes[concat_ranges(sets.bounds[self.set_of_entry], sizes)]
        n_segments = np.repeat(threshold.n_segments(bands).astype(np.uint64), sizes)
        segments = (self._hashes >> np.uint64(32)) * n_segments >> np.uint64(32)
        is_first = changes(segments)
        is_first[sizes_to_bounds(sizes)[:-1]] = True
        subset_starts = np.flatnonzero(is_first)

        self.segments = segments[subset_starts]
        self.subset_sizes = np.diff(subset_starts, append=len(segments))
        self.by_entry = np.searchsorted(subset_starts, sizes_to_bounds(sizes))
        self.by_set = self.by_entry[entry_bounds]
        self._sums = np.add.reduceat(self._hashes, subset_starts)
        self.signatures = pair_hash(
            self._sums, np.repeat(bands, np.diff(self.by_entry))
        )

    def postings(self) -> tuple[pa.RecordBatch, np.ndarray]:
        """Return postings for all subsets and their non-empty single-deletion variants, with per-set bounds.

        ``units`` is the maximum allocation for a subset, or 0 for a deletion variant. ``slack`` is the entry's
        surplus of available over required units. The rare entries with too few units also get a posting
        for the empty subset.
        """
        subset_entries = segment_ids(self.by_entry)
        units = np.minimum(self.subset_sizes, 2)
        slack = segment_sums(units, self.by_entry) - self.units_needed
        subset_ids = segment_ids(sizes_to_bounds(self.subset_sizes))
        deleted_indices = np.flatnonzero(units[subset_ids] == 2)
        variant_subsets = subset_ids[deleted_indices]
        deficit_entries = np.flatnonzero(slack < 0)
        zeros = np.zeros(len(deficit_entries), np.uint64)
        entry_ids = np.concatenate(
            [subset_entries, subset_entries[variant_subsets], deficit_entries]
        )
        hash_sums = np.concatenate(
            [
                self._sums,
                self._sums[variant_subsets] - self._hashes[deleted_indices],
                zeros,
            ]
        )
        columns = {
            "signature": pair_hash(hash_sums, self.bands[entry_ids]).view(np.int64),
            "band": self.bands[entry_ids].astype(np.int8),
            "segment": np.concatenate(
                [self.segments, self.segments[variant_subsets], zeros]
            ).astype(np.int32),
            "units": np.concatenate(
                [units, np.zeros_like(variant_subsets), np.ones_like(deficit_entries)]
            ).astype(np.int8),
            "slack": slack[entry_ids].astype(np.int32),
        }
        set_ids = self.set_of_entry[entry_ids]
        bounds = sizes_to_bounds(np.bincount(set_ids, minlength=len(self.by_set) - 1))
        return pa.record_batch(columns).take(np.argsort(set_ids, kind="stable")), bounds


def allocate_probes(
    segments: np.ndarray, units: np.ndarray, list_lengths: np.ndarray, slack: int
) -> np.ndarray:
    """Return a mask of the postings to probe, given an entry's shared postings and their posting list lengths.

    A segment's first unit costs the length of its subset's posting list. The second costs the length of
    the longest list among the subset and its deletion variants. Unshared units cost nothing. The ``slack``
    most expensive units are skipped, and every posting up to the highest remaining cost is probed. Since
    all sets order postings the same way, two similar sets both probe their cheapest matching posting.
    """
    if slack < 0:
        return np.ones(len(segments), bool)
    costs = np.minimum(list_lengths, 2**31 - 1) << 32 | segments
    order = np.argsort(segments)
    segment_starts = np.flatnonzero(changes(segments[order]))
    has_second_unit = units[order[segment_starts]] != 1
    unit_costs = np.concatenate(
        [
            costs[units > 0],
            np.maximum.reduceat(costs[order], segment_starts)[has_second_unit],
        ]
    )
    if len(unit_costs) <= slack:
        return np.zeros(len(segments), bool)
    return costs <= np.sort(unit_costs)[-slack - 1]
