"""Find the positions of duplicate text fragments in a corpus by hash.

There is about one occurrence per word, far too many to shuffle as individual rows. Each task therefore
packs them into one row per hash bucket, and Spark groups those rows. Of the duplicates in a task's
buffer, only the earliest is sent to their bucket, so frequent passages do not cause skew.
"""

from collections.abc import Callable, Iterable, Iterator
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, GroupedData
from pyspark.sql import functions as F

from tagflow.execution import get_shuffle_partitions
from tagflow.llm.words import (
    as_binaries,
    as_lists,
    changes,
    flatten_lists,
    mix64,
    segment_ids,
    split_batches,
)

_PACKED_SCHEMA = "bucket int, doc_ids binary, places binary, keys binary"
_TEXT_BYTES_PER_BUCKET = 8 << 20
_MAX_BUFFERED_OCCURRENCES = 1 << 19


class Occurrences(NamedTuple):
    """Text fragments identified by document and position, with two independent 64-bit content hashes.

    The route hash selects the bucket, and only the key hash is shuffled. The collision probability is
    about one in 2^43 per fragment, regardless of corpus size.
    """

    doc_ids: np.ndarray
    places: np.ndarray
    routes: np.ndarray
    keys: np.ndarray

    @classmethod
    def numbered(
        cls, doc_ids: pa.Array, hashes: np.ndarray, bounds: np.ndarray
    ) -> "Occurrences":
        """Build occurrences using each fragment's index within its document as its position.

        One hash serves as both route and key, which is sufficient for candidate filtering.
        """
        row_indices = segment_ids(bounds)
        return cls(
            doc_ids.to_numpy()[row_indices],
            np.arange(len(row_indices)) - bounds[row_indices],
            hashes,
            hashes,
        )


OccurrenceFinder = Callable[[pa.RecordBatch], Occurrences]


def estimate_bucket_count(docs: DataFrame) -> int:
    """Return the smallest multiple of the shuffle partition count that limits buckets to a few MB of text."""
    n_partitions = get_shuffle_partitions(docs.sparkSession)
    text_bytes = docs.agg(F.sum(F.octet_length("text"))).first()[0] or 0
    return n_partitions * (1 + text_bytes // (n_partitions * _TEXT_BYTES_PER_BUCKET))


def group_by_bucket(df: DataFrame) -> GroupedData:
    """Group by ``bucket``, assigning buckets to partitions round-robin. Hashing so few keys would cause skew."""
    return df.repartitionById(
        get_shuffle_partitions(df.sparkSession), "bucket"
    ).groupBy("bucket")


def find_duplicate_candidates(
    docs: DataFrame, finder: OccurrenceFinder, n_buckets: int, sized_by: str = "text"
) -> DataFrame:
    """Return ``doc_id`` and the positions (``places``) of all fragments that may occur more than once.

    Keys are truncated to 32 bits, giving a false positive rate of about one in 4,000, so this is only a
    prefilter. ``finder`` receives about a megabyte of the ``sized_by`` column per call.
    """
    return _find_duplicates(
        docs, finder, n_buckets, sized_by, np.uint32, with_earliest=True
    )


def find_repeat_occurrences(
    docs: DataFrame, finder: OccurrenceFinder, n_buckets: int
) -> DataFrame:
    """Return ``doc_id`` and the ``places`` of fragments that also occur at a lower id or an earlier position."""
    return _find_duplicates(
        docs, finder, n_buckets, "text", np.uint64, with_earliest=False
    )


def to_batch_positions(
    positions: pa.Array, starts: np.ndarray, sizes: np.ndarray
) -> np.ndarray:
    """Convert per-text positions to batch positions, dropping any that are out of range for their text."""
    relative_positions, bounds = flatten_lists(positions)
    text_indices = segment_ids(bounds)
    return (starts[text_indices] + relative_positions)[
        relative_positions < sizes[text_indices]
    ]


def _find_duplicates(
    docs: DataFrame,
    finder: OccurrenceFinder,
    n_buckets: int,
    sized_by: str,
    key_type: type,
    with_earliest: bool,
) -> DataFrame:
    """Find duplicates within each task, then within each bucket, and collect their positions by document.

    The position of a known duplicate is shuffled as its bitwise complement, which is negative.
    Keys are made odd to reserve 0 as a sentinel for occurrences that need no further comparison.
    """

    def match_keys(
        doc_ids: np.ndarray, positions: np.ndarray, keys: np.ndarray
    ) -> tuple[np.ndarray, np.ndarray]:
        """Return the indices to report, and the redundant indices represented by their earliest duplicate."""
        duplicates, earliest = _find_duplicate_keys(doc_ids, positions, keys)
        is_later = (doc_ids[duplicates] != doc_ids[earliest]) | (
            positions[duplicates] != positions[earliest]
        )
        return duplicates if with_earliest else duplicates[is_later], duplicates[
            duplicates != earliest
        ]

    def assign_buckets(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for doc_ids, positions, routes, keys in _buffer_occurrences(
            map(finder, split_batches(batches, sized_by))
        ):
            duplicates, redundant = match_keys(doc_ids, positions, routes)
            positions[duplicates] = ~positions[duplicates]
            keys = keys.astype(key_type) | 1
            routes[redundant], keys[redundant] = (
                mix64(doc_ids[redundant].view(np.uint64)),
                0,
            )
            yield _pack_occurrences(
                Occurrences(doc_ids, positions, routes, keys), n_buckets
            )

    def find_bucket_duplicates(bucket: pa.Table) -> pa.Table:
        doc_ids = _unpack_column(bucket["doc_ids"], np.int64)
        positions = _unpack_column(bucket["places"], np.int32)
        keys = _unpack_column(bucket["keys"], key_type)
        is_duplicate = positions < 0
        pending = np.flatnonzero(keys)
        duplicates, _ = match_keys(doc_ids[pending], positions[pending], keys[pending])
        is_duplicate[pending[duplicates]] = True
        doc_ids = doc_ids[is_duplicate]
        positions = np.maximum(positions, ~positions)[is_duplicate]
        occurrences = Occurrences(
            doc_ids,
            positions,
            mix64(doc_ids.view(np.uint64)),
            np.zeros(len(positions), np.uint8),
        )
        return pa.table(_pack_occurrences(occurrences, n_buckets))

    def group_by_document(bucket: pa.Table) -> pa.Table:
        doc_ids = _unpack_column(bucket["doc_ids"], np.int64)
        positions = _unpack_column(bucket["places"], np.int32)
        order = np.argsort(doc_ids)
        starts = np.flatnonzero(changes(doc_ids[order]))
        position_lists = as_lists(positions[order], np.append(starts, len(order)))
        return pa.table({"doc_id": doc_ids[order[starts]], "places": position_lists})

    matches = group_by_bucket(
        docs.mapInArrow(assign_buckets, _PACKED_SCHEMA)
    ).applyInArrow(find_bucket_duplicates, _PACKED_SCHEMA)
    return group_by_bucket(matches.drop("keys")).applyInArrow(
        group_by_document, "doc_id long, places array<int>"
    )


def _find_duplicate_keys(
    doc_ids: np.ndarray, positions: np.ndarray, keys: np.ndarray
) -> tuple[np.ndarray, np.ndarray]:
    """Return the indices of non-unique keys and, for each, the index of that key's earliest occurrence."""
    order = np.argsort(keys)
    is_first = changes(keys[order])
    duplicates = order[~(is_first & np.roll(is_first, -1))]
    duplicates = duplicates[
        np.lexsort((positions[duplicates], doc_ids[duplicates], keys[duplicates]))
    ]
    is_first = changes(keys[duplicates])
    return duplicates, duplicates[is_first][np.cumsum(is_first) - 1]


def _buffer_occurrences(batches: Iterable[Occurrences]) -> Iterator[Occurrences]:
    buffer, count = [], 0
    for batch in batches:
        buffer.append(batch)
        count += len(batch.keys)
        if count >= _MAX_BUFFERED_OCCURRENCES:
            yield Occurrences(*map(np.concatenate, zip(*buffer)))
            buffer, count = [], 0
    if count:
        yield Occurrences(*map(np.concatenate, zip(*buffer)))


def _pack_occurrences(occurrences: Occurrences, n_buckets: int) -> pa.RecordBatch:
    buckets = (occurrences.routes >> np.uint64(32)) * np.uint64(n_buckets) >> np.uint64(
        32
    )
    order = np.argsort(buckets.astype(np.min_scalar_type(n_buckets)), kind="stable")
    starts = np.flatnonzero(changes(buckets[order]))
    bounds = np.append(starts, len(order))
    return pa.record_batch(
        {
            "bucket": buckets[order[starts]].astype(np.int32),
            "doc_ids": as_binaries(occurrences.doc_ids[order], bounds),
            "places": as_binaries(occurrences.places[order].astype(np.int32), bounds),
            "keys": as_binaries(occurrences.keys[order], bounds),
        }
    )


def _unpack_column(column: pa.ChunkedArray, dtype: type) -> np.ndarray:
    return np.frombuffer(b"".join(column.to_numpy()), dtype)
