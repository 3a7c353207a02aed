"""Exact Jaccard similarity self-join of documents represented as sets of word shingles.

1. Index each set's segment subsets (see ``pigeonhole``). A set that can allocate all its units to
   unshared subsets has no match and is pruned. This eliminates most of a corpus.
2. Deduplicate the remaining sets. For each distinct set, also index its one-deletion neighbourhoods,
   look up the posting list lengths, and probe the cheapest lists.
3. Group the posting lists of related sets into a block, so that each set is shuffled about once rather
   than once per list or candidate. Split large blocks into slices of bounded size.
4. Verify the candidates within each slice, or pair of slices, by intersecting the sets.

Shingles are compared by 64-bit hashes, and whole sets by 128-bit hashes.
"""

from collections.abc import Iterable, Iterator
from dataclasses import dataclass
from itertools import pairwise
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tagflow.execution import stage
from tagflow.functions.columns import all_not_null
from tagflow.llm.frames import look_up, stored
from tagflow.llm.occurrences import (
    Occurrences,
    estimate_bucket_count,
    group_by_bucket,
    to_batch_positions,
    find_duplicate_candidates,
)
from tagflow.llm.pigeonhole import (
    SegmentPartition,
    ShingleSets,
    JaccardThreshold,
    allocate_probes,
)
from tagflow.llm.verification import Tile
from tagflow.llm.words import (
    as_binaries,
    as_lists,
    sizes_to_bounds,
    changes,
    flatten_bytes,
    flatten_lists,
    mix64,
    segment_ids,
    split_batches,
    segment_sums,
)
from tagflow.operators.graph import connected_components

_PROFILES_SCHEMA = (
    "doc_id long, n_shingles long, digest binary, bands array<long>, shingles binary"
)
_POSTINGS_SCHEMA = (
    "set_id long, signature long, band byte, segment int, units byte, slack int"
)
_PROBES_SCHEMA = (
    "set_id long, leader long, novelty double, pivot long, probes array<long>"
)
_PROBES_ARROW_SCHEMA = pa.schema(
    {
        "set_id": pa.int64(),
        "leader": pa.int64(),
        "novelty": pa.float64(),
        "pivot": pa.int64(),
        "probes": pa.list_(pa.int64()),
    }
)
_LINKS_SCHEMA = "doc_id long, other_id long, n_common long, n_union long"


@dataclass(frozen=True)
class JoinSettings:
    """Settings for the similarity join.

    Two documents match if their shingles of ``shingle_words`` words have at least ``percent`` Jaccard similarity.
    ``slice_shingles`` limits how much a task verifies at once and does not affect the result.
    """

    shingle_words: int = 5
    percent: int = 75
    slice_shingles: int = 500_000

    @property
    def threshold(self) -> JaccardThreshold:
        return JaccardThreshold(self.percent)


@stored
def similarity_classes(
    docs: DataFrame, settings: JoinSettings = JoinSettings()
) -> DataFrame:
    """Return each row's ``doc_id``, ``n_shingles`` and ``component_id``, the lowest id in its connected component.

    Words are compared after ASCII lowercasing. A text shorter than a shingle forms a single shingle. Null
    text or text without words has no shingles and matches nothing. A row with a null id also matches nothing
    and has a null component. The threshold is inclusive. Rows that share an id are each matched on their own
    text. Long texts are not truncated, extra columns are dropped, and empty input returns no rows.

    Work is linear in the number of near-duplicates of a text, because each block is first connected through
    its most representative set (the anchor). Only sets left unconnected are compared with whole slices.
    """
    profiles, sets, members, blocks = _candidates(docs, settings)
    is_anchor = F.col("set_id") == F.col("anchor")
    n_slices = _n_slices("n_sets", "n_held", settings)
    slice_ids = F.when(is_anchor, F.sequence(F.lit(0), n_slices - 1)).otherwise(
        F.array(_slice_id(n_slices))
    )
    anchor_tiles = look_up(members, blocks, "block", "n_sets", "set_id")
    anchor_tiles = anchor_tiles.withColumn("is_core", is_anchor).withColumn(
        "tile", F.explode(slice_ids)
    )
    edges = stage(_find_tile_components(anchor_tiles, sets, settings))

    large_blocks = blocks.where(n_slices > 1)
    if not large_blocks.isEmpty():
        core_flags = look_up(edges, large_blocks, "block", "n_sets", "set_id").select(
            "block", "set_id", "is_core"
        )
        flagged_members = stage(
            members.join(core_flags.distinct(), ["block", "set_id"])
        )
        edges = edges.union(
            _find_tile_components(
                _assign_tiles(flagged_members, settings), sets, settings
            )
        )

    components = connected_components(
        edges.select(F.col("doc_id").alias("a"), F.col("root").alias("b"))
    )
    set_components = sets.join(
        components.withColumnRenamed("node", "first_id"), "first_id", "left"
    )
    return _map_to_documents(
        profiles, set_components, F.coalesce("component", "first_id"), "component_id"
    )


def find_similar_pairs(
    docs: DataFrame, settings: JoinSettings = JoinSettings()
) -> tuple[DataFrame, DataFrame]:
    """Return all similar pairs of distinct sets, and a mapping from each input row to its set.

    A set is identified by its lowest document id. Each pair has ``doc_id`` < ``other_id``, the intersection
    size ``n_common`` and the union size ``n_union``. The mapping has ``doc_id``, ``n_shingles`` and the row's
    set, ``copy_of``. Edge cases are handled as in ``similarity_classes``. The number of pairs is quadratic in
    the size of a near-duplicate group.
    """
    profiles, sets, members, _ = _candidates(docs, settings)

    def verify_pairs(rows: pa.Table) -> pa.Table:
        rows = rows.sort_by("first_id")
        tile = _build_tile(rows, settings)
        ids = rows["first_id"].to_numpy()
        _, matches, overlaps = zip(*tile.links())
        left_idx = np.concatenate(matches)
        right_idx = segment_ids(sizes_to_bounds(list(map(len, matches))))
        n_common = np.concatenate(overlaps)
        n_union = tile.sizes[left_idx] + tile.sizes[right_idx] - n_common
        return pa.table(
            {
                "doc_id": ids[left_idx],
                "other_id": ids[right_idx],
                "n_common": n_common,
                "n_union": n_union,
            }
        )

    tiles = _with_shingles(
        _assign_tiles(members.withColumn("is_core", F.lit(False)), settings), sets
    )
    pairs = (
        tiles.groupBy("block", "tile")
        .applyInArrow(verify_pairs, _LINKS_SCHEMA)
        .distinct()
    )
    return pairs, _map_to_documents(profiles, sets, F.col("first_id"), "copy_of")


class _Candidates(NamedTuple):
    """Profiles of all rows, distinct candidate sets, their block memberships, and block sizes."""

    profiles: DataFrame
    sets: DataFrame
    members: DataFrame
    blocks: DataFrame


def _candidates(docs: DataFrame, settings: JoinSettings) -> _Candidates:
    """Find candidate sets and group them into blocks.

    A posting list's pivot is its lowest set id, and a set's leader is the most frequent pivot of its lists.
    Each list is assigned to the block of its pivot's leader. Any assignment would be correct, since lists
    are never split; this one co-locates a group's lists without transitively merging groups.
    """
    texts = docs.select(F.col("doc_id").cast("long"), "text")
    n_buckets = estimate_bucket_count(texts)
    profiles = _build_profiles(texts, n_buckets, settings)
    sets = profiles.where(F.size("bands") > 0).groupBy("digest", "n_shingles")
    sets = sets.agg(
        F.min("doc_id").alias("first_id"),
        F.count("*").alias("n_rows"),
        F.any_value("bands").alias("bands"),
        F.any_value("shingles").alias("shingles"),
    )
    sets = stage(sets.withColumn("set_id", F.monotonically_increasing_id()))
    probes = _build_probes(sets, n_buckets, settings)

    pivot_probes = probes.where(all_not_null("pivot")).drop("leader")
    leaders = probes.where(~all_not_null("pivot")).select(
        F.col("set_id").alias("pivot"), F.col("leader").alias("block")
    )
    leaders = stage(pivot_probes.groupBy("pivot").count().join(leaders, "pivot"))
    members = look_up(pivot_probes, leaders, "pivot", "count", "set_id").groupBy(
        "block", "set_id", "novelty"
    )
    members = members.agg(F.flatten(F.collect_list("probes")).alias("probes"))
    members = stage(members.join(sets.select("set_id", "n_shingles"), "set_id"))
    blocks = members.groupBy("block").agg(
        F.count("*").alias("n_sets"),
        F.sum("n_shingles").alias("n_held"),
        F.min_by("set_id", "novelty").alias("anchor"),
    )
    return _Candidates(
        profiles, sets, members, stage(blocks.where(F.col("n_sets") > 1))
    )


@stored
def _build_profiles(
    texts: DataFrame, n_buckets: int, settings: JoinSettings
) -> DataFrame:
    """Compute each row's shingle count and candidate ``bands``, keeping its shingles only if it has such a band."""
    threshold = settings.threshold

    def partition_shingles(
        batch: pa.RecordBatch,
    ) -> tuple[ShingleSets, SegmentPartition]:
        sets = ShingleSets.of(batch["text"], settings.shingle_words)
        return sets, SegmentPartition(sets, threshold, *threshold.bands(sets.sizes))

    def extract_signatures(batch: pa.RecordBatch) -> Occurrences:
        _, segments = partition_shingles(batch)
        return Occurrences.numbered(
            batch["doc_id"], segments.signatures, segments.by_set
        )

    def profile_batches(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in split_batches(batches):
            sets, segments = partition_shingles(batch)
            is_unique = np.ones(len(segments.signatures), bool)
            is_unique[
                to_batch_positions(
                    batch["places"], segments.by_set, np.diff(segments.by_set)
                )
            ] = False
            is_candidate = (
                segment_sums(is_unique, segments.by_entry) < segments.units_needed
            )
            is_candidate &= (
                batch["doc_id"]
                .is_valid()
                .to_numpy(zero_copy_only=False)[segments.set_of_entry]
            )
            n_candidate_bands = np.bincount(
                segments.set_of_entry[is_candidate], minlength=len(batch)
            )
            hashes = sets.hashes[np.repeat(n_candidate_bands > 0, sets.sizes)]
            bounds = sizes_to_bounds(sets.sizes * (n_candidate_bands > 0))
            digests = np.column_stack(
                [segment_sums(hashes, bounds), segment_sums(mix64(hashes), bounds)]
            ).ravel()
            yield pa.record_batch(
                {
                    "doc_id": batch["doc_id"],
                    "n_shingles": sets.sizes,
                    "digest": as_binaries(digests, 2 * np.arange(len(bounds))),
                    "bands": as_lists(
                        segments.bands[is_candidate], sizes_to_bounds(n_candidate_bands)
                    ),
                    "shingles": as_binaries(hashes, bounds),
                }
            )

    shared_positions = stage(
        find_duplicate_candidates(
            texts.where(all_not_null("doc_id")), extract_signatures, n_buckets
        )
    )
    return texts.join(shared_positions, "doc_id", "left").mapInArrow(
        profile_batches, _PROFILES_SCHEMA
    )


@stored
def _build_postings(
    sets: DataFrame, n_buckets: int, settings: JoinSettings
) -> DataFrame:
    """Build the inverted index of subset and deletion signatures.

    Most signatures are unique and are filtered out before they are expanded into rows.
    """

    def compute_postings(batch: pa.RecordBatch) -> tuple[pa.RecordBatch, np.ndarray]:
        return SegmentPartition(
            _decode_shingle_sets(batch["shingles"]),
            settings.threshold,
            *flatten_lists(batch["bands"]),
        ).postings()

    def extract_signatures(batch: pa.RecordBatch) -> Occurrences:
        rows, bounds = compute_postings(batch)
        return Occurrences.numbered(
            batch["doc_id"], rows["signature"].to_numpy().view(np.uint64), bounds
        )

    def index_batches(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in split_batches(batches, "shingles"):
            rows, bounds = compute_postings(batch)
            rows = rows.add_column(
                0, "set_id", batch["doc_id"].take(segment_ids(bounds))
            )
            yield rows.take(
                np.sort(to_batch_positions(batch["places"], bounds, np.diff(bounds)))
            )

    set_docs = sets.select(F.col("set_id").alias("doc_id"), "bands", "shingles")
    shared_positions = find_duplicate_candidates(
        set_docs, extract_signatures, n_buckets, sized_by="shingles"
    )
    return set_docs.join(shared_positions, "doc_id").mapInArrow(
        index_batches, _POSTINGS_SCHEMA
    )


@stored
def _build_probes(sets: DataFrame, n_buckets: int, settings: JoinSettings) -> DataFrame:
    """Return each set's ``probes`` grouped by posting list ``pivot``, plus one row per set with both null."""
    postings = _build_postings(sets, n_buckets, settings)
    list_stats = postings.groupBy("signature").agg(
        F.count("*").alias("length"),
        F.min("set_id").alias("pivot"),
        F.max("units").alias("units"),
    )
    list_stats = stage(
        list_stats.where((F.col("length") > 1) & (F.col("units") > 0)).drop("units")
    )
    shared_postings = look_up(postings, list_stats, "signature", "length", "set_id")
    bucket = F.pmod(F.hash("set_id"), F.lit(n_buckets))
    return group_by_bucket(shared_postings.withColumn("bucket", bucket)).applyInArrow(
        _allocate_probes, _PROBES_SCHEMA
    )


def _allocate_probes(postings: pa.Table) -> pa.Table:
    """Select the signatures to probe for each set.

    A set's ``novelty`` is its slack per shared posting, which is low when it has little unique content.
    """
    order = np.lexsort((postings["band"].to_numpy(), postings["set_id"].to_numpy()))
    columns = {name: postings[name].to_numpy()[order] for name in postings.column_names}
    is_new_set = changes(columns["set_id"])
    is_probed = np.zeros(len(order), bool)
    for entry in _run_slices(is_new_set | changes(columns["band"])):
        segments, units, lengths = (
            columns[name][entry] for name in ("segment", "units", "length")
        )
        is_probed[entry] = allocate_probes(
            segments, units, lengths, columns["slack"][entry.start]
        )

    rows = []
    for set_slice in _run_slices(is_new_set):
        pivots, pivot_counts = np.unique(
            columns["pivot"][set_slice], return_counts=True
        )
        set_summary = {
            "set_id": columns["set_id"][set_slice.start],
            "leader": pivots[pivot_counts.argmax()],
            "novelty": columns["slack"][set_slice].mean() / pivot_counts.sum(),
        }
        probe_idx = set_slice.start + np.flatnonzero(is_probed[set_slice])
        probe_idx = probe_idx[np.argsort(columns["pivot"][probe_idx])]
        pivots = columns["pivot"][probe_idx]
        signatures = columns["signature"][probe_idx]
        rows.append(set_summary)
        for run in _run_slices(changes(pivots)):
            rows.append(
                {**set_summary, "pivot": pivots[run.start], "probes": signatures[run]}
            )
    return pa.Table.from_pylist(rows, _PROBES_ARROW_SCHEMA)


def _assign_tiles(members: DataFrame, settings: JoinSettings) -> DataFrame:
    """Replicate members to one ``tile`` per pair of slices in their block, skipping core-to-core pairs.

    Non-core slices are numbered first, so the lower slice of a tile is always non-core.
    """

    def count_slices(condition: Column) -> Column:
        return _n_slices(
            F.count_if(condition),
            F.sum(F.when(condition, F.col("n_shingles"))),
            settings,
        )

    is_core = F.col("is_core")
    block_sizes = members.groupBy("block").agg(
        F.count("*").alias("n_sets"),
        count_slices(~is_core).alias("n_loose"),
        count_slices(is_core).alias("n_core"),
    )
    n_non_core = F.col("n_loose")
    n_core = F.col("n_core")
    slice_id = F.when(is_core, n_non_core + _slice_id(n_core)).otherwise(
        _slice_id(n_non_core)
    )
    other_ids = F.sequence(
        F.lit(0), F.when(is_core, n_non_core).otherwise(n_non_core + n_core) - 1
    )
    tiles = F.transform(
        other_ids,
        lambda x: F.shiftleft(F.least(slice_id, x), 32) + F.greatest(slice_id, x),
    )
    block_sizes = stage(block_sizes.where((F.col("n_sets") > 1) & (n_non_core > 0)))
    return look_up(members, block_sizes, "block", "n_sets", "set_id").withColumn(
        "tile", F.explode(tiles)
    )


def _find_tile_components(
    tiles: DataFrame, sets: DataFrame, settings: JoinSettings
) -> DataFrame:
    """Find each member's ``root`` (the lowest connected id in its tile) and whether it is connected to the core."""

    def find_components(rows: pa.Table) -> pa.Table:
        is_core = rows["is_core"].to_numpy()
        rows = rows.take(np.lexsort((rows["novelty"].to_numpy(), ~is_core)))
        labels = _build_tile(rows, settings).components(is_core.sum())
        ids = rows["first_id"].to_numpy()
        min_ids = ids.copy()
        np.minimum.at(min_ids, labels, ids)
        columns = {
            "doc_id": ids,
            "root": min_ids[labels],
            "is_core": (labels == 0) & is_core.any(),
        }
        return pa.table({"block": rows["block"], "set_id": rows["set_id"], **columns})

    grouped = _with_shingles(tiles, sets).groupBy("block", "tile")
    return grouped.applyInArrow(
        find_components,
        "block long, set_id long, doc_id long, root long, is_core boolean",
    )


def _with_shingles(tiles: DataFrame, sets: DataFrame) -> DataFrame:
    members = tiles.select("block", "tile", "set_id", "novelty", "is_core", "probes")
    return members.join(sets.select("set_id", "first_id", "shingles"), "set_id")


def _map_to_documents(
    profiles: DataFrame, sets: DataFrame, value: Column, output_col: str
) -> DataFrame:
    """Join a per-set value back to each document. Documents pruned in the first pass get their own id."""
    is_candidate = F.size("bands") > 0
    set_values = stage(sets.select("digest", "n_rows", value.alias(output_col)))
    candidates = profiles.where(is_candidate).select("doc_id", "n_shingles", "digest")
    matched = look_up(candidates, set_values, "digest", "n_rows", "doc_id").select(
        "doc_id", "n_shingles", output_col
    )
    return matched.union(
        profiles.where(~is_candidate).select("doc_id", "n_shingles", "doc_id")
    )


def _n_slices(
    n_sets: Column | str, n_shingles: Column | str, settings: JoinSettings
) -> Column:
    """Compute the slice count. Each set adds an overhead of 100 shingles, which also bounds the sets per slice."""
    load = 100 * F.zeroifnull(n_sets) + F.zeroifnull(n_shingles)
    return F.ceil(load / settings.slice_shingles)


def _slice_id(n_slices: Column) -> Column:
    return F.pmod(F.xxhash64("set_id"), n_slices)


def _run_slices(is_run_start: np.ndarray) -> list[slice]:
    return [
        slice(start, end)
        for start, end in pairwise(
            [*np.flatnonzero(is_run_start).tolist(), len(is_run_start)]
        )
    ]


def _decode_shingle_sets(shingles: pa.Array) -> ShingleSets:
    buffer, bounds = flatten_bytes(shingles)
    return ShingleSets(np.frombuffer(buffer, np.uint64), bounds // 8)


def _build_tile(rows: pa.Table, settings: JoinSettings) -> Tile:
    return Tile(
        _decode_shingle_sets(rows["shingles"].combine_chunks()),
        *flatten_lists(rows["probes"]),
        settings.threshold,
    )
