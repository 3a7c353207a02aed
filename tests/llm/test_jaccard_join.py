import random
from collections import Counter, defaultdict
from itertools import combinations

import numpy as np
import pytest

from tagflow.llm.jaccard_join import (
    JoinSettings,
    find_similar_pairs,
    similarity_classes,
)
from tagflow.llm.pigeonhole import (
    SegmentPartition,
    ShingleSets,
    JaccardThreshold,
    allocate_probes,
)
from tagflow.llm.reports import near_duplicate_classes
from tagflow.llm.words import sizes_to_bounds, segment_ids
from tests.llm.support import (
    EDGE_CASE_TEXTS,
    make_documents_df,
    generate_words,
    with_conflicting_columns,
    split_words,
)
from tests.support import read_table, collect_sorted_tuples


def shingles(text: str | None, width: int = 5) -> frozenset:
    words = [word.encode().lower() for word in split_words(text)]
    return frozenset(
        tuple(words[i : i + width])
        for i in range(max(len(words) - width + 1, bool(words)))
    )


def reference_similar_pairs(sets: dict, percent: int) -> list[tuple]:
    overlaps = (
        (a, b, len(sets[a] & sets[b])) for a, b in combinations(sorted(sets), 2)
    )
    overlaps = (
        (a, b, n_common, len(sets[a]) + len(sets[b]) - n_common)
        for a, b, n_common in overlaps
        if n_common
    )
    return [pair for pair in overlaps if 100 * pair[2] >= percent * pair[3]]


def reference_clusters(texts: dict, settings: JoinSettings) -> list[tuple]:
    sets = {
        doc_id: shingles(text, settings.shingle_words) for doc_id, text in texts.items()
    }
    clusters = {doc_id: {doc_id} for doc_id in sets}
    for a, b, *_ in reference_similar_pairs(sets, settings.percent):
        merged = clusters[a] | clusters[b]
        clusters.update(dict.fromkeys(merged, merged))
    return [
        (doc_id, len(sets[doc_id]), min(clusters[doc_id])) for doc_id in sorted(sets)
    ]


def generate_near_duplicates(seed: int) -> dict[int, str | None]:
    """Generate groups of randomly edited synthetic texts, with many pairs near the similarity threshold."""
    rng = random.Random(seed)
    texts = [*EDGE_CASE_TEXTS, *EDGE_CASE_TEXTS, "ONE", "É", "é"]
    boilerplate = generate_words(rng, 40)
    for size in (3, 8, 11, 20, 36, 68, 130, 260):
        variants = [generate_words(rng, size)]
        for _ in range(30):
            words = list(rng.choice(variants))
            for _ in range(rng.randrange(1 + size // 40) + 1):
                pos = rng.choice([len(words), rng.randrange(len(words) + 1)])
                words[pos : pos + rng.randrange(3)] = generate_words(
                    rng, rng.randrange(3)
                )
            variants.append(words)
        texts += [" ".join(words) for words in variants]
    texts += [
        " ".join(boilerplate + generate_words(rng, rng.randrange(20)))
        for _ in range(40)
    ]
    return dict(zip(rng.sample(range(-(2**61), 2**61), len(texts)), texts))


@pytest.mark.parametrize("percent", [40, 75, 90, 100])
def test_similar_sets_always_probe_a_common_signature(percent):
    rng = np.random.default_rng(percent)
    threshold = JaccardThreshold(percent)
    # The second hash pool falls within a single segment, so its sets have too few units to allocate.
    hash_pools = [
        rng.integers(0, upper_bound, 24, np.uint64) for upper_bound in (2**64, 2**40)
    ]
    sets = [
        np.sort(rng.choice(pool[: size + 3], size, False))
        for pool in hash_pools
        for size in [*range(1, 22)] * 8
    ]
    shingle_sets = ShingleSets(
        np.concatenate(sets), sizes_to_bounds([len(hashes) for hashes in sets])
    )
    rows, bounds = SegmentPartition(
        shingle_sets, threshold, *threshold.bands(shingle_sets.sizes)
    ).postings()
    postings = {
        "set": segment_ids(bounds),
        **{name: rows[name].to_numpy() for name in rows.column_names},
    }
    counts = Counter(postings["signature"].tolist())
    lengths = np.array(
        [counts[signature] for signature in postings["signature"].tolist()]
    )
    probes = defaultdict(set)
    for set_id, band in set(zip(postings["set"], postings["band"])):
        indices = np.flatnonzero(
            (postings["set"] == set_id) & (postings["band"] == band) & (lengths > 1)
        )
        if len(indices):
            probe_mask = allocate_probes(
                postings["segment"][indices],
                postings["units"][indices],
                lengths[indices],
                postings["slack"][indices[0]],
            )
            probes[set_id].update(postings["signature"][indices[probe_mask]])
    similar_pairs = reference_similar_pairs(
        {set_id: set(hashes) for set_id, hashes in enumerate(sets)}, percent
    )
    assert similar_pairs and all(probes[a] & probes[b] for a, b, *_ in similar_pairs)


def test_probe_allocation_skips_longest_posting_lists():
    probe_mask = allocate_probes(
        np.array([0, 1, 1, 2]),
        np.array([1, 2, 0, 1]),
        np.array([2, 3, 900, 500]),
        slack=2,
    )
    assert probe_mask.tolist() == [True, True, False, False]


@pytest.mark.parametrize(
    "settings", [JoinSettings(slice_shingles=700), JoinSettings(2, 50)]
)
def test_clusters_match_brute_force(spark, settings):
    texts = generate_near_duplicates(settings.percent)
    result = similarity_classes(make_documents_df(spark, list(texts.items())), settings)
    assert collect_sorted_tuples(result, *result.columns) == reference_clusters(
        texts, settings
    )


def test_finds_all_similar_pairs_among_distinct_shingle_sets(spark):
    texts = generate_near_duplicates(3)
    sets = {doc_id: shingles(text) for doc_id, text in texts.items()}
    canonical_ids = {
        doc_id: (
            min(other_id for other_id in sets if shingle_set == sets[other_id])
            if shingle_set
            else doc_id
        )
        for doc_id, shingle_set in sets.items()
    }
    pairs, duplicate_mapping = find_similar_pairs(
        make_documents_df(spark, list(texts.items())),
        JoinSettings(slice_shingles=2_000),
    )
    assert collect_sorted_tuples(duplicate_mapping, "doc_id", "copy_of") == sorted(
        canonical_ids.items()
    )
    assert collect_sorted_tuples(pairs, *pairs.columns) == reference_similar_pairs(
        {doc_id: sets[doc_id] for doc_id in canonical_ids.values()}, 75
    )


def test_handles_large_clusters_edge_case_rows_and_long_texts(spark):
    rng = random.Random(4)
    page_text = " ".join(generate_words(rng, 60))
    long_text = " ".join(generate_words(rng, 150_000))
    rows = [
        (None, page_text),
        (-2, long_text),
        (-1, f"{long_text} more"),
        (-1, f"{long_text} more"),
        (-3, "a b c d e f g"),
        (-4, "a b c d e f g h"),
    ]
    rows += [
        (doc_id, page_text if doc_id % 2 else f"{page_text} visit{doc_id}")
        for doc_id in range(3_000)
    ]
    docs = with_conflicting_columns(
        make_documents_df(spark, rows), "places", "digest", "component_id", "n_shingles"
    )
    result = similarity_classes(docs, JoinSettings(slice_shingles=50_000))
    assert collect_sorted_tuples(
        result.groupBy("component_id").count(), "component_id", "count"
    ) == [(None, 1), (-4, 2), (-2, 3), (0, 3_000)]


def test_null_id_rows_never_match_even_when_shingles_share_one_segment(spark):
    rng = random.Random(5)
    texts = [" ".join(generate_words(rng, 7)) for _ in range(1_000)]
    result = similarity_classes(
        make_documents_df(spark, [*texts[:500], *[(None, text) for text in texts]])
    )
    assert collect_sorted_tuples(result, "doc_id", "component_id") == [
        (None, None)
    ] * 1_000 + [(n, n) for n in range(500)]


def test_empty_table(spark):
    result = similarity_classes(make_documents_df(spark, []))
    assert result.isEmpty() and result.columns == [
        "doc_id",
        "n_shingles",
        "component_id",
    ]


def test_report_on_sample_data(spark, sample):
    texts = {row["doc_id"]: row["text"] for row in read_table(sample, "documents")}
    result = near_duplicate_classes(spark, sample)
    assert collect_sorted_tuples(result, *result.columns) == reference_clusters(
        texts, JoinSettings()
    )
