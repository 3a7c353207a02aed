"""Substring deduplication: remove passages that occurred earlier in the corpus.

The first pass recompresses every text and finds the landmarks that occur more than once. A window of
words that contains a unique landmark is itself unique, which prunes most of the corpus. The second
pass compares the remaining windows by hash and reports those with an earlier occurrence. The third
pass removes them.
"""

from functools import partial

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tagflow.execution import stage
from tagflow.functions.columns import all_not_null
from tagflow.llm.frames import stored, with_struct_fields
from tagflow.llm.occurrences import (
    Occurrences,
    estimate_bucket_count,
    to_batch_positions,
    find_duplicate_candidates,
    find_repeat_occurrences,
)
from tagflow.llm.recompression import find_landmarks
from tagflow.llm.words import (
    Words,
    as_binaries,
    as_lists,
    as_struct,
    sizes_to_bounds,
    changes,
    coverage_mask,
    flatten_bytes,
    mix64,
    segment_ids,
    make_batched_udf,
    segment_sums,
    window_hashes,
)

WINDOW_WORDS = 20

_RESULT_SCHEMA = "text string, n_words long, n_removed long, removed array<struct<start: long, end: long>>"
COLUMNS = ("n_words", "n_removed", "removed")


def remove_repeats(docs: DataFrame, window: int = WINDOW_WORDS) -> DataFrame:
    """Remove from ``text`` every word covered by a window that also starts earlier in the corpus.

    Occurrences are ordered by document id, then position. Windows are matched against the original input,
    not the deduplicated text. Adds ``n_words`` (the input word count), ``n_removed``, and ``removed``
    (word index ranges). Words are removed with their trailing whitespace to preserve the remaining layout.

    Null texts and texts shorter than a window are unchanged. Rows with a null id cannot be ordered, so they
    are unchanged and excluded from matching. Rows sharing an id are treated as one document: they are not
    duplicates of each other, and the same word positions are removed from each. Long texts are not
    truncated, existing output columns are overwritten, and empty input gives empty output.
    """
    if window < 1:
        raise ValueError("a window has at least one word")
    texts = docs.select(F.col("doc_id").cast("long"), "text").where(
        all_not_null("doc_id")
    )
    duplicates = repeated_windows(texts, window).withColumnRenamed("places", "removed")
    deduped = make_batched_udf(_RESULT_SCHEMA, partial(_remove_windows, window=window))(
        F.col("text"), F.col("removed")
    )
    return with_struct_fields(
        docs.drop("removed").join(duplicates, "doc_id", "left"),
        deduped,
        ("text", *COLUMNS),
    )


@stored
def repeated_windows(texts: DataFrame, window: int) -> DataFrame:
    """Return ``doc_id`` and the starting word positions (``places``) of windows that occurred earlier."""
    n_buckets = estimate_bucket_count(texts)
    shared_landmarks = stage(
        find_duplicate_candidates(
            texts, partial(_find_landmark_occurrences, window=window), n_buckets
        )
    )
    return find_repeat_occurrences(
        texts.join(shared_landmarks, "doc_id", "left"),
        partial(_find_candidate_windows, window=window),
        n_buckets,
    )


def _find_landmark_occurrences(batch: pa.RecordBatch, window: int) -> Occurrences:
    words = Words.of(batch["text"])
    landmark_hashes, _, _, bounds = find_landmarks(words, words.hashes(), window)
    return Occurrences.numbered(batch["doc_id"], landmark_hashes, bounds)


def _find_candidate_windows(batch: pa.RecordBatch, window: int) -> Occurrences:
    """Return the windows that contain no unique landmark, including those with no landmarks at all."""
    words = Words.of(batch["text"])
    hashes = words.hashes()
    landmarks = find_landmarks(words, hashes, window)
    shared_idx = to_batch_positions(
        batch["places"], landmarks.bounds, np.diff(landmarks.bounds)
    )
    first = np.maximum(np.delete(landmarks.ends, shared_idx) - window, 0)
    last = np.delete(landmarks.starts, shared_idx)
    starts = words.window_starts(window)
    starts = starts[~coverage_mask(first, last + 1, len(hashes))[starts]]
    text_idx = segment_ids(words.bounds)[starts]
    partition_keys = window_hashes(hashes, window)[starts]
    keys = window_hashes(mix64(hashes), window)[starts]
    return Occurrences(
        batch["doc_id"].to_numpy()[text_idx],
        starts - words.bounds[text_idx],
        partition_keys,
        keys,
    )


def _remove_windows(texts: pa.Array, places: pa.Array, window: int) -> pa.Array:
    words = Words.of(texts)
    starts = to_batch_positions(places, words.bounds, words.counts - window + 1)
    is_removed = coverage_mask(starts, starts + window, len(words.starts))
    word_to_text = segment_ids(words.bounds)
    run_bounds = np.append(
        np.flatnonzero(changes(is_removed) | changes(word_to_text)), len(is_removed)
    )
    span_starts = run_bounds[:-1][is_removed[run_bounds[:-1]]]
    span_ends = run_bounds[1:][is_removed[run_bounds[:-1]]]
    text_idx = word_to_text[span_starts]
    span_bounds = np.searchsorted(span_starts, words.bounds)

    content, text_bounds = flatten_bytes(texts)
    byte_starts = words.starts[span_starts]
    byte_ends = np.minimum(
        np.append(words.starts, len(content))[span_ends], text_bounds[text_idx + 1]
    )
    output_bytes = b"".join(
        content[start:end]
        for start, end in zip([0, *byte_ends], [*byte_starts, len(content)])
    )
    output_bounds = text_bounds - sizes_to_bounds(byte_ends - byte_starts)[span_bounds]
    output_texts = as_binaries(
        np.frombuffer(output_bytes, np.uint8), output_bounds
    ).view(pa.string())
    spans = as_struct(
        start=span_starts - words.bounds[text_idx],
        end=span_ends - words.bounds[text_idx],
    )
    return as_struct(
        text=pc.if_else(texts.is_valid(), output_texts, None),
        n_words=words.counts,
        n_removed=segment_sums(is_removed, words.bounds),
        removed=as_lists(spans, span_bounds),
    )
