"""Quality filters based on text statistics and similarity to trusted documents.

Similarity is the log-likelihood ratio between two multinomials over hashed n-grams, one fitted
to the trusted documents and one to the whole corpus (Xie et al., "Data selection for language models
via importance resampling", 2023), divided by the number of n-grams. Low-quality text consists of n-grams
that appear in the corpus but not in the trusted documents, so its log ratio is well below zero.
"""

import math

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tagflow.llm.counting import count_features
from tagflow.llm.frames import mark_texts, with_struct_fields
from tagflow.llm.words import (
    SEPARATE_PUNCTUATION,
    Words,
    as_struct,
    changes,
    coverage_mask,
    segment_ids,
    pair_hash,
    make_batched_udf,
    segment_sums,
    window_hashes,
)

MIN_WORDS = 20
REPEAT_WINDOW = 8
MAX_REPEAT_PERCENT = 30
SYMBOLS = b"#*$%&|<>"

# Reject a document if its average n-gram is less than 80% as likely in trusted documents as in the corpus.
MIN_LOG_RATIO = math.log(0.8)

_COUNT_COLUMNS = ("n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words")
_VERDICT_TYPES = {"base_failed": "boolean", "kept": "boolean", "log_ratio": "double"}
_RESULT_TYPES = dict.fromkeys(_COUNT_COLUMNS, "long") | _VERDICT_TYPES
COLUMNS = tuple(_RESULT_TYPES)

_BUCKET_BITS = 16

# Additive smoothing for each bucket's observed and expected counts.
# It keeps the ratio near one for rare buckets, so a small trusted set does not penalize rare words.
_PSEUDO_COUNT = 5


def assess_quality(
    docs: DataFrame, trusted: DataFrame, min_log_ratio: float = MIN_LOG_RATIO
) -> DataFrame:
    """Add text statistics, a ``log_ratio`` score and a ``kept`` flag to each document.

    ``trusted`` holds the ``doc_id`` of known high-quality documents. The statistics are ``n_words``,
    ``word_chars`` (code points in words), ``n_symbols`` (markup symbols), ``n_dup_lines`` (non-blank lines
    that duplicate an earlier line) and ``n_repeat_words`` (words covered by 8-grams repeated within the
    text). ``base_failed`` is true if there are fewer than 20 words or more than 30% of them are repeated.
    A document is kept unless ``base_failed`` is true or its log ratio is below ``min_log_ratio``.

    A text without words has zero counts and a log ratio of zero. Identical texts get identical results,
    and the threshold is inclusive. Duplicate rows and rows with null ids are counted and scored too.
    Duplicate or null trusted ids have no effect; with no trusted text, all log ratios are zero. Long texts
    are not truncated, and existing columns with an output name are overwritten. Empty input returns no rows.
    """
    log_ratios = docs.sparkSession.sparkContext.broadcast(fit_log_ratios(docs, trusted))

    def assess_batch(texts: pa.Array) -> pa.Array:
        stats = _compute_statistics(texts.fill_null(""))
        n_words = stats["n_words"]
        base_failed = (n_words < MIN_WORDS) | (
            100 * stats["n_repeat_words"] > MAX_REPEAT_PERCENT * n_words
        )
        buckets, bounds = _hash_ngrams(texts)
        log_ratio = segment_sums(log_ratios.value[buckets], bounds) / np.maximum(
            np.diff(bounds), 1
        )
        passes_filters = ~base_failed & (log_ratio >= min_log_ratio)
        return as_struct(
            **stats, base_failed=base_failed, kept=passes_filters, log_ratio=log_ratio
        )

    result_schema = ", ".join(
        f"{name} {data_type}" for name, data_type in _RESULT_TYPES.items()
    )
    return with_struct_fields(
        docs, make_batched_udf(result_schema, assess_batch)(F.col("text")), COLUMNS
    )


def fit_log_ratios(docs: DataFrame, trusted: DataFrame) -> np.ndarray:
    """Return the log ratio of each n-gram bucket's probability in trusted text to that in the corpus."""
    counts = count_features(
        mark_texts(docs, trusted), _hash_ngrams, 1 << _BUCKET_BITS, F.lit(1)
    ).toArrow()
    corpus_counts, trusted_counts = np.zeros((2, 1 << _BUCKET_BITS))
    buckets = counts["bucket"].to_numpy()
    corpus_counts[buckets], trusted_counts[buckets] = (
        counts["n_all"].to_numpy(),
        counts["n_marked"].to_numpy(),
    )
    expected_counts = corpus_counts * trusted_counts.sum() / max(corpus_counts.sum(), 1)
    return np.log((trusted_counts + _PSEUDO_COUNT) / (expected_counts + _PSEUDO_COUNT))


def _hash_ngrams(texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """Hash each word or punctuation run to two buckets: its unigram and the bigram ending with it.

    All bigrams of identical tokens share a bucket, so consecutive repetition is detected for any word.
    """
    tokens = Words.of(texts, SEPARATE_PUNCTUATION)
    hashes = tokens.hashes()
    prev_hashes = np.roll(hashes, 1)
    prev_hashes[tokens.bounds[:-1][tokens.counts > 0]] = 0
    bigram_hashes = np.where(prev_hashes == hashes, 0, pair_hash(prev_hashes, hashes))
    buckets = np.column_stack([hashes, bigram_hashes]).ravel() >> np.uint64(
        64 - _BUCKET_BITS
    )
    return buckets.view(np.int64), 2 * tokens.bounds


def _compute_statistics(texts: pa.Array) -> dict[str, np.ndarray]:
    words = Words.of(texts)
    encoded = texts.cast(pa.binary()).to_pylist()
    n_whitespace = pc.binary_length(texts).to_numpy() - segment_sums(
        words.ends - words.starts, words.bounds
    )
    return {
        "n_words": words.counts,
        "word_chars": pc.utf8_length(texts).to_numpy() - n_whitespace,
        "n_symbols": np.array(
            [len(text) - len(text.translate(None, SYMBOLS)) for text in encoded]
        ),
        "n_dup_lines": np.array([_count_duplicate_lines(text) for text in encoded]),
        "n_repeat_words": _count_repeated_words(words),
    }


def _count_duplicate_lines(text: bytes) -> int:
    lines = [line for line in text.split(b"\n") if line.strip()]
    return len(lines) - len(set(lines))


def _count_repeated_words(words: Words) -> np.ndarray:
    starts = words.window_starts(REPEAT_WINDOW)
    ngram_keys = pair_hash(
        window_hashes(words.hashes(), REPEAT_WINDOW)[starts],
        segment_ids(words.bounds)[starts],
    )
    order = np.argsort(ngram_keys)
    is_first = changes(ngram_keys[order])
    repeat_starts = starts[order[~(is_first & np.roll(is_first, -1))]]
    return segment_sums(
        coverage_mask(repeat_starts, repeat_starts + REPEAT_WINDOW, len(words.starts)),
        words.bounds,
    )
