import hashlib
import random

import pyarrow as pa
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from tagflow.llm.recompression import find_landmarks
from tagflow.llm.reports import repeated_passages
from tagflow.llm.substring_dedup import remove_repeats
from tagflow.llm.words import Words
from tests.llm.support import (
    EDGE_CASE_TEXTS,
    collect_by_id,
    make_documents_df,
    generate_words,
    with_conflicting_columns,
    split_words,
)
from tests.support import read_table, collect_rows


def reference_substring_dedup(
    texts: dict[int, str], window: int
) -> dict[int, list[str]]:
    seen, deduplicated = set(), {}
    for doc_id in sorted(texts):
        words, duplicate_positions = split_words(texts[doc_id]), set()
        for start in range(len(words) - window + 1):
            ngram = tuple(words[start : start + window])
            if ngram in seen:
                duplicate_positions.update(range(start, start + window))
            seen.add(ngram)
        deduplicated[doc_id] = [
            word for i, word in enumerate(words) if i not in duplicate_positions
        ]
    return deduplicated


def landmarks_within(prefix: list[str], passage: list[str], suffix: list[str]) -> set:
    words = Words.of(pa.array(["some other text", " ".join(prefix + passage + suffix)]))
    landmarks = find_landmarks(words, words.hashes(), 10**6)
    offset = 3 + len(prefix)
    relative_spans = zip(
        landmarks.names.tolist(),
        (landmarks.starts - offset).tolist(),
        (landmarks.ends - offset).tolist(),
    )
    return {
        (name, start, end)
        for name, start, end in relative_spans
        if start >= 0 and end <= len(passage)
    }


@settings(max_examples=400, deadline=None, database=None)
@given(
    *[
        st.lists(st.sampled_from("aabc"), min_size=min_size, max_size=60)
        for min_size in (20, 0, 0)
    ]
)
def test_passage_landmarks_are_independent_of_context(passage, prefix, suffix):
    assert landmarks_within(prefix, passage, suffix) == landmarks_within(
        [], passage, []
    )


@pytest.mark.parametrize("vocabulary, window", [(5_000, 20), (2, 20), (3, 9), (50, 1)])
def test_deduplication_matches_brute_force(spark, vocabulary, window):
    rng = random.Random(vocabulary)
    passages = [
        generate_words(rng, size, vocabulary) for size in (19, 20, 21, 22, 35, 60)
    ] + [["ha"] * 30, ["a", "b"] * 15]
    texts = dict(enumerate(EDGE_CASE_TEXTS))
    for doc_id in rng.sample(range(-(2**61), 2**61), 150):
        parts = [
            rng.choice(
                [
                    generate_words(rng, rng.randrange(30), vocabulary),
                    rng.choice(passages),
                ]
            )
            for _ in range(4)
        ]
        texts[doc_id] = "".join(
            word + rng.choice([" ", "\n", " \t"]) for part in parts for word in part
        )
    result = collect_by_id(
        remove_repeats(make_documents_df(spark, list(texts.items())), window)
    )
    for doc_id, expected_words in reference_substring_dedup(texts, window).items():
        row = result[doc_id]
        assert split_words(row["text"]) == expected_words
        assert (
            row["n_words"]
            == len(split_words(texts[doc_id]))
            == len(expected_words) + row["n_removed"]
        )
        assert row["n_removed"] == sum(
            span["end"] - span["start"] for span in row["removed"]
        )
        assert row["n_removed"] or row["text"] == texts[doc_id]


def test_handles_edge_case_rows_long_texts_and_extra_columns(spark):
    rng = random.Random(1)
    passage = " ".join(generate_words(rng, 25))
    long_text = " ".join(generate_words(rng, 200_000))
    rows = [
        (None, passage),
        (1, passage),
        (1, passage),
        (2, f"a\n\nb {passage}\nc  d"),
        (3, f"{long_text} {long_text}"),
    ]
    docs = with_conflicting_columns(
        make_documents_df(spark, rows), "places", "removed", "n_words"
    )
    result = sorted(
        collect_rows(remove_repeats(docs)), key=lambda row: row["doc_id"] or 0
    )
    assert [row["text"] for row in result] == [
        passage,
        passage,
        passage,
        "a\n\nb c  d",
        f"{long_text} ",
    ]
    assert result[3]["removed"] == [{"start": 2, "end": 27}]
    assert {(row["places"], row["odd.name"]) for row in result} == {("extra", "extra")}


def test_empty_table(spark):
    result = remove_repeats(make_documents_df(spark, []))
    assert result.isEmpty() and {"text", "n_words", "n_removed", "removed"} <= set(
        result.columns
    )


def test_report_on_sample_data(spark, sample):
    texts = {row["doc_id"]: row["text"] for row in read_table(sample, "documents")}
    digests = {
        doc_id: hashlib.sha256(" ".join(expected_words).encode()).hexdigest()
        for doc_id, expected_words in reference_substring_dedup(texts, 20).items()
    }
    assert {
        doc_id: row["kept_sha256"]
        for doc_id, row in collect_by_id(repeated_passages(spark, sample)).items()
    } == digests
