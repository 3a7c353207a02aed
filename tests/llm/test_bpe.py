import hashlib
import random
import sys
from itertools import pairwise

import numpy as np
import pytest
import tiktoken
from hypothesis import given, settings
from hypothesis import strategies as st

from tagflow.llm.bpe import RankQueue, decode, encode, merge_bytes, read_ranks
from tagflow.llm.reports import RANK_FILE, token_round_trip
from tagflow.llm.tokenizing import SPLIT_PATTERN, resolve_vocabulary_path
from tests.llm.support import (
    EDGE_CASE_TEXTS,
    collect_by_id,
    make_documents_df,
    with_conflicting_columns,
)
from tests.support import read_table, collect_rows

TEXT_FRAGMENTS = [
    *"ab séж×1'.|<\n\t\r\u00a0\u0085\u2003\x1c漢😀",
    "'s",
    "'ll",
    "  ",
    " the",
    "<|endoftext|>",
]


def generate_random_texts(count: int) -> list[str]:
    """Generate synthetic texts that mix many character classes."""
    rng = random.Random(0)
    return [
        "".join(rng.choices(TEXT_FRAGMENTS, k=rng.randrange(40))) for _ in range(count)
    ]


@pytest.fixture(scope="module")
def ranks():
    return read_ranks(resolve_vocabulary_path(RANK_FILE))


@pytest.fixture(scope="module")
def library(ranks):
    return tiktoken.Encoding(
        "own", pat_str=SPLIT_PATTERN, mergeable_ranks=ranks, special_tokens={}
    )


@settings(deadline=None, database=None)
@given(
    st.lists(
        st.tuples(
            st.sampled_from([0, 63, 64, 4095, 4096]) | st.integers(0, 300_000),
            st.integers(0, 9),
        )
    )
)
def test_queue_drains_in_rank_and_position_order(entries):
    queue = RankQueue()
    for entry in entries:
        queue.push(*entry)
    assert list(queue.drain()) == sorted(entries)


def test_merge_prefers_lowest_rank_then_leftmost_pair():
    ranks = {b"a": 0, b"b": 1, b"aba": 2, b"ab": 3, b"aa": 4}
    assert merge_bytes([b"aaa"], ranks)[0] == [4, 0]
    assert merge_bytes([b"abab"], ranks)[0] == [2, 1]


def test_batched_pre_tokens_merge_independently():
    # Use synthetic vocabularies with random rank order so that merges often create lower-ranked pairs.
    rng = random.Random(2)

    def generate_byte_strings(count: int, max_length: int) -> list[bytes]:
        return [
            bytes(rng.choices(b"ab", k=rng.randint(1, max_length)))
            for _ in range(count)
        ]

    for count in range(200):
        ranks = {
            token: rank
            for rank, token in enumerate(
                dict.fromkeys([b"a", b"b", *generate_byte_strings(30, 5)])
            )
        }
        reference_encoding = tiktoken.Encoding(
            "own", pat_str=".+", mergeable_ranks=ranks, special_tokens={}
        )
        batch = generate_byte_strings(count % 20, 30)
        ids, bounds = merge_bytes(batch, ranks)
        expected = [
            reference_encoding.encode_ordinary(pre_token.decode())
            for pre_token in batch
        ]
        assert [ids[start:end] for start, end in pairwise(bounds)] == expected


def test_token_ids_match_tiktoken_and_round_trip(spark, ranks, library):
    long_word = "".join(random.Random(1).choices("etaoinshé", k=100_000))
    texts = [
        *EDGE_CASE_TEXTS,
        *generate_random_texts(3_000),
        long_word,
        "a" * 30_001,
        " " * 999 + "x",
        (None, "same"),
        (None, "same"),
    ]
    docs = with_conflicting_columns(
        make_documents_df(spark, texts), "token_ids", "decoded"
    )
    result = collect_rows(decode(encode(docs, ranks), ranks))
    assert len(result) == len(texts)
    for row in result:
        assert np.frombuffer(
            row["token_ids"], "<u4"
        ).tolist() == library.encode_ordinary(row["text"] or "")
        assert row["decoded"] == (row["text"] or "").encode()


def test_pre_tokenization_matches_tiktoken_across_unicode_versions(
    spark, ranks, library
):
    # Synthetic texts: an apostrophe starts a contraction after a letter or digit, but groups with other symbols.
    code_points = [
        *range(0xD800),
        *range(0xE000, 0x20000),
        *range(0x20000, sys.maxunicode, 61),
    ]
    texts = [
        " ".join(f"{chr(code)}'s" for code in code_points[i : i + 64])
        for i in range(0, len(code_points), 64)
    ]
    for row in collect_rows(encode(make_documents_df(spark, texts), ranks)):
        assert np.frombuffer(
            row["token_ids"], "<u4"
        ).tolist() == library.encode_ordinary(row["text"])


def test_invalid_token_ids_decode_to_null(spark, ranks):
    token_ids_df = spark.createDataFrame(
        [(None,), (b"\x01\x00\x00",), (b"\xff\xff\xff\xff",), (bytes(4),)],
        "token_ids binary",
    )
    assert [
        row["decoded"] for row in collect_rows(decode(token_ids_df.coalesce(1), ranks))
    ] == [b"", None, None, b"!"]


def test_empty_table(spark, ranks):
    assert (
        collect_rows(decode(encode(make_documents_df(spark, []), ranks), ranks)) == []
    )


def test_report_on_sample_data(spark, sample, library):
    result = collect_by_id(token_round_trip(spark, sample))
    for doc in read_table(sample, "documents"):
        ids = np.array(library.encode_ordinary(doc["text"]), "<u4")
        digests = [
            hashlib.sha256(content).hexdigest()
            for content in (ids.tobytes(), doc["text"].encode())
        ]
        assert list(result[doc["doc_id"]].values()) == [
            doc["doc_id"],
            len(ids),
            *digests,
        ]
