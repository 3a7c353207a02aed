import random
import zlib
from collections import defaultdict

import numpy as np
import pytest
from tokenizers import Tokenizer

from tagflow.llm.packing import BestFitPacker, Piece, pack_documents, assemble_sequences
from tagflow.llm.reports import TOKENIZER_FILE, packing_layout
from tagflow.llm.tokenizing import resolve_vocabulary_path
from tests.llm.support import (
    EDGE_CASE_TEXTS,
    collect_by_id,
    make_documents_df,
    generate_words,
    with_conflicting_columns,
)
from tests.llm.test_bpe import generate_random_texts
from tests.support import read_table, collect_rows, collect_sorted_tuples


@pytest.fixture(scope="module")
def ids_of():
    tokenizer = Tokenizer.from_file(resolve_vocabulary_path(TOKENIZER_FILE))
    tokenizer.encode_special_tokens = True
    return lambda text: [*tokenizer.encode(text or "", add_special_tokens=False).ids, 1]


def get_contiguous_lengths(pieces: list[dict], group_col: str, offset_col: str) -> dict:
    """Return the length of each document or sequence, asserting that its pieces are contiguous."""
    lengths = defaultdict(int)
    for piece in sorted(pieces, key=lambda piece: piece[offset_col]):
        assert piece[offset_col] == lengths[piece[group_col]] and piece["length"] > 0
        lengths[piece[group_col]] += piece["length"]
    return lengths


def pack_piece_lengths(packer: BestFitPacker, *sizes: int) -> list[list[int]]:
    windows = [
        window
        for size in sizes
        for window in packer.place(Piece(0, size, 0, np.zeros(size)))
    ]
    return [[len(piece.ids) for piece in window.pieces] for window in windows]


def test_packer_selects_best_fit_window_and_evicts_fullest():
    assert pack_piece_lengths(BestFitPacker(10, 2, 2), 5, 7, 3) == [[7, 3]]
    assert pack_piece_lengths(BestFitPacker(10, 2, 2), 6, 8, 7) == [[8]]
    assert pack_piece_lengths(BestFitPacker(10, 2, 2), 6, 7, 7) == [[7, 3], [6, 4]]
    assert pack_piece_lengths(BestFitPacker(10, 2, 2), 6, 7, 23) == [[10], [10], [7, 3]]


def test_every_token_is_packed_exactly_once(spark, ids_of):
    texts = [
        *EDGE_CASE_TEXTS,
        *generate_random_texts(2_000),
        " ".join(generate_words(random.Random(0), 100_000)),
    ]
    docs = with_conflicting_columns(
        make_documents_df(spark, texts), "length", "offset", "is_open"
    ).repartition(20)
    packed = pack_documents(
        docs,
        resolve_vocabulary_path(TOKENIZER_FILE),
        1,
        length=64,
        open_windows=4,
        max_padding=1,
    )
    pieces = collect_rows(packed)
    sequences = collect_by_id(assemble_sequences(packed), "sequence_id")
    expected = list(map(ids_of, texts))
    assert get_contiguous_lengths(pieces, "doc_id", "start") == dict(
        enumerate(map(len, expected))
    )
    for piece in pieces:
        token_ids = expected[piece["doc_id"]]
        start = piece["start"]
        byte_offset = 4 * piece["offset"]
        assert (
            np.frombuffer(piece["token_ids"], "<u4").tolist()
            == token_ids[start : start + piece["length"]]
        )
        assert piece["doc_tokens"] == len(token_ids)
        assert sequences[piece["sequence_id"]]["token_ids"].startswith(
            piece["token_ids"], byte_offset
        )
    sequence_lengths = sorted(
        get_contiguous_lengths(pieces, "sequence_id", "offset").values()
    )
    assert sequence_lengths[2] >= 63 and sequence_lengths[-1] == 64


def test_duplicate_rows_and_null_ids_are_all_packed(spark):
    pieces = pack_documents(
        make_documents_df(spark, [(1, "a"), (1, "a"), (None, None)]),
        resolve_vocabulary_path(TOKENIZER_FILE),
        1,
    )
    assert collect_sorted_tuples(pieces, "doc_id", "length", "offset") == [
        (None, 1, 4),
        (1, 2, 0),
        (1, 2, 2),
    ]


def test_handles_empty_table_and_rejects_non_byte_level_tokenizer(spark):
    assert pack_documents(
        make_documents_df(spark, []), resolve_vocabulary_path(TOKENIZER_FILE), 1
    ).isEmpty()
    with pytest.raises(ValueError, match="byte-level"):
        pack_documents(
            make_documents_df(spark, []),
            resolve_vocabulary_path("word_bpe_49k.json"),
            1,
        )


def test_report_on_sample_data(spark, sample, ids_of):
    expected = {
        doc["doc_id"]: np.array(ids_of(doc["text"]), "<u4")
        for doc in read_table(sample, "documents")
    }
    pieces = collect_rows(packing_layout(spark, sample))
    assert get_contiguous_lengths(pieces, "doc_id", "start") == {
        doc_id: len(ids) for doc_id, ids in expected.items()
    }
    for piece in pieces:
        assert piece["ids_crc32"] == zlib.crc32(
            expected[piece["doc_id"]][piece["start"] :][: piece["length"]]
        )
    sequence_lengths = get_contiguous_lengths(pieces, "sequence_id", "offset").values()
    assert max(sequence_lengths) == 2048 and sum(sequence_lengths) > 0.995 * 2048 * len(
        sequence_lengths
    )
