"""Pack tokenized documents into training sequences in a single pass with bounded memory.

Each task runs best-fit bin packing over a fixed number of open context windows. If a piece fits in none
of them and the limit is reached, the fullest window is emitted. Windows still open when the tasks end
are materialized, then merged across several tasks at a time. Input documents are never shuffled.
"""

import os
from bisect import bisect_left, insort
from collections.abc import Iterable, Iterator
from dataclasses import dataclass, field
from itertools import batched, chain
from operator import attrgetter
from pathlib import Path
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from tokenizers import AddedToken, Tokenizer, pre_tokenizers

from tagflow.execution import settings, stage
from tagflow.llm.tokenizing import ID_TYPE, encode_texts, create_worker_cache
from tagflow.llm.words import split_batches

SEQUENCE_LENGTH = 2048

_NUMERIC_COLUMNS = ("doc_id", "start", "length", "doc_tokens", "sequence_id", "offset")
_PLACEMENT_SCHEMA = (
    ", ".join(f"{name} long" for name in _NUMERIC_COLUMNS)
    + ", token_ids binary, is_open boolean"
)
_PLACEMENT_ARROW_SCHEMA = pa.schema(
    {
        **dict.fromkeys(_NUMERIC_COLUMNS, pa.int64()),
        "token_ids": pa.binary(),
        "is_open": pa.bool_(),
    }
)

# Sequence id layout, from high to low bits: partition id, a flag for merged leftovers, and a counter.
_TASK_SHIFT = 33
_MERGED_ID_OFFSET = 1 << 32
_TASKS_PER_MERGE = 16
_WINDOWS_PER_BATCH = 512

# Texts are always split between these two characters, so no chunk contains the separator.
_SEPARATOR = "x\n"
_CHUNKS_PER_CALL = 32

# Workers also hold the tokenizer and its cache in memory, and gain nothing from larger batches.
_SMALL_BATCH_CONF = {"spark.sql.execution.arrow.maxBytesPerBatch": "4m"}

_remaining_capacity = attrgetter("room")


class Piece(NamedTuple):
    """A contiguous slice of a document's token ids, beginning at offset ``start``."""

    doc_id: int | None
    doc_tokens: int
    start: int
    ids: np.ndarray

    @classmethod
    def from_row(cls, row: dict) -> "Piece":
        return cls(
            row["doc_id"],
            row["doc_tokens"],
            row["start"],
            np.frombuffer(row["token_ids"], ID_TYPE),
        )

    def split(self, size: int) -> tuple["Piece", "Piece"]:
        return self._replace(ids=self.ids[:size]), self._replace(
            ids=self.ids[size:], start=self.start + size
        )


@dataclass
class ContextWindow:
    room: int
    pieces: list[Piece] = field(default_factory=list)

    def take(self, piece: Piece) -> Piece:
        """Append as much of the piece as fits and return the remainder."""
        head, remainder = piece.split(self.room)
        self.pieces.append(head._replace(ids=head.ids.copy()))
        self.room -= len(head.ids)
        return remainder


class BestFitPacker:
    """Best-fit bin packer with at most ``max_open`` open windows, sorted by remaining capacity."""

    def __init__(self, length: int, max_open: int, max_padding: int):
        self.length = length
        self.max_open = max_open
        self.max_padding = max_padding
        self.open: list[ContextWindow] = []

    def place(self, piece: Piece) -> Iterator[ContextWindow]:
        """Pack a piece and yield any windows closed as a result."""
        while len(piece.ids):
            best_fit_index = bisect_left(
                self.open, len(piece.ids), key=_remaining_capacity
            )
            if best_fit_index < len(self.open):
                window = self.open.pop(best_fit_index)
            elif len(self.open) < self.max_open or len(piece.ids) >= self.length:
                window = ContextWindow(self.length)
            else:
                fullest = self.open.pop(0)
                if fullest.room > self.max_padding:
                    piece = fullest.take(piece)
                yield fullest
                continue
            piece = window.take(piece)
            if window.room:
                insort(self.open, window, key=_remaining_capacity)
            else:
                yield window

    def finish(self) -> Iterator[ContextWindow]:
        """Flush all open windows, moving tokens from the emptiest to the fullest to reduce padding."""
        while self.open:
            fullest = self.open.pop(0)
            while fullest.room > self.max_padding and self.open:
                emptiest = self.open.pop()
                piece = emptiest.pieces.pop()
                emptiest.room += len(piece.ids)
                remainder = fullest.take(piece)
                if len(remainder.ids):
                    emptiest.take(remainder)
                if emptiest.pieces:
                    self.open.append(emptiest)
            yield fullest


def pack_documents(
    docs: DataFrame,
    tokenizer_file: str,
    eos_token_id: int,
    length: int = SEQUENCE_LENGTH,
    open_windows: int = 128,
    max_padding: int = 8,
) -> DataFrame:
    """Pack documents into sequences of at most ``length`` tokens, returning one row per document piece.

    Each document is encoded with a byte-level tokenizer, treating special tokens as plain text, and
    terminated with ``eos_token_id``, for a total of ``doc_tokens`` tokens. A piece holds ``length`` of them
    from position ``start``, as little-endian 32-bit ``token_ids``, and is placed at ``offset`` in sequence
    ``sequence_id``. A document is split if it exceeds the sequence length, or to fill a window that would
    otherwise need more than ``max_padding`` padding. At most one sequence per 16 tasks exceeds that limit.

    A null or empty text yields only the EOS token. Duplicate rows and rows with null ids are packed too,
    and other columns are dropped. Best-fit ties go to the window that has waited longest. Which documents
    share a sequence depends on the input partitioning. Long texts are not truncated. Empty input returns
    no rows.
    """
    if length < 1 or open_windows < 1 or max_padding < 0:
        raise ValueError(
            "packing needs a positive length, at least one open window and no negative padding"
        )
    spark = docs.sparkSession
    tokenizer_json = spark.sparkContext.broadcast(_read_tokenizer(tokenizer_file))
    cache = create_worker_cache(spark, megabytes=64)

    def encode_chunks(chunks: list[str]) -> tuple[np.ndarray, np.ndarray]:
        if "tokenizer" not in cache.value:
            cache.value["tokenizer"] = _build_tokenizer(tokenizer_json.value)
        return _encode_batched(cache.value["tokenizer"], chunks)

    def tokenize_documents(batches: Iterable[pa.RecordBatch]) -> Iterator[Piece]:
        for batch in split_batches(batches):
            ids, bounds = encode_texts(batch["text"], encode_chunks, cache.value)
            ids_per_doc = np.split(
                np.insert(ids, bounds[1:], eos_token_id),
                (bounds + np.arange(len(bounds)))[1:-1],
            )
            for doc_id, token_ids in zip(batch["doc_id"].to_pylist(), ids_per_doc):
                yield Piece(doc_id, len(token_ids), 0, token_ids)

    def pack_partition(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        packer = BestFitPacker(length, open_windows, max_padding)
        first_id = TaskContext.get().partitionId() << _TASK_SHIFT
        closed_windows = chain.from_iterable(
            map(packer.place, tokenize_documents(batches))
        )
        yield from _to_placement_batches(closed_windows, first_id, is_open=False)
        yield from _to_placement_batches(packer.open, first_id, is_open=True)

    def merge_leftovers(leftovers: pa.Table) -> pa.Table:
        sort_keys = [
            ("length", "descending"),
            ("sequence_id", "ascending"),
            ("offset", "ascending"),
        ]
        rows = leftovers.sort_by(sort_keys).to_pylist()
        packer = BestFitPacker(
            length, len({row["sequence_id"] for row in rows}), max_padding
        )
        closed_windows = chain.from_iterable(
            map(packer.place, map(Piece.from_row, rows))
        )
        first_id = min(row["sequence_id"] for row in rows) | _MERGED_ID_OFFSET
        return pa.Table.from_batches(
            _to_placement_batches(
                chain(closed_windows, packer.finish()), first_id, is_open=False
            )
        )

    with settings(spark, _SMALL_BATCH_CONF):
        placements = stage(
            docs.select(F.col("doc_id").cast("long"), "text").mapInArrow(
                pack_partition, _PLACEMENT_SCHEMA
            )
        )
    merge_group = F.floor(F.shiftright("sequence_id", _TASK_SHIFT) / _TASKS_PER_MERGE)
    merged = (
        placements.where("is_open")
        .groupBy(merge_group)
        .applyInArrow(merge_leftovers, _PLACEMENT_SCHEMA)
    )
    return placements.where(~F.col("is_open")).union(merged).drop("is_open")


def assemble_sequences(pieces: DataFrame) -> DataFrame:
    """Return each ``sequence_id`` with its unpadded ``token_ids`` and the start ``offsets`` of its pieces."""
    sorted_pieces = F.sort_array(F.collect_list(F.struct("offset", "token_ids")))
    token_ids = F.aggregate(
        "pieces.token_ids", F.lit(b""), lambda acc, ids: F.concat(acc, ids)
    )
    grouped = pieces.groupBy("sequence_id").agg(sorted_pieces.alias("pieces"))
    return grouped.select(
        "sequence_id",
        token_ids.alias("token_ids"),
        F.col("pieces.offset").alias("offsets"),
    )


def _to_placement_batches(
    windows: Iterable[ContextWindow], first_id: int, is_open: bool
) -> Iterator[pa.RecordBatch]:
    for window_batch in batched(enumerate(windows, first_id), _WINDOWS_PER_BATCH):
        rows = []
        for sequence_id, window in window_batch:
            offset = 0
            for doc_id, doc_tokens, start, ids in window.pieces:
                rows.append(
                    (
                        doc_id,
                        start,
                        len(ids),
                        doc_tokens,
                        sequence_id,
                        offset,
                        ids.tobytes(),
                        is_open,
                    )
                )
                offset += len(ids)
        yield pa.record_batch(list(zip(*rows)), schema=_PLACEMENT_ARROW_SCHEMA)


def _read_tokenizer(path: str) -> str:
    """Read a tokenizer's JSON, validating that word-by-word and full-text encoding give the same ids."""
    tokenizer_json = Path(path).read_text(encoding="utf-8")
    tokenizer = Tokenizer.from_str(tokenizer_json)
    pre_tokenizer = tokenizer.pre_tokenizer
    is_byte_level = (
        isinstance(pre_tokenizer, pre_tokenizers.ByteLevel) and pre_tokenizer.use_regex
    )
    has_added_words = any(
        not token.special for token in tokenizer.get_added_tokens_decoder().values()
    )
    if (
        not is_byte_level
        or pre_tokenizer.add_prefix_space
        or tokenizer.normalizer
        or has_added_words
    ):
        raise ValueError(f"{path} is not a plain byte-level tokenizer")
    return tokenizer_json


def _build_tokenizer(tokenizer_json: str) -> Tokenizer:
    # Disable tokenizer parallelism because Spark already runs one task per core.
    os.environ["TOKENIZERS_PARALLELISM"] = "false"
    tokenizer = Tokenizer.from_str(tokenizer_json)
    tokenizer.no_truncation()
    tokenizer.no_padding()
    tokenizer.encode_special_tokens = True
    tokenizer.add_tokens([AddedToken(_SEPARATOR, normalized=False)])
    return tokenizer


def _encode_batched(
    tokenizer: Tokenizer, chunks: list[str]
) -> tuple[np.ndarray, np.ndarray]:
    """Encode chunks in batches, since the per-call overhead exceeds the cost of encoding a word."""
    texts = [
        _SEPARATOR.join((*batch, "")) for batch in batched(chunks, _CHUNKS_PER_CALL)
    ]
    encodings = tokenizer.encode_batch_fast(texts, add_special_tokens=False)
    ids = np.fromiter(
        chain.from_iterable(encoding.ids for encoding in encodings), ID_TYPE
    )
    ends = np.flatnonzero(ids == tokenizer.token_to_id(_SEPARATOR))
    return np.delete(ids, ends), np.append(0, ends - np.arange(len(ends)))
