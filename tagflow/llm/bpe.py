"""Byte-level BPE encoding and decoding with a file of merge ranks.

Each pre-token is a linked list of symbols, initially its bytes. Adjacent pairs found in the vocabulary
go into a priority queue keyed by rank. The lowest rank is merged first, with ties broken left to right.
A merge enqueues the two new pairs, and stale entries are skipped when popped (lazy deletion). Nothing
is rescanned, so a one-megabyte pre-token costs about as much per byte as a word.

All pre-tokens in a batch share one queue, which amortizes the search for the next rank.
"""

import base64
import re
import sys
from collections.abc import Iterator, Mapping, Sequence
from functools import cache
from heapq import heappop, heappush
from itertools import pairwise

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from tokenizers import Regex, normalizers

from tagflow.llm.tokenizing import (
    ID_TYPE,
    SPLIT_PATTERN,
    encode_texts,
    create_worker_cache,
)
from tagflow.llm.words import (
    as_binaries,
    as_lists,
    sizes_to_bounds,
    changes,
    flatten_bytes,
    make_batched_udf,
)

Ranks = Mapping[bytes, int]


def read_ranks(path: str) -> dict[bytes, int]:
    """Read a token-to-rank mapping from a file with one Base64 token and its rank per line."""
    with open(path, "rb") as rank_file:
        entries = [line.split() for line in rank_file if line.strip()]
    ranks = {base64.b64decode(token): int(rank) for token, rank in entries}
    if any(bytes([byte]) not in ranks for byte in range(256)):
        raise ValueError(f"{path} lacks a token for some single byte")
    return ranks


def encode(docs: DataFrame, ranks: Ranks) -> DataFrame:
    """Tokenize ``text`` and add ``token_ids``, the token ranks packed as little-endian 32-bit integers.

    Rows are encoded independently, with no shuffle. Null or empty text produces no ids. There are no special
    tokens, so their names are encoded as ordinary text. Equal ranks merge left to right. Long texts are not
    truncated, an existing ``token_ids`` column is overwritten, and empty input produces an empty result.
    """
    vocabulary = docs.sparkSession.sparkContext.broadcast(dict(ranks))
    worker_cache = create_worker_cache(docs.sparkSession, megabytes=128)
    split_pattern = _compile_split_pattern()

    def encode_chunks(chunks: list[str]) -> tuple[np.ndarray, np.ndarray]:
        splits = list(map(split_pattern.findall, chunks))
        ids, offsets = merge_bytes(
            [pre_token.encode() for split in splits for pre_token in split],
            vocabulary.value,
        )
        return np.array(ids, ID_TYPE), offsets[sizes_to_bounds(list(map(len, splits)))]

    def encode_batch(texts: pa.Array) -> pa.Array:
        return as_binaries(*encode_texts(texts, encode_chunks, worker_cache.value))

    return docs.withColumn(
        "token_ids", make_batched_udf("binary", encode_batch)(F.col("text"))
    )


def decode(docs: DataFrame, ranks: Ranks) -> DataFrame:
    """Decode ``token_ids`` into a binary ``decoded`` column, which may contain incomplete characters.

    Null ids decode to empty bytes. Truncated or out-of-vocabulary ids make the result null.
    """
    token_by_rank = {rank: token for token, rank in ranks.items()}
    tokens = pa.array(
        [token_by_rank.get(rank) for rank in range(max(token_by_rank) + 2)], pa.binary()
    )
    vocabulary = docs.sparkSession.sparkContext.broadcast(tokens)

    def decode_batch(token_ids: pa.Array) -> pa.Array:
        is_aligned = (
            pc.binary_length(token_ids).fill_null(0).to_numpy() % ID_TYPE.itemsize == 0
        )
        content, offsets = flatten_bytes(pc.if_else(is_aligned, token_ids, b""))
        ids = np.minimum(np.frombuffer(content, ID_TYPE), len(vocabulary.value) - 1)
        joined = pc.binary_join(
            as_lists(vocabulary.value.take(ids), offsets // ID_TYPE.itemsize), b""
        )
        return pc.if_else(is_aligned, joined, None)

    return docs.withColumn(
        "decoded", make_batched_udf("binary", decode_batch)(F.col("token_ids"))
    )


class RankQueue:
    """Bucket priority queue of positions keyed by merge rank, with a three-level bitmap of non-empty buckets.

    Each bit represents a rank in ``leaves``, a 64-bit leaf in ``branches`` and a branch in ``root``, so
    finding the lowest rank takes three find-first-set operations. Only bitmap words in use are stored.
    """

    __slots__ = ("buckets", "leaves", "branches", "root", "lowest")

    def __init__(self):
        self.buckets: dict[int, list[int]] = {}
        self.leaves: dict[int, int] = {}
        self.branches: dict[int, int] = {}
        self.root = self.lowest = 0

    def push(self, rank: int, position: int) -> None:
        bucket = self.buckets.get(rank)
        if bucket is None:
            self.open(rank, [position])
        else:
            heappush(bucket, position)

    def open(self, rank: int, positions: list[int]) -> None:
        """Create the bucket for a rank that has none. ``positions`` must be in ascending order."""
        self.buckets[rank] = positions
        leaf, branch = rank >> 6, rank >> 12
        self.leaves[leaf] = self.leaves.get(leaf, 0) | 1 << (rank & 63)
        self.branches[branch] = self.branches.get(branch, 0) | 1 << (leaf & 63)
        self.root |= 1 << branch
        if rank < self.lowest:
            self.lowest = rank

    def drain(self) -> Iterator[tuple[int, int]]:
        """Pop the smallest (rank, position) until the queue is empty, including entries pushed meanwhile."""
        buckets = self.buckets
        leaves = self.leaves
        branches = self.branches
        while root := self.root:
            branch_bit = root & -root
            branch = branch_bit.bit_length() - 1
            leaf_bit = branches[branch] & -branches[branch]
            leaf = branch << 6 | leaf_bit.bit_length() - 1
            rank_bit = leaves[leaf] & -leaves[leaf]
            rank = self.lowest = leaf << 6 | rank_bit.bit_length() - 1
            bucket = buckets[rank]
            while bucket and self.lowest == rank:
                yield rank, heappop(bucket)
            if not bucket:
                del buckets[rank]
                leaves[leaf] ^= rank_bit
                if not leaves[leaf]:
                    branches[branch] ^= leaf_bit
                    if not branches[branch]:
                        self.root ^= branch_bit


def merge_bytes(
    pre_tokens: Sequence[bytes], ranks: Ranks
) -> tuple[list[int], np.ndarray]:
    """Apply BPE merges and return token ids with per-pre-token offsets. Symbols are indexed by start position."""
    content = b"".join(pre_tokens)
    offsets = sizes_to_bounds(list(map(len, pre_tokens)))
    is_token = np.array([pre_token in ranks for pre_token in pre_tokens], bool)
    boundary_mask = np.zeros(len(content) + 1, bool)
    ends = np.arange(1, len(content) + 1)
    boundary_mask[offsets], ends[offsets[:-1][is_token]] = True, offsets[1:][is_token]
    pair_starts = np.flatnonzero(
        ~boundary_mask[1:] & np.repeat(~is_token, np.diff(offsets))
    )
    queue, pair_ranks = _build_pair_queue(content, pair_starts, ranks)
    prev_pos = list(range(-1, len(content)))
    next_pos = ends.tolist()
    is_boundary = boundary_mask.tobytes()
    get_rank, push = ranks.get, queue.push

    for rank, start in queue.drain():
        if pair_ranks[start] != rank:
            continue
        middle = next_pos[start]
        pair_ranks[middle] = None
        end = next_pos[start] = next_pos[middle]
        prev_pos[end] = start
        pair_ranks[start] = rank = (
            None if is_boundary[end] else get_rank(content[start : next_pos[end]])
        )
        if rank is not None:
            push(rank, start)
        if not is_boundary[start]:
            left = prev_pos[start]
            pair_ranks[left] = rank = get_rank(content[left:end])
            if rank is not None:
                push(rank, left)

    token_offsets, start = [0], 0
    while start < len(content):
        token_offsets.append(start := next_pos[start])
    return [
        ranks[content[start:end]] for start, end in pairwise(token_offsets)
    ], np.searchsorted(token_offsets, offsets)


def _build_pair_queue(
    content: bytes, starts: np.ndarray, ranks: Ranks
) -> tuple[RankQueue, list[int | None]]:
    """Return a priority queue of the byte pairs at ``starts``, and the rank queued for each position."""
    byte_values = np.frombuffer(content, np.uint8).astype(np.uint16)
    pairs = byte_values[starts] << 8 | byte_values[starts + 1]
    order = np.argsort(pairs, kind="stable")
    queue = RankQueue()
    pair_ranks = np.full(len(content), None)
    for positions in np.split(starts[order], np.flatnonzero(changes(pairs[order])))[1:]:
        rank = ranks.get(content[positions[0] : positions[0] + 2])
        if rank is not None:
            pair_ranks[positions] = rank
            queue.open(rank, positions.tolist())
    return queue, pair_ranks.tolist()


@cache
def _compile_split_pattern() -> re.Pattern:
    """Compile ``SPLIT_PATTERN``, expanding its character classes to the ranges the tokenizer libraries use.

    Python's regex engines use other Unicode versions and would split rare scripts differently.
    """
    code_points = np.r_[:0xD800, 0xE000 : sys.maxunicode + 1]
    all_chars = code_points.astype("<u4").tobytes().decode("utf-32-le")

    def expand_char_class(class_match: re.Match) -> str:
        class_chars = normalizers.Replace(
            Regex(f"[^{class_match[0]}]+"), ""
        ).normalize_str(all_chars)
        class_code_points = np.frombuffer(class_chars.encode("utf-32-le"), "<u4")
        runs = np.split(
            class_code_points, np.flatnonzero(np.diff(class_code_points) > 1) + 1
        )
        return "[" + "".join(rf"\U{run[0]:08x}-\U{run[-1]:08x}" for run in runs) + "]"

    return re.compile(
        re.sub(r"\[.*?]|\\p\{.}|\\[sS]", expand_char_class, SPLIT_PATTERN)
    )
