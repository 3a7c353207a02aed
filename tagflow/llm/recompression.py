"""Recompression of word sequences, which maps identical passages to the same symbols except at their edges.

Rounds alternate between compressing runs of one symbol and compressing pairs of a left and a right
symbol (Jez, "Recompression: a simple and powerful technique for word equations", 2016). A symbol's name
is the hash of its parts, and its side is a hash of the name and round, so all tasks agree on both without
a shared dictionary. A symbol that spans at least ``LANDMARK_WORDS`` words stops merging and becomes a landmark.

Each symbol tracks its context: the range of words that determined how it was built. The same words
produce the same symbol and context in any document, so a passage that contains a landmark's context
can only be duplicated if that landmark is too.
"""

from typing import NamedTuple

import numpy as np

from tagflow.llm.words import Words, sizes_to_bounds, changes, mix64, pair_hash

LANDMARK_WORDS = 4
ROUNDS = 5


class Landmarks(NamedTuple):
    """Landmark hashes (``names``), their context ranges as word indices in the batch, and per-text offsets."""

    names: np.ndarray
    starts: np.ndarray
    ends: np.ndarray
    bounds: np.ndarray


class _Symbols(NamedTuple):
    """A sequence of symbols with word offsets (``bounds``) and context ranges (``low`` to ``high``)."""

    names: np.ndarray
    bounds: np.ndarray
    low: np.ndarray
    high: np.ndarray

    def is_short(self) -> np.ndarray:
        return np.diff(self.bounds) < LANDMARK_WORDS

    def depending(self, on_left: np.ndarray, on_right: np.ndarray) -> "_Symbols":
        """Extend each symbol's context with those of the neighbours that prevented it from merging."""
        low, high = self.low.copy(), self.high.copy()
        for mask, offset in ((on_left, -1), (on_right, 1)):
            idx = np.flatnonzero(mask[1:-1]) + 1
            low[idx] = np.minimum(low[idx], self.low[idx + offset])
            high[idx] = np.maximum(high[idx], self.high[idx + offset])
        return self._replace(low=low, high=high)

    def merged(self, group_starts: np.ndarray, names: np.ndarray) -> "_Symbols":
        """Merge each group of consecutive symbols, delimited by ``group_starts``, into one symbol."""
        low = np.minimum.reduceat(self.low, group_starts)
        high = np.maximum.reduceat(self.high, group_starts)
        return _Symbols(
            names, np.append(self.bounds[group_starts], self.bounds[-1]), low, high
        )


def find_landmarks(words: Words, hashes: np.ndarray, max_context: int) -> Landmarks:
    """Return the landmarks whose context lies within one text and spans at most ``max_context`` words.

    The texts are compressed as one sequence with a padding word at each end. Symbols affected by a text
    boundary have a context that crosses it and are dropped. A landmark's hash includes its context, so
    passages that share only a frequent phrase do not match.
    """
    sequence = np.pad(hashes, 1)
    positions = np.arange(len(sequence) + 1, dtype=np.int32)
    symbols = _Symbols(sequence, positions, positions[:-1], positions[1:])
    for salt in mix64(np.arange(1, ROUNDS + 1, dtype=np.uint64)):
        symbols = _compress_pairs(_compress_runs(symbols, sequence), salt)

    candidates = np.flatnonzero(
        ~symbols.is_short() & (symbols.low > 0) & (symbols.high < len(sequence))
    )
    starts = symbols.low[candidates] - 1
    ends = symbols.high[candidates] - 1
    text_idx = np.searchsorted(words.bounds, starts, "right") - 1
    is_valid = (ends <= words.bounds[text_idx + 1]) & (ends - starts <= max_context)
    starts, ends = starts[is_valid], ends[is_valid]
    prefix_sums = np.cumsum(sequence)
    names = pair_hash(
        symbols.names[candidates[is_valid]], prefix_sums[ends] - prefix_sums[starts]
    )
    return Landmarks(
        names,
        starts,
        ends,
        sizes_to_bounds(np.bincount(text_idx[is_valid], minlength=len(words.counts))),
    )


def _compress_runs(symbols: _Symbols, sequence: np.ndarray) -> _Symbols:
    """Merge runs of identical short symbols. One adjacent word is usually enough to detect a run's end."""
    names = symbols.names
    bounds = symbols.bounds
    is_short = symbols.is_short()
    last = sequence.take(bounds - 1, mode="clip")
    first = sequence.take(bounds, mode="clip")
    symbols = symbols.depending(
        is_short & (last[:-1] == last[1:]), is_short & (first[:-1] == first[1:])
    )
    low = np.minimum(symbols.low, bounds[:-1] - is_short)
    high = np.maximum(symbols.high, bounds[1:] + is_short)
    group_starts = np.flatnonzero(changes(names) | ~is_short)
    run_lengths = np.diff(group_starts, append=len(names))
    merged_names = names[group_starts]
    runs = np.flatnonzero(run_lengths > 1)
    merged_names[runs] = pair_hash(merged_names[runs], run_lengths[runs])
    return symbols._replace(low=low, high=high).merged(group_starts, merged_names)


def _compress_pairs(symbols: _Symbols, salt: np.uint64) -> _Symbols:
    names = symbols.names.copy()
    is_short = symbols.is_short()
    is_left = is_short & ((names * (salt | np.uint64(1))).view(np.int64) < 0)
    is_right = is_short & ~is_left
    pairs = np.flatnonzero(is_left[:-1] & is_right[1:])
    names[pairs] = pair_hash(names[pairs], names[pairs + 1])
    group_starts = np.delete(np.arange(len(names)), pairs + 1)
    return symbols.depending(is_right, is_left).merged(
        group_starts, names[group_starts]
    )
