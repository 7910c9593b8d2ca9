"""Cheap prefilters that every duplicate passage passes. Failing candidates skip the shuffle and alignment."""

from typing import NamedTuple

import numpy as np

from cartwise.llm.batches import sizes_to_offsets, slice_by_bytes
from cartwise.llm.chaining import AGREEING_WORDS, resync_window_size
from cartwise.llm.words import offsets_to_row_indices

_HASH_MULTIPLIER = np.uint32(0x9E3779B1)
# Gaps are capped at this length to keep rounding errors below the tolerance.
_MAX_GAP = 1 << 20
_TOLERANCE = 1e-3
# Sized so that a batch's bigram counters fit in one core's cache.
_OCCURRENCES_PER_BATCH = 64


def expand_ranges(
    starts: np.ndarray, sizes: np.ndarray
) -> tuple[np.ndarray, np.ndarray]:
    """Return every position in the given ranges, along with the index of its range."""
    range_indices = offsets_to_row_indices(offsets := sizes_to_offsets(sizes))
    return (starts - offsets[:-1])[range_indices] + np.arange(
        len(range_indices)
    ), range_indices


def dense(
    positions: np.ndarray, seed_words: int, min_seeds: int, min_identity: float
) -> np.ndarray:
    """Flag the sorted seed positions that lie in a span with enough seeds for a passage of that length.

    An edit destroys at most ``seed_words`` seeds (Ukkonen, 1992), and the shortest passage retains ``min_seeds``.
    """
    if len(positions) < min_seeds:
        return np.zeros(len(positions), bool)
    min_density = max(1 - seed_words * (1 - min_identity), 0)
    surplus = np.cumsum(
        1 - min_density * np.minimum(np.diff(positions, prepend=positions[0]), _MAX_GAP)
    )
    prefix_min = np.minimum.accumulate(surplus)
    suffix_max = np.maximum.accumulate(surplus[::-1])[::-1]
    max_surplus = (
        suffix_max[min_seeds - 1 :] - prefix_min[: len(positions) - min_seeds + 1]
    )
    return np.convolve(
        max_surplus >= seed_words * (min_density - 1) - _TOLERANCE,
        np.ones(min_seeds, bool),
    )


def hash_bigram_occurrences(words: np.ndarray) -> np.ndarray:
    """Return a 16-bit hash of each bigram and its occurrence number within its row of 32-bit word codes.

    Two rows therefore share as many hashes as bigrams, or slightly more due to collisions.
    """
    bigrams = np.sort(
        (words[..., :-1] * _HASH_MULTIPLIER + words[..., 1:]) * _HASH_MULTIPLIER
    )
    indices = np.arange(bigrams.shape[-1], dtype=np.uint32)
    starts = np.zeros_like(bigrams)
    starts[..., 1:] = (bigrams[..., 1:] != bigrams[..., :-1]) * indices[1:]
    return (
        (
            bigrams
            + (indices - np.maximum.accumulate(starts, axis=-1)) * _HASH_MULTIPLIER
        )
        >> 16
    ).astype(np.uint16)


class SharedBigramCounter:
    """Counts the bigrams that seed occurrences share with contexts, handling several contexts in one sum.

    Bigrams are represented by hashes from :func:`hash_bigram_occurrences`.
    """

    AT_ONCE = 32

    def __init__(self, max_bigrams: int):
        self._table = np.zeros((1 << 16, self.AT_ONCE), np.min_scalar_type(max_bigrams))

    def shared(self, contexts: np.ndarray, occurrences: np.ndarray) -> np.ndarray:
        """Count how many of each occurrence's bigrams appear in each of up to ``AT_ONCE`` contexts."""
        table = self._table.ravel()
        packed = self._table.view(np.uint64)
        flat_indices = (
            contexts.astype(np.intp) * self.AT_ONCE + np.arange(len(contexts))[:, None]
        ).ravel()
        table[flat_indices] = 1
        counts = np.empty((len(occurrences), packed.shape[1]), np.uint64)
        for start in range(0, len(occurrences), _OCCURRENCES_PER_BATCH):
            chunk = slice(start, start + _OCCURRENCES_PER_BATCH)
            packed.take(occurrences[chunk].T, axis=0, mode="wrap").sum(
                axis=0, out=counts[chunk]
            )
        table[flat_indices] = 0
        return counts.view(table.dtype).T[: len(contexts)]


def has_candidate_window(
    is_shared: np.ndarray, anchor: int, min_words: int, min_identity: float
) -> np.ndarray:
    """Check, for each row, whether a passage could cover the position ``anchor``.

    ``is_shared`` flags words that appear anywhere in the source. A passage must start and end on
    shared words, and each unshared word in it costs one edit.
    """
    positions = np.arange(is_shared.shape[1])
    scores = is_shared - min_identity
    cumulative = scores.cumsum(axis=1)
    start_scores = np.minimum.accumulate(
        np.where(is_shared & (positions <= anchor), cumulative - scores, np.inf), axis=1
    )
    end_scores = np.where(is_shared & (positions >= anchor), cumulative, -np.inf)[
        :, min_words - 1 :
    ]
    return (end_scores >= start_scores[:, : end_scores.shape[1]] - _TOLERANCE).any(
        axis=1
    )


class Stretches(NamedTuple):
    """Word sequences stored as half-open ranges of a shared array."""

    words: np.ndarray
    starts: np.ndarray
    ends: np.ndarray

    def take(self, indices: np.ndarray) -> "Stretches":
        """Return the sequences at the given indices."""
        return Stretches(self.words, self.starts[indices], self.ends[indices])


def _can_resync(is_equal: np.ndarray) -> np.ndarray:
    """Check whether each sequence pair's alignment could resynchronise, given its word equality matrix.

    This requires three consecutive matching words or, for some n, n shared words among the first 2n of both.
    """
    width = len(is_equal) - AGREEING_WORDS + 1
    runs = is_equal[:width, :width]
    for offset in range(1, AGREEING_WORDS):
        runs = runs & is_equal[offset : offset + width, offset : offset + width]
    can_resync = runs.any(axis=(0, 1))
    is_shared = np.zeros_like(is_equal[0])
    for count in range(1, (len(is_equal) + 3) // 2):
        is_shared |= is_equal[:, 2 * count - 2 : 2 * count].any(axis=1)
        can_resync |= is_shared[: 2 * count].sum(axis=0, dtype=np.int32) >= count
    return can_resync


def _probe_extension(
    texts: tuple,
    positions: np.ndarray,
    remaining: np.ndarray,
    direction: int,
    max_words: int,
    window_size: int,
) -> tuple[np.ndarray, np.ndarray]:
    """Return exact match lengths, capped at ``max_words``, and whether each alignment could extend further.

    It could if it reaches the cap or may resynchronise within the next ``window_size`` words. ``positions``
    and ``remaining`` have one row per text: the start positions and the number of words left in ``direction``.
    """

    def read_windows(starts: np.ndarray, count: int) -> list[np.ndarray]:
        offsets = direction * np.arange(count)[:, None]
        return [
            words.take(text_starts + offsets, mode="clip")
            for words, text_starts in zip(texts, starts)
        ]

    is_equal = np.equal(*read_windows(positions, max_words + 1))
    is_equal[max_words] = False
    lengths = np.minimum(is_equal.argmin(axis=0), remaining.min(axis=0))
    can_extend = lengths == max_words
    stopped = np.flatnonzero(lengths < max_words)
    words, source_words = read_windows(
        (positions + direction * lengths)[:, stopped], window_size
    )
    in_bounds, source_in_bounds = (
        np.arange(window_size)[:, None]
        < (remaining - lengths).take(stopped, axis=1)[:, None]
    )
    can_extend[stopped] = _can_resync(
        (words[:, None] == source_words) & in_bounds[:, None] & source_in_bounds
    )
    return lengths, can_extend


def extend_exact_matches(
    starts: np.ndarray,
    source_starts: np.ndarray,
    lengths: np.ndarray,
    texts: Stretches,
    sources: Stretches,
    min_words: int,
    max_edits: int,
) -> np.ndarray:
    """Extend exact matches, each with its own text and source, by up to ``min_words`` equal words per side.

    Returns three rows: the new starts, the new ends, and a flag set when no alignment can extend further.
    """
    words = (texts.words, sources.words)
    window_size = resync_window_size(max_edits)
    n_before = np.array([starts, source_starts])
    flat_starts = n_before + [texts.starts, sources.starts]
    flat_ends = flat_starts + lengths
    n_after = [texts.ends, sources.ends] - flat_ends
    extended = np.array([starts, starts + lengths, 0 * starts])
    for chunk in slice_by_bytes(
        np.full(len(starts), window_size * window_size + 8 * min_words)
    ):
        n_left, can_extend_left = _probe_extension(
            words,
            flat_starts[:, chunk] - 1,
            n_before[:, chunk],
            -1,
            min_words,
            window_size,
        )
        n_right, can_extend_right = _probe_extension(
            words, flat_ends[:, chunk], n_after[:, chunk], 1, min_words, window_size
        )
        extended[:, chunk] += [-n_left, n_right, ~can_extend_left & ~can_extend_right]
    return extended
