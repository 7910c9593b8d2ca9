"""Compute 64-bit hashes of words, word n-grams and winnowing fingerprints for a batch of texts.

Operations are vectorised over the batch's bytes to avoid creating a Python object per word. Operators
compare words by hash; the collision probability for a given pair of distinct words is 2**-64.
"""

from collections.abc import Callable
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import xxhash
from numpy.lib.stride_tricks import sliding_window_view

from cartwise.llm.batches import pack_records, flatten_texts, slice_texts_by_bytes

# Sets of bytes that separate words.
WHITE_SPACE = b" \t\n\v\f\r"
NOT_ALPHANUMERIC = bytes(byte for byte in range(128) if not chr(byte).isalnum())

# The increment and the two multipliers of the SplitMix64 generator.
HASH_STEP = np.uint64(0x9E3779B97F4A7C15)
_HASH_MULTIPLIERS = np.uint64(0xBF58476D1CE4E5B9), np.uint64(0x94D049BB133111EB)

_LOW_BYTE_MASKS = np.array([(1 << 8 * count) - 1 for count in range(9)], np.uint64)
_LONG_WORD_BYTES = 64


class Words(NamedTuple):
    """A tokenised batch. The words of text ``i`` are at ``bounds[i]:bounds[i + 1]`` in each per-word array."""

    hashes: np.ndarray
    bounds: np.ndarray
    data: bytes
    starts: np.ndarray
    ends: np.ndarray


def mix64(values: np.ndarray) -> np.ndarray:
    """Apply the bijective SplitMix64 finaliser to unsigned 64-bit integers."""
    values = values ^ (values >> np.uint64(30))
    values *= _HASH_MULTIPLIERS[0]
    values ^= values >> np.uint64(27)
    values *= _HASH_MULTIPLIERS[1]
    values ^= values >> np.uint64(31)
    return values


def hash_spans(data: bytes, starts: np.ndarray, sizes: np.ndarray) -> np.ndarray:
    """Hash each byte span in full, processing eight bytes at a time across all spans."""
    lanes = np.ndarray(len(data) + 1, "<u8", data + bytes(8), strides=(1,))
    hashes = mix64(
        sizes.astype(np.uint64) * HASH_STEP
        ^ (lanes[starts] & _LOW_BYTE_MASKS.take(sizes, mode="clip"))
    )
    pending = np.flatnonzero(sizes > 8)
    for offset in range(8, _LONG_WORD_BYTES, 8):
        if not len(pending):
            break
        remaining = sizes[pending] - offset
        lane = (
            lanes[starts[pending] + offset] & _LOW_BYTE_MASKS[np.minimum(remaining, 8)]
        )
        hashes[pending] = mix64(hashes[pending] ^ lane)
        pending = pending[remaining > 8]
    for span in pending:
        hashes[span] = xxhash.xxh3_64_intdigest(
            data[starts[span] : starts[span] + sizes[span]]
        )
    return hashes


def find_word_spans(
    data: bytes, offsets: np.ndarray | int = 0, separators: bytes = WHITE_SPACE
) -> tuple[np.ndarray, np.ndarray]:
    """Return the start and end byte offsets of words in concatenated texts that begin at ``offsets``."""
    word_byte_lookup = np.ones(256, bool)
    word_byte_lookup[np.frombuffer(separators, np.uint8)] = False
    in_word = np.frombuffer(data.translate(word_byte_lookup.tobytes()), bool)
    continues_word = np.zeros(len(data) + 1, bool)
    continues_word[1:-1] = in_word[:-1] & in_word[1:]
    continues_word[offsets] = False
    return (
        np.flatnonzero(in_word > continues_word[:-1]),
        np.flatnonzero(in_word > continues_word[1:]) + 1,
    )


def split_words(
    texts: pa.Array, separators: bytes = WHITE_SPACE, fold_case: bool = True
) -> Words:
    """Tokenise texts on ASCII separators, optionally lowercasing A-Z. Null texts produce no words."""
    data, offsets = flatten_texts(texts)
    data = data.lower() if fold_case else data
    starts, ends = find_word_spans(data, offsets, separators)
    return Words(
        hash_spans(data, starts, ends - starts),
        np.searchsorted(starts, offsets),
        data,
        starts,
        ends,
    )


def pack_words(texts: pa.Array, encode: Callable[[np.ndarray], np.ndarray]) -> pa.Array:
    """Apply ``encode`` to the word hashes and pack the result into one binary value per text."""
    word_batches = (split_words(texts[rows]) for rows in slice_texts_by_bytes(texts))
    packed = [
        pack_records(encode(words.hashes), words.bounds) for words in word_batches
    ]
    return pa.chunked_array(packed, pa.binary()).combine_chunks()


def offsets_to_row_indices(bounds: np.ndarray) -> np.ndarray:
    """Map each position to the row index of the text that contains it."""
    return np.repeat(np.arange(len(bounds) - 1), np.diff(bounds))


def window_starts(bounds: np.ndarray, size: int) -> np.ndarray:
    """Return the start positions of windows of ``size`` items that do not cross a text boundary."""
    text_ends = np.repeat(bounds[1:], np.diff(bounds))
    return np.flatnonzero(np.arange(size, len(text_ends) + size) <= text_ends)


def window_hashes(items: np.ndarray, size: int) -> np.ndarray:
    """Hash every sliding window of ``size`` items, including windows that cross text boundaries."""
    num_windows = max(len(items) - size + 1, 0)
    hashes = np.full(num_windows, size, np.uint64)
    for shift in range(size):
        hashes *= HASH_STEP
        hashes += items[shift : shift + num_windows]
    return mix64(hashes)


def window_argmin(hashes: np.ndarray, window: int) -> np.ndarray:
    """Return the absolute position of the minimum hash in each sliding window, taking the first on ties."""
    return np.arange(len(hashes) - window + 1) + sliding_window_view(
        hashes, window
    ).argmin(axis=1)


def winnow(
    items: np.ndarray, bounds: np.ndarray, gram: int, window: int
) -> tuple[np.ndarray, np.ndarray]:
    """Select the minimum of every ``window`` consecutive k-gram hashes and return the positions and hashes.

    Selection depends only on the window's contents, so two texts that share ``gram + window - 1``
    consecutive items share a fingerprint at the same offset in that run (Schleimer et al., 2003).
    """
    hashes = window_hashes(items, gram)
    starts = window_starts(bounds, gram + window - 1)
    selected = np.zeros(len(hashes), bool)
    if len(starts):
        selected[window_argmin(hashes, window)[starts]] = True
    return np.flatnonzero(selected), hashes[selected]


def merge_spans(spans: list[tuple[int, int]]) -> list[tuple[int, int]]:
    """Merge overlapping or adjacent half-open spans and return them in sorted order."""
    merged = []
    for start, end in sorted(spans):
        if merged and start <= merged[-1][1]:
            merged[-1] = merged[-1][0], max(merged[-1][1], end)
        else:
            merged.append((start, end))
    return merged
