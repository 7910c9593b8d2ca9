"""Build shingle sets and MinHash LSH buckets using one-permutation hashing with optimal densification."""

import numpy as np
import pyarrow as pa

from cartwise.llm.words import HASH_STEP, mix64, split_words, window_hashes

_HALF_HASH_BITS = np.uint64(32)
_PROBES_PER_BATCH = 1 << 16


def build_shingle_sets(texts: pa.Array, shingle_size: int) -> list[np.ndarray]:
    """Return each text's distinct word shingles as sorted hashes.

    A text with at least one word but fewer than ``shingle_size`` produces a single shingle.
    """
    words = split_words(texts)
    shingles = window_hashes(words.hashes, shingle_size)
    shingle_sets = []
    for start, end in zip(words.bounds.tolist(), words.bounds[1:].tolist()):
        if 0 < end - start < shingle_size:
            doc_shingles = window_hashes(words.hashes[start:end], end - start)
        else:
            doc_shingles = np.sort(shingles[start : max(end - shingle_size + 1, start)])
        shingle_sets.append(
            np.concatenate(
                [
                    doc_shingles[:1],
                    doc_shingles[1:][doc_shingles[1:] != doc_shingles[:-1]],
                ]
            )
        )
    return shingle_sets


def _assign_bins(hashes: np.ndarray, n_bins: int) -> np.ndarray:
    return ((hashes >> _HALF_HASH_BITS) * np.uint64(n_bins) >> _HALF_HASH_BITS).astype(
        np.intp
    )


def compute_signatures(shingle_sets: list[np.ndarray], n_bins: int) -> np.ndarray:
    """Compute one MinHash signature row per set.

    Two signatures match in a bin with probability equal to the sets' Jaccard similarity. The hash range
    is split into bins, each keeping its minimum hash. An empty bin copies the first filled bin in its
    own probe sequence, which is the same for all sets (Shrivastava, 2017). The signature of an empty
    set is meaningless.
    """
    set_sizes = np.array([len(shingles) for shingles in shingle_sets])
    hashes = np.concatenate(shingle_sets)
    flat_bins = np.repeat(
        np.arange(len(shingle_sets)) * n_bins, set_sizes
    ) + _assign_bins(hashes, n_bins)
    min_indices = np.flatnonzero(np.diff(flat_bins, prepend=-1))
    signatures = np.zeros(len(shingle_sets) * n_bins, np.uint64)
    is_filled = np.zeros(len(shingle_sets) * n_bins, bool)
    signatures[flat_bins[min_indices]], is_filled[flat_bins[min_indices]] = (
        hashes[min_indices],
        True,
    )

    empty_bins = np.flatnonzero(~is_filled & np.repeat(set_sizes > 0, n_bins))
    n_attempts = 0
    while len(empty_bins):
        attempts = np.arange(
            n_attempts,
            n_attempts + min(max(_PROBES_PER_BATCH // len(empty_bins), 1), n_bins),
            dtype=np.uint64,
        )
        bin_offsets = empty_bins[:, None] % n_bins
        probe_hashes = mix64(
            (bin_offsets.astype(np.uint64) << _HALF_HASH_BITS | attempts) + HASH_STEP
        )
        probed_bins = (
            empty_bins[:, None] - bin_offsets + _assign_bins(probe_hashes, n_bins)
        )
        source_bins = probed_bins[
            np.arange(len(empty_bins)), is_filled[probed_bins].argmax(axis=1)
        ]
        signatures[empty_bins] = signatures[source_bins]
        empty_bins = empty_bins[~is_filled[source_bins]]
        n_attempts = n_attempts + len(attempts)
    return signatures.reshape(len(shingle_sets), n_bins)


def compute_lsh_buckets(
    shingle_sets: list[np.ndarray], n_bands: int, rows_per_band: int
) -> np.ndarray:
    """Compute one LSH bucket per set and band by hashing the band index with its signature values."""
    signatures = compute_signatures(shingle_sets, n_bands * rows_per_band).reshape(
        len(shingle_sets), rows_per_band, n_bands
    )
    buckets = np.tile(np.arange(n_bands, dtype=np.uint64), (len(shingle_sets), 1))
    for row in range(rows_per_band):
        buckets = mix64(buckets * HASH_STEP + signatures[:, row])
    return buckets.view(np.int64)
