"""Test batched word splitting, hashing and fingerprinting against pure Python references."""

import numpy as np
import pyarrow as pa
from hypothesis import given, settings
from hypothesis import strategies as st

from cartwise.llm.batches import slice_by_bytes
from cartwise.llm.words import (
    NOT_ALPHANUMERIC,
    WHITE_SPACE,
    merge_spans,
    split_words,
    winnow,
)
from tests.llm import brute_force
from tests.llm.texts import EDGE_CASE_TEXTS

many_examples = settings(max_examples=200)
items = st.lists(st.integers(0, 3), max_size=30)


@many_examples
@given(
    st.lists(
        st.sampled_from(EDGE_CASE_TEXTS) | st.text() | st.text("aA \n-é", max_size=90),
        max_size=6,
    )
)
def test_hashes_are_equal_iff_words_are_equal(texts):
    reference_splitters = {
        WHITE_SPACE: brute_force.words,
        NOT_ALPHANUMERIC: brute_force.alphanumeric_words,
    }
    for separators, reference_split in reference_splitters.items():
        words = split_words(
            pa.array(["sliced off", *texts], pa.string())[1:], separators
        )
        assert np.diff(words.bounds).tolist() == [
            len(reference_split(text)) for text in texts
        ]
        expected_words = [word for text in texts for word in reference_split(text)]
        assert (
            len(set(zip(expected_words, words.hashes)))
            == len(set(expected_words))
            == len(set(words.hashes))
        )


def test_hash_depends_on_every_byte_of_long_word():
    words = [
        "a" * pos + "b" + "a" * (size - pos - 1)
        for size in range(1, 90)
        for pos in range(size)
    ]
    assert len(set(split_words(pa.array(words)).hashes)) == len(words)


@many_examples
@given(items, items, st.lists(st.integers(0, 3), min_size=7, max_size=7))
def test_shared_span_has_fingerprint_at_same_offset_in_both_texts(
    prefix, suffix, shared
):
    def get_fingerprint_offsets(start, sequence):
        positions, _ = winnow(
            np.array(sequence, np.uint64),
            np.array([0, len(sequence)]),
            gram=4,
            window=4,
        )
        return {pos - start for pos in positions} & set(range(4))

    assert get_fingerprint_offsets(
        len(prefix), prefix + shared
    ) & get_fingerprint_offsets(0, shared + suffix)


def test_batches_by_byte_size_and_isolates_oversized_items():
    sizes = [4, 4, 0, 4, 50, 1, 9, 1]
    assert [sizes[batch] for batch in slice_by_bytes(sizes, 10)] == [
        [4, 4, 0],
        [4],
        [50],
        [1, 9],
        [1],
    ]


def test_merges_adjacent_and_overlapping_spans():
    assert merge_spans([(5, 6), (0, 2), (2, 4), (1, 3)]) == [(0, 4), (5, 6)]
