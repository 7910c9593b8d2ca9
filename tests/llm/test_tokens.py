"""Test token counts and token IDs against the tokenizer libraries' output for unsplit texts."""

import hashlib
import sys
from functools import cache

import numpy as np
import pytest
import sentencepiece
import tokenizers
from hypothesis import given, settings
from hypothesis import strategies as st

from cartwise.llm import bpe, jobs
from cartwise.llm.jobs import (
    COUNTING_TOKENIZER,
    ENCODING_TOKENIZER,
    resolve_tokenizer_path,
)
from cartwise.llm.token_counts import split_safely, with_token_counts
from tests.llm.texts import EDGE_CASE_TEXTS, documents, generate_words

LONG_TEXT = " ".join([*generate_words(1, 20_000), *filter(None, EDGE_CASE_TEXTS)])
FRAGMENTS = [
    "a",
    "the",
    " ",
    "\n",
    "'",
    "s",
    "ll",
    "0",
    "=",
    "é",
    "日",
    "👩",
    "<|endoftext|>",
    "<|",
]


@cache
def library_encoder(name):
    if name.endswith(".model"):
        return sentencepiece.SentencePieceProcessor(
            model_file=resolve_tokenizer_path(name)
        ).encode
    tokenizer = tokenizers.Tokenizer.from_file(resolve_tokenizer_path(name))
    return lambda text: tokenizer.encode(text, add_special_tokens=False).ids


@cache
def codec():
    return bpe.Codec(**bpe.read_vocabulary(resolve_tokenizer_path(ENCODING_TOKENIZER)))


@pytest.mark.parametrize(
    "name", [COUNTING_TOKENIZER, ENCODING_TOKENIZER, "word_bpe_49k.json"]
)
def test_splitting_at_every_safe_boundary_preserves_token_counts(spark, name):
    rows = [*enumerate([*EDGE_CASE_TEXTS, LONG_TEXT]), (None, "no id"), (3, "word")]
    df = documents(spark, rows, "n_tokens", "over_limit", "other")
    result_rows = with_token_counts(
        df, resolve_tokenizer_path(name), limit=1, part_chars=1, batch_bytes=500
    ).collect()
    assert len(result_rows) == len(rows)
    for row in result_rows:
        n_tokens = len(library_encoder(name)(row.text or ""))
        assert (row.n_tokens, row.over_limit, row.other) == (
            n_tokens,
            n_tokens > 1,
            "own",
        )
        assert row.n_bytes == len((row.text or "").encode())


def test_splits_only_at_single_spaces_between_words():
    assert split_safely("one two  three\n four five", 2, swallowed=0) == [
        "one",
        " two  three\n four",
        " five",
    ]


def test_corpus_token_counts_match_library(spark, corpus_dir, corpus):
    counts = {
        row.doc_id: row[2:] for row in jobs.count_tokens(spark, corpus_dir).collect()
    }
    lengths = {
        doc_id: len(library_encoder(COUNTING_TOKENIZER)(text))
        for doc_id, text in corpus.items()
    }
    assert counts == {
        doc_id: (length, length > 4096) for doc_id, length in lengths.items()
    }


@settings(max_examples=300)
@given(
    st.lists(
        st.tuples(st.sampled_from(FRAGMENTS), st.sampled_from([1, 1, 1, 2, 3, 301])),
        max_size=60,
    ),
    st.integers(5, 600),
)
def test_merged_chunks_match_full_encoding_for_any_split(repeats, chunk_chars):
    text = "".join(fragment * count for fragment, count in repeats)
    encoded_chunks = [
        codec().encode(chunk) for chunk in bpe.bisect_text(text, chunk_chars)
    ]
    assert codec().join_tree(encoded_chunks).tolist() == library_encoder(
        ENCODING_TOKENIZER
    )(text)


@pytest.mark.parametrize(
    "text", ["a" * 50_001, "\n" * 1_200_003 + "x"], ids=["letters", "line breaks"]
)
def test_merge_window_expands_to_cover_tokens_affected_by_split(text):
    encoded_chunks = [codec().encode(chunk) for chunk in (text[:1001], text[1001:])]
    assert codec().join(*encoded_chunks).tolist() == library_encoder(
        ENCODING_TOKENIZER
    )(text)


def test_unicode_character_classes_match_library():
    code_points = (
        code_point
        for code_point in range(0, sys.maxunicode // 5, 3)
        if not 0xD800 <= code_point <= 0xDFFF
    )
    for chunk in bpe.bisect_text(
        "".join(f"{chr(code_point)}'s" for code_point in code_points), 50_000
    ):
        assert codec().encode(chunk).tolist() == library_encoder(ENCODING_TOKENIZER)(
            chunk
        )


def test_edge_case_rows_round_trip_through_chunked_encoding(spark):
    path = resolve_tokenizer_path(ENCODING_TOKENIZER)
    texts = [*EDGE_CASE_TEXTS, LONG_TEXT]
    rows = [*enumerate(texts), (None, texts[7]), (8, texts[8]), (8, texts[7])]
    encoded_df = bpe.encode_documents(
        documents(spark, rows, "ids", "leaf", "digest"), path, leaf_chars=40
    )
    actual = [
        (row.doc_id, row.text, row.ids)
        for row in bpe.with_decoded_text(encoded_df, path).collect()
    ]
    expected = [
        (doc_id, text or "", library_encoder(ENCODING_TOKENIZER)(text or ""))
        for doc_id, text in rows
    ]
    assert sorted(actual, key=str) == sorted(expected, key=str)


def test_decoding_invalid_ids_matches_library(spark):
    path = resolve_tokenizer_path(ENCODING_TOKENIZER)
    invalid_ids = [64, 127, 50256, 99_999, 65]
    ids_df = spark.createDataFrame(
        [(invalid_ids,), (None,), ([None, -1, 64],)], "ids array<int>"
    )
    expected = tokenizers.Tokenizer.from_file(path).decode(
        invalid_ids, skip_special_tokens=False
    )
    assert [row.text for row in bpe.with_decoded_text(ids_df, path).collect()] == [
        expected,
        "",
        "a",
    ]


def test_corpus_digests_match_library_encoding(spark, corpus_dir, corpus):
    rows = jobs.encode_and_decode(spark, corpus_dir).collect()
    assert sorted(row.doc_id for row in rows) == sorted(corpus)
    for row in rows:
        ids = np.array(library_encoder(ENCODING_TOKENIZER)(corpus[row.doc_id]), "<u4")
        digests = [
            hashlib.sha256(content).hexdigest()
            for content in (ids, corpus[row.doc_id].encode())
        ]
        assert list(row[1:]) == [len(ids), *digests]


def test_empty_input_returns_no_tokens(spark):
    assert (
        with_token_counts(
            documents(spark, []), resolve_tokenizer_path(COUNTING_TOKENIZER)
        ).collect()
        == []
    )
    assert (
        bpe.encode_documents(
            documents(spark, []), resolve_tokenizer_path(ENCODING_TOKENIZER)
        ).collect()
        == []
    )


def test_rejects_unsupported_tokenizers(spark):
    with pytest.raises(ValueError, match="Unsupported tokenizer file"):
        with_token_counts(documents(spark, []), "ranks.tiktoken")
    with pytest.raises(ValueError, match="not a plain byte-level BPE"):
        bpe.read_vocabulary(resolve_tokenizer_path("word_bpe_49k.json"))
