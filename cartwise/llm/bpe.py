"""Byte-level BPE encoding and decoding, with long texts encoded in parallel by tree concatenation.

A long text is recursively split at its midpoint, regardless of token boundaries, and the leaves are
encoded in separate tasks. The results are then merged bottom-up. At each boundary, a window of tokens
is re-encoded and doubled in size until both of its ends match the existing tokens.

This check is exact: a token sequence is a text's BPE encoding if every adjacent token pair is the
encoding of its own bytes, and the split pattern depends on only a few characters of context.
"""

import json
from collections.abc import Iterator
from pathlib import Path

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import tiktoken
import tokenizers
from pyspark import Broadcast
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from cartwise.llm.batches import (
    sizes_to_offsets,
    to_list_array,
    flatten_lists,
    slice_texts_by_bytes,
)
from cartwise.llm.frames import select_id_and_text, use_small_arrow_batches

# Regex used by the byte-level pre-tokenizer. BPE merges never cross the resulting splits.
SPLIT_PATTERN = (
    r"""'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"""
)

# Initial number of tokens re-encoded on each side of a boundary. Half of them must remain unchanged.
_INITIAL_WINDOW = 64
# tiktoken's regex engine overflows its stack on runs of about a million similar characters.
_FAST_ENCODER_CHARS = 200_000


def _byte_alphabet() -> dict[str, int]:
    """Map vocabulary characters to bytes. Visible bytes represent themselves; the rest start at U+0100."""
    visible = [
        byte for byte in range(256) if chr(byte).isprintable() and byte != ord(" ")
    ]
    remapped = sorted(set(range(256)) - set(visible))
    return {chr(byte): byte for byte in visible} | {
        chr(256 + n): byte for n, byte in enumerate(remapped)
    }


def _is_plain_byte_bpe(config: dict) -> bool:
    """Check for a byte-level BPE with merges in token ID order and no extra pre- or post-processing."""
    model = config["model"]
    pre_tokenizer = config["pre_tokenizer"] or {}
    unsupported_options = ("dropout", "continuing_subword_prefix", "end_of_word_suffix")
    unsupported_flags = ("single_word", "lstrip", "rstrip")
    merged_ids = [
        model["vocab"]["".join(merge).replace(" ", "")]
        for merge in model.get("merges", ())
    ]
    return (
        model["type"] == "BPE"
        and config["normalizer"] is None
        and pre_tokenizer.get("type") == "ByteLevel"
        and pre_tokenizer.get("use_regex", True)
        and not pre_tokenizer["add_prefix_space"]
        and not any(model.get(option) for option in unsupported_options)
        and not any(
            token[flag]
            for token in config["added_tokens"]
            for flag in unsupported_flags
        )
        and merged_ids == sorted(merged_ids)
    )


def read_vocabulary(tokenizer_path: str) -> dict:
    """Load :class:`Codec` arguments from a byte-level BPE ``tokenizers`` JSON file."""
    source = Path(tokenizer_path).read_text(encoding="utf-8")
    config = json.loads(source)
    if not _is_plain_byte_bpe(config):
        raise ValueError(
            f"{Path(tokenizer_path).name} is not a plain byte-level BPE tokenizer"
        )
    alphabet = _byte_alphabet()
    special = {token["content"]: token["id"] for token in config["added_tokens"]}
    ranks = {
        bytes(map(alphabet.get, token)): rank
        for token, rank in config["model"]["vocab"].items()
        if token not in special
    }
    return {"source": source, "ranks": ranks, "special": special}


class Codec:
    """Executor-side BPE codec. Uses tiktoken, which gives the same IDs as ``tokenizers`` six times as fast."""

    def __init__(self, source: str, ranks: dict[bytes, int], special: dict[str, int]):
        self._source = source
        self._fast = tiktoken.Encoding(
            "", pat_str=SPLIT_PATTERN, mergeable_ranks=ranks, special_tokens=special
        )

    def encode(self, text: str) -> np.ndarray:
        """Encode text as token IDs, mapping special token strings to their reserved IDs."""
        if len(text) <= _FAST_ENCODER_CHARS:
            return self._fast.encode_to_numpy(text, allowed_special="all").view(
                np.int32
            )
        tokenizer = tokenizers.Tokenizer.from_str(self._source)
        tokenizer.no_truncation()
        tokenizer.no_padding()
        return np.array(tokenizer.encode(text, add_special_tokens=False).ids, np.int32)

    def join(self, left: np.ndarray, right: np.ndarray) -> np.ndarray:
        """Merge the token IDs of two adjacent texts, re-encoding around the boundary."""
        window_size = _INITIAL_WINDOW
        while True:
            start = self._character_start(left, max(len(left) - window_size, 0), -1)
            stop = self._character_start(right, min(window_size, len(right)), 1)
            window = self.encode(
                self._fast.decode([*left[start:].tolist(), *right[:stop].tolist()])
            )
            margin = _INITIAL_WINDOW // 2
            left_matches = start == 0 or np.array_equal(
                window[:margin], left[start : start + margin]
            )
            right_matches = stop == len(right) or np.array_equal(
                window[-margin:], right[stop - margin : stop]
            )
            if left_matches and right_matches:
                return np.concatenate([left[:start], window, right[stop:]])
            window_size *= 2

    def join_tree(self, leaves: list[np.ndarray]) -> np.ndarray:
        """Recursively merge the token IDs of consecutive leaves into the encoding of the full text."""
        if len(leaves) == 1:
            return leaves[0]
        middle = len(leaves) // 2
        return self.join(
            self.join_tree(leaves[:middle]), self.join_tree(leaves[middle:])
        )

    def _character_start(self, ids: np.ndarray, index: int, step: int) -> int:
        """Advance ``index`` by ``step`` past any tokens that start with a UTF-8 continuation byte."""
        while (
            index < len(ids)
            and self._fast.decode_single_token_bytes(int(ids[index]))[0] >> 6 == 0b10
        ):
            index += step
        return index


def bisect_text(text: str, leaf_chars: int) -> list[str]:
    """Recursively split text in half until no chunk is longer than ``leaf_chars``."""
    if len(text) <= leaf_chars:
        return [text]
    middle = len(text) // 2
    return bisect_text(text[:middle], leaf_chars) + bisect_text(
        text[middle:], leaf_chars
    )


def _broadcast_vocabulary(spark: SparkSession, tokenizer_path: str) -> Broadcast:
    use_small_arrow_batches(spark)
    return spark.sparkContext.broadcast(read_vocabulary(tokenizer_path))


def _get_codec(vocabulary: Broadcast) -> Codec:
    """Return the codec, built once per Python worker and cached across tasks."""
    if not hasattr(vocabulary, "codec"):
        vocabulary.codec = Codec(**vocabulary.value)
    return vocabulary.codec


def encode_documents(
    documents: DataFrame, tokenizer_path: str, leaf_chars: int = 32_768
) -> DataFrame:
    """Tokenize ``text``, returning one row of ``doc_id`` and token ``ids`` per input row.

    ``tokenizer_path`` is a byte-level BPE ``tokenizers`` JSON file on the machine that submits the
    job. The IDs match that library's output, without added tokens, truncation or padding. Only texts
    longer than ``leaf_chars`` bytes are shuffled; the rest are encoded in their input partition.

    Null and empty texts produce empty arrays. Rows with null or duplicate document IDs, including
    exact duplicate rows, are preserved. Empty input gives empty output, and other columns are ignored.
    """
    if leaf_chars < 1:
        raise ValueError("leaf_chars must be positive")
    vocabulary = _broadcast_vocabulary(documents.sparkSession, tokenizer_path)

    @F.arrow_udf("array<int>")
    def encode(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        for texts in batches:
            for row_slice in slice_texts_by_bytes(texts):
                ids = [
                    _get_codec(vocabulary).encode(text)
                    for text in texts[row_slice].to_pylist()
                ]
                yield to_list_array(
                    np.concatenate(ids),
                    sizes_to_offsets([len(token_ids) for token_ids in ids]),
                )

    @F.arrow_udf("array<string>")
    def split_texts(texts: pa.Array) -> pa.Array:
        return pa.array(
            [bisect_text(text, leaf_chars) for text in texts.to_pylist()],
            pa.list_(pa.string()),
        )

    def merge_leaves(leaves: pa.Table) -> pa.Table:
        values, offsets = flatten_lists(leaves.sort_by("leaf")["ids"])
        ids = _get_codec(vocabulary).join_tree(np.split(values, offsets[1:-1]))
        return leaves.select(["doc_id", "copies"])[:1].append_column(
            "ids", to_list_array(ids, [0, len(ids)])
        )

    texts = select_id_and_text(documents)
    is_long = F.octet_length("text") > leaf_chars
    leaves = texts.filter(is_long).withColumn("digest", F.md5("text"))
    leaves = leaves.select(
        "doc_id",
        "digest",
        F.posexplode_outer(split_texts("text")).alias("leaf", "text"),
    )
    # The shuffle that counts duplicate rows also distributes each text's leaves across tasks.
    leaves = leaves.groupBy(*leaves.columns).agg(F.count("*").alias("copies"))
    encoded_long = (
        leaves.select("doc_id", "digest", "leaf", "copies", encode("text").alias("ids"))
        .groupBy("doc_id", "digest")
        .applyInArrow(merge_leaves, "doc_id long, copies long, ids array<int>")
        .withColumn("copy", F.explode(F.sequence(F.lit(1), "copies")))
    )
    encoded_short = texts.filter(~is_long).select("doc_id", encode("text").alias("ids"))
    return encoded_short.unionByName(encoded_long.select("doc_id", "ids"))


def with_decoded_text(encoded: DataFrame, tokenizer_path: str) -> DataFrame:
    """Decode ``ids`` into a ``text`` column, including special tokens.

    Invalid UTF-8 bytes become U+FFFD, null and unknown IDs are skipped, and a null list decodes to an
    empty string. Other columns are preserved; an existing ``text`` column is replaced.
    """
    vocabulary = read_vocabulary(tokenizer_path)
    use_small_arrow_batches(encoded.sparkSession)
    bytes_by_id = {rank: token for token, rank in vocabulary["ranks"].items()}
    bytes_by_id |= {
        rank: token.encode() for token, rank in vocabulary["special"].items()
    }
    unknown_id = max(bytes_by_id) + 1
    token_bytes = pa.array(
        [bytes_by_id.get(rank, b"") for rank in range(unknown_id + 1)]
    )

    @F.arrow_udf("string")
    def decode(id_lists: pa.Array) -> pa.Array:
        ids, offsets = flatten_lists(id_lists)
        lookup_ids = np.where((ids >= 0) & (ids < unknown_id), ids, unknown_id).astype(
            np.int32
        )
        texts = pc.binary_join(
            to_list_array(token_bytes.take(lookup_ids), offsets), b""
        )
        return pa.array(
            [text.decode(errors="replace") for text in texts.to_pylist()], pa.string()
        )

    return encoded.withColumn("text", decode("ids"))
