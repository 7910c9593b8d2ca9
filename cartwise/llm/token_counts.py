"""Count the tokens in full texts without returning the tokens themselves."""

import re
from collections.abc import Iterator
from pathlib import Path

import numpy as np
import pyarrow as pa
import sentencepiece
import tokenizers
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from cartwise.llm.batches import (
    BATCH_BYTES,
    sizes_to_offsets,
    slice_by_bytes,
    segment_sums,
)
from cartwise.llm.frames import use_small_arrow_batches, sanitize_text

# A single space between two letters or digits, which always marks the start of a new word.
_SAFE_SPLIT_PATTERN = re.compile(r"(?<=[^\W_]) (?=[^\W_])")
_WORD_BOUNDARY_MARKER = "▁"
_PROBE_TEXT = (
    "Counting 12 words, cut or uncut, gives the same number of the tokens in a text"
)


class _SentencePieceCounter:
    """Token counter for SentencePiece. The model prepends a space to each text, so splits drop their space."""

    swallowed = 1

    def __init__(self, model: bytes):
        self._processor = sentencepiece.SentencePieceProcessor(model_proto=model)

    def lengths(self, texts: list[str]) -> list[int]:
        return [len(ids) for ids in self._processor.encode(texts, num_threads=1)]

    def spans_words(self) -> bool:
        pieces = self._processor.id_to_piece(list(range(len(self._processor))))
        return any(
            _WORD_BOUNDARY_MARKER in piece.lstrip(_WORD_BOUNDARY_MARKER)
            for piece in pieces
        )


class _HuggingFaceCounter:
    """Token counter for Hugging Face ``tokenizers``. The space at a split stays with the next word."""

    swallowed = 0

    def __init__(self, model: bytes):
        self._tokenizer = tokenizers.Tokenizer.from_buffer(model)
        self._tokenizer.no_truncation()
        self._tokenizer.no_padding()

    def lengths(self, texts: list[str]) -> list[int]:
        return [
            len(ids)
            for ids in self._tokenizer.encode_batch_fast(
                texts, add_special_tokens=False
            )
        ]

    def spans_words(self) -> bool:
        vocab_ids = [[token_id] for token_id in range(self._tokenizer.get_vocab_size())]
        pieces = self._tokenizer.decode_batch(vocab_ids, skip_special_tokens=False)
        return any(re.search(r"[^\W_] ", piece) for piece in pieces)


_COUNTER_BY_SUFFIX = {".model": _SentencePieceCounter, ".json": _HuggingFaceCounter}


def split_safely(text: str, part_chars: int, swallowed: int) -> list[str]:
    """Split a text at the first safe space, if any, after every ``part_chars`` characters."""
    parts, start = [], 0
    while space := _SAFE_SPLIT_PATTERN.search(text, start + part_chars):
        parts.append(text[start : space.start()])
        start = space.start() + swallowed
    return [*parts, text[start:]]


def _can_split(counter: _SentencePieceCounter | _HuggingFaceCounter) -> bool:
    """Check that splitting preserves the probe text's token count and that no token spans a word boundary."""
    total_count, *part_counts = counter.lengths(
        [_PROBE_TEXT, *split_safely(_PROBE_TEXT, 1, counter.swallowed)]
    )
    return total_count == sum(part_counts) and not counter.spans_words()


def with_token_counts(
    documents: DataFrame,
    tokenizer_path: str,
    limit: int = 4096,
    part_chars: int = 1024,
    batch_bytes: int = BATCH_BYTES,
) -> DataFrame:
    """Add ``n_bytes``, ``n_tokens`` and ``over_limit`` (more than ``limit`` tokens) for ``text``.

    ``tokenizer_path`` is a SentencePiece ``.model`` or a ``tokenizers`` ``.json`` file on the driver.
    Counts match the tokenizer library's output without special tokens, truncation or padding.
    Texts longer than ``part_chars`` are split at word boundaries that cannot change the count. The
    parts are encoded in batches of ``batch_bytes``, so memory use does not scale with the longest text.
    Spans with no safe split point are encoded whole, as are all texts if the vocabulary has tokens
    that span words.

    Null and empty texts have 0 bytes and tokens. Rows are counted independently, including duplicates,
    and empty input gives empty output. Existing columns are preserved unless an output column has
    the same name.
    """
    path = Path(tokenizer_path)
    if path.suffix not in _COUNTER_BY_SUFFIX:
        raise ValueError(
            f"Unsupported tokenizer file {path.name}; use {' or '.join(_COUNTER_BY_SUFFIX)}"
        )
    if part_chars < 1:
        raise ValueError("part_chars must be positive")
    spark = documents.sparkSession
    use_small_arrow_batches(spark)
    counter_cls = _COUNTER_BY_SUFFIX[path.suffix]
    broadcast_model = spark.sparkContext.broadcast(path.read_bytes())
    can_split = _can_split(counter_cls(broadcast_model.value))

    @F.arrow_udf("long")
    def count_tokens(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        counter = counter_cls(broadcast_model.value)
        for texts in batches:
            parts_by_text = [
                (
                    split_safely(text, part_chars, counter.swallowed)
                    if can_split
                    else [text]
                )
                for text in texts.to_pylist()
            ]
            parts = [part for text_parts in parts_by_text for part in text_parts]
            lengths = np.zeros(len(parts), np.int64)
            for chunk in slice_by_bytes(
                [len(part.encode()) for part in parts], batch_bytes
            ):
                lengths[chunk] = counter.lengths(parts[chunk])
            yield pa.array(
                segment_sums(
                    lengths,
                    sizes_to_offsets([len(text_parts) for text_parts in parts_by_text]),
                )
            )

    counts = {
        "n_bytes": F.octet_length(sanitize_text()).cast("long"),
        "n_tokens": count_tokens(sanitize_text()),
    }
    return documents.withColumns(counts).withColumn(
        "over_limit", F.col("n_tokens") > limit
    )
