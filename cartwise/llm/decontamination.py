"""Detect benchmark contamination in training documents using winnowing fingerprints.

Documents and benchmark items are fingerprinted with the minimum k-gram hash of each sliding window.
The sizes guarantee that any shared span of the target length contains a common fingerprint. The two
sides are joined on fingerprint, and each hit is extended word by word to verify the span length.
"""

from collections.abc import Iterator
from functools import partial

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from cartwise.llm.batches import rebatch_by_text_bytes, slice_texts_by_bytes
from cartwise.llm.frames import (
    broadcast_if_small,
    scratch_tables,
    stored,
    unique_column_name,
    use_small_arrow_batches,
    sanitize_text,
)
from cartwise.llm.lookups import join_lookup
from cartwise.llm.words import (
    NOT_ALPHANUMERIC,
    merge_spans,
    offsets_to_row_indices,
    split_words,
    winnow,
)

_ITEM_FINGERPRINT_SCHEMA = pa.schema(
    {
        "item_id": pa.string(),
        "span": pa.int32(),
        "print": pa.int64(),
        "before": pa.int32(),
        "words": pa.binary(),
    }
)
_OVERLAP_TYPE = pa.struct(
    {
        "n_words": pa.int64(),
        "n_hit": pa.int64(),
        "hit_spans": pa.list_(pa.struct({"start": pa.int64(), "end": pa.int64()})),
        "item_ids": pa.list_(pa.string()),
    }
)


def _get_winnowing_sizes(span_length: int) -> tuple[int, int]:
    """Return k-gram and window sizes that detect every shared span of ``span_length`` words."""
    window_size = max(span_length // 2, 1)
    return span_length - window_size + 1, window_size


def _fingerprint_items(
    span_words: int, batches: Iterator[pa.RecordBatch]
) -> Iterator[pa.RecordBatch]:
    """Yield benchmark item fingerprints, each with enough context words to verify any span containing it."""
    for batch in rebatch_by_text_bytes(batches):
        words = split_words(batch["text"], NOT_ALPHANUMERIC)
        rows = []
        for item_id, item_hashes in zip(
            batch["item_id"].to_pylist(), np.split(words.hashes, words.bounds[1:-1])
        ):
            span_length = min(span_words, max(len(item_hashes), 1))
            kgram_size, window_size = _get_winnowing_sizes(span_length)
            positions, fingerprints = winnow(
                item_hashes, np.array([0, len(item_hashes)]), kgram_size, window_size
            )
            for position, fingerprint in zip(
                positions.tolist(), fingerprints.view(np.int64).tolist()
            ):
                words_before = min(position, window_size - 1)
                context = item_hashes[
                    position - words_before : position + span_length
                ].tobytes()
                rows.append(
                    dict(
                        zip(
                            _ITEM_FINGERPRINT_SCHEMA.names,
                            (item_id, span_length, fingerprint, words_before, context),
                        )
                    )
                )
        yield pa.RecordBatch.from_pylist(rows, _ITEM_FINGERPRINT_SCHEMA)


def _fingerprint_documents(
    spans: list[int], batches: Iterator[pa.RecordBatch]
) -> Iterator[pa.RecordBatch]:
    for batch in rebatch_by_text_bytes(batches):
        words = split_words(batch["text"], NOT_ALPHANUMERIC)
        row_indices = offsets_to_row_indices(words.bounds)
        for span_length in spans:
            positions, fingerprints = winnow(
                words.hashes, words.bounds, *_get_winnowing_sizes(span_length)
            )
            yield pa.record_batch(
                {
                    "key": batch["key"].take(row_indices[positions]),
                    "place": (positions - words.bounds[row_indices[positions]]).astype(
                        np.int32
                    ),
                    "span": np.full(len(positions), span_length, np.int32),
                    "print": fingerprints.view(np.int64),
                }
            )


def _extend_hit(doc_hashes: np.ndarray, hit: dict) -> tuple[int, int]:
    """Extend a hit in both directions and return the word range where the document matches the item."""
    item_hashes = np.frombuffer(hit["words"], np.uint64)
    offset = hit["place"] - hit["before"]
    start = end = hit["place"]
    while (
        end < min(len(doc_hashes), offset + len(item_hashes))
        and doc_hashes[end] == item_hashes[end - offset]
    ):
        end += 1
    while (
        max(offset, 0) < start < end
        and doc_hashes[start - 1] == item_hashes[start - 1 - offset]
    ):
        start -= 1
    return start, end


def _compute_overlap(doc_hashes: np.ndarray, hits: list[dict]) -> tuple:
    spans, item_ids = [], set()
    for hit in hits:
        start, end = _extend_hit(doc_hashes, hit)
        if end - start >= hit["span"]:
            spans.append((start, end))
            item_ids.add(hit["item_id"])
    spans = merge_spans(spans)
    return (
        len(doc_hashes),
        sum(end - start for start, end in spans),
        spans,
        sorted(item_ids - {None}),
    )


def _compute_batch_overlaps(texts: pa.Array, hits: pa.Array) -> pa.Array:
    overlaps = []
    for batch_slice in slice_texts_by_bytes(texts):
        words = split_words(texts[batch_slice], NOT_ALPHANUMERIC)
        hashes_per_doc = np.split(words.hashes, words.bounds[1:-1])
        overlaps += [
            _compute_overlap(doc_hashes, doc_hits or [])
            for doc_hashes, doc_hits in zip(
                hashes_per_doc, hits[batch_slice].to_pylist()
            )
        ]
    return pa.array(overlaps, _OVERLAP_TYPE)


def with_contamination(
    documents: DataFrame,
    benchmark: DataFrame,
    span_words: int = 13,
    min_percent: int = 5,
) -> DataFrame:
    """Add columns measuring the overlap of each ``text`` with a ``benchmark`` of ``item_id`` and ``text``.

    Words are runs of ASCII letters, digits and non-ASCII characters, with A to Z lowercased. A word
    matches if it is part of ``span_words`` consecutive words shared with an item, or of a full match
    of a shorter item. The new columns are ``n_words``, ``n_hit``, ``hit_spans`` (zero-based,
    end-exclusive word positions), ``item_ids`` (sorted strings) and ``contaminated``, which is true
    when at least one word and at least ``min_percent`` percent of the words match.

    Null and empty texts have no words in either input. Items with a null ID still match but are
    omitted from ``item_ids``, and duplicate items are listed once. Each document row gets its own
    result, regardless of its ``doc_id``. An empty benchmark matches nothing, and empty ``documents``
    produce an empty result. Other columns pass through unless an output column has the same name.
    """
    spark = documents.sparkSession
    use_small_arrow_batches(spark)
    # Hits are verified against each row's own words, so join key collisions do not affect the result.
    row_key = F.xxhash64("doc_id", "text")
    with scratch_tables(spark) as materialize:
        items = benchmark.select(
            F.col("item_id").cast("string"), sanitize_text().alias("text")
        )
        schema = "item_id string, span int, print long, before int, words binary"
        item_fingerprints = materialize(
            items.mapInArrow(partial(_fingerprint_items, span_words), schema)
        )
        span_lengths = sorted(item_fingerprints.agg(F.collect_set("span")).first()[0])
        doc_fingerprints = documents.select(
            row_key.alias("key"), sanitize_text().alias("text")
        ).mapInArrow(
            partial(_fingerprint_documents, span_lengths),
            "key long, place int, span int, print long",
        )
        bytes_per_hit = 64 + 16 * span_words
        hits = stored(
            join_lookup(
                doc_fingerprints,
                item_fingerprints,
                ["print", "span"],
                spread_by=["key"],
                extra_bytes=F.lit(bytes_per_hit),
            )
            .groupBy("key")
            .agg(
                F.collect_set(
                    F.struct("place", "span", "item_id", "before", "words")
                ).alias("hits")
            )
        )

    temp_column = unique_column_name(documents, "overlap")
    hits = broadcast_if_small(hits, F.size("hits").cast("long") * bytes_per_hit).select(
        F.struct("*").alias(temp_column)
    )
    overlap_udf = F.arrow_udf(
        _compute_batch_overlaps,
        "n_words long, n_hit long, hit_spans array<struct<start: long, end: long>>, item_ids array<string>",
    )
    n_hit = F.col("n_hit")
    return (
        documents.join(hits, row_key == F.col(temp_column)["key"], "left")
        .withColumn(
            temp_column, overlap_udf(sanitize_text(), F.col(temp_column)["hits"])
        )
        .withColumns(
            {field.name: F.col(temp_column)[field.name] for field in _OVERLAP_TYPE}
        )
        .withColumn(
            "contaminated",
            (n_hit > 0) & (100 * n_hit >= min_percent * F.col("n_words")),
        )
        .drop(temp_column)
    )
