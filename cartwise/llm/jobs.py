"""Corpus jobs, each applying one operator to a full table in a data directory."""

import hashlib
import os

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from cartwise.llm import bpe, quality
from cartwise.llm.batches import flatten_lists
from cartwise.llm.decontamination import with_contamination
from cartwise.llm.frames import broadcast_if_small, ensure_min_partitions
from cartwise.llm.lm_scoring import cross_entropy_difference
from cartwise.llm.main_text import with_main_text
from cartwise.llm.near_duplicates import find_near_duplicate_groups
from cartwise.llm.passages import remove_passages, find_repeated_passages
from cartwise.llm.samples import select_binary_labels
from cartwise.llm.token_counts import with_token_counts
from cartwise.llm.toxicity import DEFAULT_THRESHOLD, with_toxicity
from cartwise.sources.tables import read_table

COUNTING_TOKENIZER = "piece_bpe_32k.model"
ENCODING_TOKENIZER = "byte_bpe_50k.json"


def resolve_tokenizer_path(filename: str, tokenizer_dir: str | None = None) -> str:
    """Return the path of a vocabulary file in ``tokenizer_dir``, which defaults to ``$TOKENIZER_DIR``."""
    return os.path.join(tokenizer_dir or os.environ["TOKENIZER_DIR"], filename)


def is_held_out() -> Column:
    """Return a predicate for the 20% of ``doc_id`` values held out from classifier training."""
    return F.crc32(F.col("doc_id").cast("string")) % 5 == 0


def _read_documents(
    spark: SparkSession, data_dir: str, *extra_columns: str
) -> DataFrame:
    return ensure_min_partitions(
        read_table(spark, data_dir, "documents", ["doc_id", "text", *extra_columns])
    )


def _read_training_labels(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_table(spark, data_dir, "labels").filter(~is_held_out())


def _digest_ids(lists: pa.Array) -> pa.Array:
    token_ids, offsets = flatten_lists(lists)
    return pa.array(
        [
            hashlib.sha256(doc_token_ids).hexdigest()
            for doc_token_ids in np.split(token_ids.astype("<u4"), offsets[1:-1])
        ]
    )


def count_tokens(
    spark: SparkSession, data_dir: str, tokenizer_dir: str | None = None
) -> DataFrame:
    """Count each document's bytes and tokens, and flag documents exceeding a 4,096-token context window."""
    token_counts = with_token_counts(
        _read_documents(spark, data_dir),
        resolve_tokenizer_path(COUNTING_TOKENIZER, tokenizer_dir),
    )
    return token_counts.select("doc_id", "n_bytes", "n_tokens", "over_limit")


def score_by_language_models(spark: SparkSession, data_dir: str) -> DataFrame:
    """Score each document by cross-entropy difference.

    Lower scores indicate text closer to the documents labelled high quality than to the overall corpus.
    """
    labels = broadcast_if_small(
        select_binary_labels(read_table(spark, data_dir, "labels"), "quality")
    )
    return cross_entropy_difference(
        _read_documents(spark, data_dir).join(labels, "doc_id", "left"),
        F.col("label") == 1,
    )


def group_near_duplicates(spark: SparkSession, data_dir: str) -> DataFrame:
    """Group documents with word-bigram Jaccard similarity of at least 0.8, and flag the first of each group."""
    return find_near_duplicate_groups(_read_documents(spark, data_dir), shingle_words=2)


def encode_and_decode(
    spark: SparkSession, data_dir: str, tokenizer_dir: str | None = None
) -> DataFrame:
    """Encode and decode each document, returning digests for auditing token files."""
    path = resolve_tokenizer_path(ENCODING_TOKENIZER, tokenizer_dir)
    return bpe.with_decoded_text(
        bpe.encode_documents(_read_documents(spark, data_dir), path), path
    ).select(
        "doc_id",
        F.size("ids").cast("long").alias("n_tokens"),
        F.arrow_udf(_digest_ids, "string")("ids").alias("ids_sha256"),
        F.sha2("text", 256).alias("decoded_sha256"),
    )


def remove_repeated_passages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Remove and list passages of 50 or more words that already appear in an earlier document."""
    documents = _read_documents(spark, data_dir)
    return remove_passages(documents, find_repeated_passages(documents)).select(
        "doc_id", "n_removed_words", "passages", "text"
    )


def extract_main_text(spark: SparkSession, data_dir: str) -> DataFrame:
    """Extract the main article text from each web page."""
    pages = ensure_min_partitions(
        read_table(spark, data_dir, "pages", ["page_id", "url", "html"])
    )
    return with_main_text(pages).select(
        "page_id", "url", "text", F.length("text").cast("long").alias("n_chars")
    )


def score_toxicity(spark: SparkSession, data_dir: str) -> DataFrame:
    """Score each document for toxicity, and classify it at both the 0.5 and per-language thresholds."""
    scored_docs = with_toxicity(
        _read_documents(spark, data_dir, "lang"), _read_training_labels(spark, data_dir)
    )
    predicted_label = (F.col("score") >= DEFAULT_THRESHOLD).cast("int")
    return scored_docs.select(
        "doc_id",
        is_held_out().alias("held_out"),
        "score",
        predicted_label.alias("predicted"),
        "threshold",
        "rejected",
    )


def judge_quality(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute each document's word, symbol and repetition counts, quality probability and filter result."""
    documents = _read_documents(spark, data_dir)
    scored_docs = quality.with_quality(
        documents,
        quality.train_quality_model(documents, _read_training_labels(spark, data_dir)),
    )
    return scored_docs.select(
        "doc_id", *quality.COUNT_COLUMNS, "base_failed", "kept", "quality_probability"
    )


def find_contamination(spark: SparkSession, data_dir: str) -> DataFrame:
    """Measure each document's overlap with the benchmark, and summarize the matching items."""
    overlaps = with_contamination(
        _read_documents(spark, data_dir), read_table(spark, data_dir, "benchmark")
    )
    return overlaps.select(
        *("doc_id", "n_words", "n_hit"),
        F.size("item_ids").cast("long").alias("n_items"),
        F.sha2(F.array_join("item_ids", ","), 256).alias("items_sha256"),
        "contaminated",
    )


JOBS = {
    job.__name__: job
    for job in (
        count_tokens,
        score_by_language_models,
        group_near_duplicates,
        encode_and_decode,
        remove_repeated_passages,
        extract_main_text,
        score_toxicity,
        judge_quality,
        find_contamination,
    )
}
