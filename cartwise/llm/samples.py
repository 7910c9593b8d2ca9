"""Size-limited sampling of labelled documents for classifier training."""

from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from cartwise.llm.frames import select_id_and_text, scratch_tables


class Sample(NamedTuple):
    """Full texts and their binary labels, in a deterministic pseudo-random order."""

    texts: pa.Array
    labels: np.ndarray


def select_binary_labels(labels: DataFrame, column: str) -> DataFrame:
    """Return ``doc_id`` and ``label`` for each id labelled 0 or 1, dropping ids with conflicting labels."""
    valid_labels = labels.select(
        F.col("doc_id").cast("long"), F.col(column).cast("int").alias("label")
    )
    valid_labels = valid_labels.filter(
        F.col("doc_id").isNotNull() & F.col("label").isin(0, 1)
    )
    labels_by_id = valid_labels.groupBy("doc_id").agg(
        F.min("label").alias("label"), F.max("label").alias("highest")
    )
    return labels_by_id.filter(F.col("label") == F.col("highest")).drop("highest")


def sample_labelled_documents(
    documents: DataFrame, labels: DataFrame, max_rows: int, max_bytes: int
) -> Sample:
    """Sample up to ``max_rows`` labelled documents, totalling at most ``max_bytes`` of text.

    ``labels`` is the output of :func:`select_binary_labels`. Documents are selected in order of hashed
    id, so the sample is independent of partitioning. Documents that exceed the remaining byte budget
    are skipped, never truncated. Duplicate ids resolve to the lexicographically smallest text.
    """
    sort_keys = F.xxhash64("doc_id"), F.col("doc_id")
    texts = select_id_and_text(documents)
    with scratch_tables(documents.sparkSession) as materialize:
        sampled_labels = (
            labels.join(texts.select("doc_id"), "doc_id", "semi")
            .orderBy(*sort_keys)
            .limit(max_rows)
        )
        candidates = texts.join(F.broadcast(materialize(sampled_labels)), "doc_id")
        candidates = materialize(
            candidates.groupBy("doc_id", "label").agg(F.min("text").alias("text"))
        )
        remaining_bytes, skipped_ids = max_bytes, []
        for doc_id, size in (
            candidates.select("doc_id", F.octet_length("text"))
            .orderBy(*sort_keys)
            .take(max_rows)
        ):
            if size <= remaining_bytes:
                remaining_bytes -= size
            else:
                skipped_ids.append(doc_id)
        skipped_df = documents.sparkSession.createDataFrame(
            pa.table({"doc_id": pa.array(skipped_ids, pa.int64())})
        )
        sample = (
            candidates.join(F.broadcast(skipped_df), "doc_id", "anti")
            .withColumn("order", sort_keys[0])
            .toArrow()
        )
    sample = sample.sort_by([("order", "ascending"), ("doc_id", "ascending")])
    return Sample(sample["text"].combine_chunks(), sample["label"].to_numpy())
