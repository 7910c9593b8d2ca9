"""Document toxicity scoring using a convolutional classifier and per-language thresholds."""

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from cartwise.llm import convnet
from cartwise.llm.frames import (
    broadcast_if_small,
    stored,
    unique_column_name,
    use_small_arrow_batches,
    sanitize_text,
)
from cartwise.llm.samples import select_binary_labels, sample_labelled_documents

DEFAULT_THRESHOLD = 0.5
_THRESHOLD_STEPS = 100


def train_toxicity_model(
    documents: DataFrame,
    labels: DataFrame,
    max_rows: int = 8_000,
    max_bytes: int = 32 << 20,
    epochs: int = 3,
    learning_rate: float = 0.05,
    seed: int = 0,
) -> convnet.Network:
    """Train a text-only classifier on ``labels`` with columns ``doc_id`` and ``toxic``.

    Training uses a random sample of at most ``max_rows`` whole documents and ``max_bytes`` of text.
    Null and conflicting labels are ignored. With no labels, the model classifies every text as non-toxic.
    """
    texts, targets = sample_labelled_documents(
        documents, select_binary_labels(labels, "toxic"), max_rows, max_bytes
    )
    if not len(targets):
        texts = pa.array([""])
        targets = np.zeros(1, np.int32)
    return convnet.fit(texts, targets, epochs, learning_rate, seed)


def with_toxicity_scores(documents: DataFrame, network: convnet.Network) -> DataFrame:
    """Add a toxicity ``score`` from 0 to 1, computed over the full ``text``. Null is treated as empty text."""
    use_small_arrow_batches(documents.sparkSession)
    broadcast_weights = documents.sparkSession.sparkContext.broadcast(tuple(network))

    @F.arrow_udf("double")
    def score_toxicity(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        local_network = convnet.Network(*broadcast_weights.value)
        index = convnet.build_embedding_index(local_network.buckets)
        for texts in batches:
            yield pa.array(convnet.predict(local_network, index, texts))

    return documents.withColumn("score", score_toxicity(sanitize_text()))


def calibrate_thresholds(
    scored: DataFrame, false_negative_cost: float = 2.0, regularization: float = 10.0
) -> DataFrame:
    """Return the lowest-cost ``threshold`` for each ``lang``, given rows with ``score`` and ``label``.

    Thresholds range from 0.01 to 0.99 in steps of 0.01. A false positive costs 1 and a false negative
    costs ``false_negative_cost``. Distance from 0.5 is penalised by ``regularization`` per unit, so
    languages with few labels stay near the default. Ties go to the highest threshold. A null ``lang``
    is treated as a separate language.
    """
    score_bin = F.least(
        F.floor(F.col("score") * _THRESHOLD_STEPS), F.lit(_THRESHOLD_STEPS - 1)
    )
    counts = scored.groupBy("lang", score_bin.alias("step"), "label").count()
    candidates = counts.withColumn(
        "cut", F.explode(F.sequence(F.lit(1), F.lit(_THRESHOLD_STEPS - 1)))
    )
    error_cost = F.when(F.col("step") >= F.col("cut"), 1 - F.col("label")).otherwise(
        false_negative_cost * F.col("label")
    )
    costs = candidates.groupBy("lang", "cut").agg(
        F.sum(error_cost * F.col("count")).alias("cost")
    )
    distance = (
        F.abs(F.col("cut") - DEFAULT_THRESHOLD * _THRESHOLD_STEPS) / _THRESHOLD_STEPS
    )
    cost_window = Window.partitionBy("lang").orderBy(
        F.col("cost") + regularization * distance, F.desc("cut")
    )
    best = costs.withColumn("rank", F.row_number().over(cost_window)).filter(
        F.col("rank") == 1
    )
    return best.select("lang", (F.col("cut") / _THRESHOLD_STEPS).alias("threshold"))


def apply_thresholds(scored: DataFrame, thresholds: DataFrame) -> DataFrame:
    """Add each row's ``threshold`` (0.5 for an uncalibrated ``lang``) and a ``rejected`` flag."""
    struct_column = unique_column_name(scored, "calibrated")
    thresholds = broadcast_if_small(thresholds, F.octet_length("lang")).select(
        F.struct("*").alias(struct_column)
    )
    return (
        scored.join(
            thresholds, F.col("lang").eqNullSafe(F.col(struct_column)["lang"]), "left"
        )
        .withColumn(
            "threshold",
            F.coalesce(F.col(struct_column)["threshold"], F.lit(DEFAULT_THRESHOLD)),
        )
        .withColumn("rejected", F.col("score") >= F.col("threshold"))
        .drop(struct_column)
    )


def with_toxicity(
    documents: DataFrame, labels: DataFrame, **train_kwargs: float
) -> DataFrame:
    """Train a model, calibrate on all labelled documents, and add ``score``, ``threshold`` and ``rejected``.

    ``documents`` needs ``doc_id``, ``text`` and ``lang``. ``train_kwargs`` are passed to
    :func:`train_toxicity_model`. Scores depend only on the text, so duplicate rows get identical results
    and null ids are allowed. A score equal to the threshold is rejected. Empty input gives empty output.
    Existing columns are preserved unless an output column has the same name.
    """
    network = train_toxicity_model(documents, labels, **train_kwargs)
    valid_labels = broadcast_if_small(select_binary_labels(labels, "toxic"))
    labelled = documents.select("doc_id", "text", F.col("lang").cast("string")).join(
        valid_labels, "doc_id"
    )
    thresholds = stored(calibrate_thresholds(with_toxicity_scores(labelled, network)))
    return apply_thresholds(with_toxicity_scores(documents, network), thresholds)
