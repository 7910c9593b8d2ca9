"""Document quality scoring using text statistics and a calibrated logistic regression on hashed n-grams."""

from collections.abc import Iterator
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from cartwise.llm.batches import sizes_to_offsets, segment_sums, slice_texts_by_bytes
from cartwise.llm.convnet import sigmoid
from cartwise.llm.frames import (
    unique_column_name,
    use_small_arrow_batches,
    sanitize_text,
)
from cartwise.llm.samples import select_binary_labels, sample_labelled_documents
from cartwise.llm.words import (
    HASH_STEP,
    Words,
    offsets_to_row_indices,
    split_words,
    window_hashes,
    window_starts,
)

SYMBOLS = b"#*$%&|<>"
REPEAT_WORDS = 5
WORD_ORDERS = (1, 2)
CHARACTER_ORDERS = (2, 3)
COUNT_COLUMNS = ("n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words")

_FEATURE_BITS = 18
_END_BUCKET, _REPEAT_BUCKET = 0, 1
_FOLDS = 4


class QualityModel(NamedTuple):
    """Feature weights and the Platt scaling coefficients that map a margin to the log-odds of good quality."""

    weights: np.ndarray
    slope: float
    intercept: float


def _split_and_flag_repeats(texts: pa.Array) -> tuple[Words, np.ndarray]:
    """Split texts into words and flag the words in any window that occurs more than once in the same text."""
    words = split_words(texts, fold_case=False)
    starts = window_starts(words.bounds, REPEAT_WORDS)
    salts = offsets_to_row_indices(words.bounds)[starts].astype(np.uint64) * HASH_STEP
    keys = window_hashes(words.hashes, REPEAT_WORDS)[starts] + salts
    _, inverse, counts = np.unique(keys, return_inverse=True, return_counts=True)
    is_repeated = np.zeros(len(words.hashes), bool)
    is_repeated[starts[counts[inverse] > 1, None] + np.arange(REPEAT_WORDS)] = True
    return words, is_repeated


def _extract_features(
    texts: pa.Array, words: Words, is_repeated: np.ndarray
) -> tuple[np.ndarray, ...]:
    """Return L2-normalised hashed n-gram features in CSR form: bucket indices, values and row offsets.

    Values are square roots of relative frequencies. An end-of-text marker and repeated words are also
    counted, because n-grams alone capture neither length nor repetition.
    """
    code_points = np.frombuffer(words.data.decode().encode("utf-32-le"), "<u4")
    ngram_specs = (
        (words.hashes, words.bounds, WORD_ORDERS),
        (
            code_points,
            sizes_to_offsets(pc.utf8_length(texts).to_numpy()),
            CHARACTER_ORDERS,
        ),
    )
    key_dtype = np.min_scalar_type(len(texts) << _FEATURE_BITS)
    row_keys = np.arange(len(texts) + 1, dtype=key_dtype) << _FEATURE_BITS
    keys = [
        row_keys[:-1] + _END_BUCKET,
        row_keys[offsets_to_row_indices(words.bounds)[is_repeated]] + _REPEAT_BUCKET,
    ]
    for tokens, offsets, orders in ngram_specs:
        token_row_keys = np.repeat(row_keys[:-1], np.diff(offsets))
        for order in orders:
            buckets = (
                window_hashes(tokens, order) >> np.uint64(64 - _FEATURE_BITS)
            ).astype(key_dtype)
            keys.append(
                (token_row_keys[: len(buckets)] | buckets)[
                    window_starts(offsets, order)
                ]
            )
    keys, counts = np.unique(np.concatenate(keys), return_counts=True)
    offsets = np.searchsorted(keys, row_keys)
    frequencies = counts / np.repeat(segment_sums(counts, offsets), np.diff(offsets))
    return (
        (keys % (1 << _FEATURE_BITS)).astype(np.int32),
        np.sqrt(frequencies, dtype=np.float32),
        offsets,
    )


def _fit_weights(
    features: list[tuple], labels: np.ndarray, row_order: np.ndarray, penalty: float
) -> np.ndarray:
    """Fit an L2-regularised logistic regression with AdaGrad, visiting rows in ``row_order``."""
    weights = np.zeros(1 << _FEATURE_BITS, np.float32)
    squared_gradient_sums = np.full(len(weights), 1e-2, np.float32)
    for row in row_order:
        buckets = features[row][0].astype(np.intp)
        values = features[row][1]
        active_weights = weights[buckets]
        gradient = (
            float(sigmoid(active_weights @ values) - labels[row]) * values
            + penalty * active_weights
        )
        squared_gradient_sums[buckets] = updated_sums = (
            squared_gradient_sums[buckets] + gradient * gradient
        )
        weights[buckets] = active_weights - gradient / np.sqrt(updated_sums)
    return weights


def fit_platt_scaling(margins: np.ndarray, labels: np.ndarray) -> tuple[float, float]:
    """Fit the slope and intercept that map margins to log-odds, using smoothed labels (Platt, 1999)."""
    n_positive = labels.sum()
    targets = np.where(
        labels == 1,
        (n_positive + 1) / (n_positive + 2),
        1 / (len(labels) - n_positive + 2),
    )
    inputs = np.column_stack([margins, np.ones(len(margins))])
    coefficients = np.zeros(2)
    for _ in range(50):
        probabilities = sigmoid(inputs @ coefficients)
        hessian = (
            inputs.T * probabilities * (1 - probabilities)
        ) @ inputs + 1e-3 * np.eye(2)
        coefficients -= np.linalg.solve(
            hessian, inputs.T @ (probabilities - targets) + 1e-3 * coefficients
        )
    return float(coefficients[0]), float(coefficients[1])


def train_quality_model(
    documents: DataFrame,
    labels: DataFrame,
    max_rows: int = 8_000,
    max_bytes: int = 32 << 20,
    epochs: int = 3,
    penalty: float = 1e-5,
    seed: int = 0,
) -> QualityModel:
    """Train the quality model on ``labels`` with columns ``doc_id`` and ``quality`` (1 means good).

    Training uses a random sample of at most ``max_rows`` whole documents and ``max_bytes`` of text.
    Weights are averaged over four cross-validation folds, and probabilities are calibrated on the
    out-of-fold margins. Null and conflicting labels are ignored. If fewer than two classes remain,
    the model predicts the sample's smoothed positive rate for every text.
    """
    texts, targets = sample_labelled_documents(
        documents, select_binary_labels(labels, "quality"), max_rows, max_bytes
    )
    weights = np.zeros(1 << _FEATURE_BITS, np.float32)
    margins = np.zeros(len(targets))
    if 0 < targets.sum() < len(targets):
        features = []
        for chunk in slice_texts_by_bytes(texts):
            buckets, values, offsets = _extract_features(
                texts[chunk], *_split_and_flag_repeats(texts[chunk])
            )
            features += zip(
                np.split(buckets, offsets[1:-1]), np.split(values, offsets[1:-1])
            )
        rng = np.random.default_rng(seed)
        folds = np.arange(len(features)) % _FOLDS
        for fold in range(_FOLDS):
            row_order = np.concatenate(
                [rng.permutation(np.flatnonzero(folds != fold)) for _ in range(epochs)]
            )
            fold_weights = _fit_weights(features, targets, row_order, penalty)
            margins[fold::_FOLDS] = [
                fold_weights[buckets] @ values
                for buckets, values in features[fold::_FOLDS]
            ]
            weights += fold_weights / _FOLDS
    return QualityModel(weights, *fit_platt_scaling(margins, targets))


def _counts(texts: pa.Array, words: Words, is_repeated: np.ndarray) -> list[np.ndarray]:
    """Compute the per-text statistics, in ``COUNT_COLUMNS`` order."""
    encoded_texts = texts.cast(pa.large_binary()).to_pylist()
    # Multi-byte characters only occur inside words, so subtracting these bytes gives the words' character count.
    continuation_bytes = pc.subtract(
        pc.binary_length(texts), pc.utf8_length(texts)
    ).to_numpy()
    lines_by_text = [
        [line for line in text.split(b"\n") if line.strip()] for text in encoded_texts
    ]
    return [
        np.diff(words.bounds),
        segment_sums(words.ends - words.starts, words.bounds) - continuation_bytes,
        np.array(
            [len(text) - len(text.translate(None, SYMBOLS)) for text in encoded_texts]
        ),
        np.array([len(lines) - len(set(lines)) for lines in lines_by_text]),
        segment_sums(is_repeated, words.bounds),
    ]


def with_quality(
    documents: DataFrame,
    model: QualityModel,
    min_words: int = 10,
    max_repeat_percent: int = 20,
    min_probability: float = 0.5,
) -> DataFrame:
    """Add text statistics, ``quality_probability`` and filter flags, computed over the full ``text``.

    Words are delimited by ASCII whitespace. ``n_words`` counts words and ``word_chars`` their code points.
    ``n_symbols`` counts ``SYMBOLS``, ``n_dup_lines`` counts non-blank lines that duplicate an earlier
    line, and ``n_repeat_words`` counts words in five-word windows that occur more than once.
    ``base_failed`` flags texts with fewer than ``min_words`` words or more than ``max_repeat_percent``
    repeated words. ``kept`` flags texts that pass both checks and score at least ``min_probability``.

    Null is treated as empty text, which has zero counts and fails. Rows are scored independently,
    including duplicates, and empty input gives empty output. Existing columns are preserved unless
    an output column has the same name.
    """
    use_small_arrow_batches(documents.sparkSession)
    metric_names = [*COUNT_COLUMNS, "quality_probability"]

    @F.arrow_udf(
        ", ".join(
            [*(f"{name} long" for name in COUNT_COLUMNS), "quality_probability double"]
        )
    )
    def compute_metrics(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        for texts in (
            batch[chunk] for batch in batches for chunk in slice_texts_by_bytes(batch)
        ):
            words, is_repeated = _split_and_flag_repeats(texts)
            buckets, values, offsets = _extract_features(texts, words, is_repeated)
            log_odds = (
                model.slope * segment_sums(model.weights[buckets] * values, offsets)
                + model.intercept
            )
            yield pa.StructArray.from_arrays(
                [*_counts(texts, words, is_repeated), sigmoid(log_odds)], metric_names
            )

    metrics_column = unique_column_name(documents, "measured")
    n_words = F.col("n_words")
    return (
        documents.withColumn(metrics_column, compute_metrics(sanitize_text()))
        .withColumns({name: F.col(metrics_column)[name] for name in metric_names})
        .withColumn(
            "base_failed",
            (n_words < min_words)
            | (100 * F.col("n_repeat_words") > max_repeat_percent * n_words),
        )
        .withColumn(
            "kept",
            ~F.col("base_failed") & (F.col("quality_probability") >= min_probability),
        )
        .drop(metrics_column)
    )
