"""Test the toxicity and quality classifiers on holdout data, and their components against brute force."""

import random
import zlib

import numpy as np
import pyarrow as pa
import pytest
from pyspark.sql import functions as F
from pytest import approx

from cartwise.llm import convnet, jobs, quality, toxicity
from cartwise.llm.samples import select_binary_labels, sample_labelled_documents
from cartwise.sources.tables import read_table
from tests.llm import brute_force
from tests.llm.texts import EDGE_CASE_TEXTS, documents, generate_words

VOCABULARY = generate_words("vocabulary", 300)
LABELS_SCHEMA = "doc_id long, quality int, toxic int"


def generate_text(seed, insults=0, n_words=60):
    """Generate synthetic text with ``insults`` occurrences of the placeholder toxic word ``grobnik``."""
    rng = random.Random(seed)
    words = rng.choices(VOCABULARY, k=n_words) + ["grobnik"] * insults
    return " ".join(rng.sample(words, len(words)))


@pytest.fixture(scope="module")
def network():
    labels = (np.arange(300) % 6 == 0).astype(np.int32)
    return convnet.fit(
        pa.array([generate_text(*row) for row in enumerate(labels.tolist())]),
        labels,
        4,
        0.05,
        0,
    )


def collect_holdout_rows(spark, result_df, data_dir):
    labels_df = read_table(spark, data_dir, "labels").where(jobs.is_held_out())
    return result_df.join(labels_df, "doc_id").toPandas()


def test_sample_is_bounded_untruncated_and_independent_of_partitioning(spark):
    docs_df = documents(
        spark,
        [(n, "x" * (5_000 if n % 10 == 0 else 10 + n % 2)) for n in range(100)] * 2,
    )
    labels_df = spark.createDataFrame(
        [(n, n % 2, None) for n in range(-50, 100)] + [(None, 1, 1)], LABELS_SCHEMA
    )
    first, second = (
        sample_labelled_documents(
            df, select_binary_labels(labels_df, "quality"), max_rows=40, max_bytes=1_000
        )
        for df in (docs_df, docs_df.repartition(3))
    )
    assert first.texts == second.texts and 30 <= len(first.texts) < 40
    assert first.texts.to_pylist() == ["x" * (10 + label) for label in first.labels]


def test_drops_null_invalid_and_conflicting_labels(spark):
    rows = [
        (1, 0, 1),
        (1, 0, 1),
        (2, 0, 0),
        (2, 0, 1),
        (3, 0, None),
        (4, 0, 7),
        (None, 0, 1),
    ]
    assert select_binary_labels(
        spark.createDataFrame(rows, LABELS_SCHEMA), "toxic"
    ).collect() == [(1, 1)]


def test_gradients_match_finite_differences(network):
    text = pa.array([generate_text("probe", insults=1)])
    index = convnet.build_embedding_index(network.buckets)
    gradients = convnet.compute_gradients(
        network, index[convnet.hash_words_to_buckets(text)[0]], 0
    )
    embedding_gradients = np.zeros_like(network.embeddings)
    np.add.at(embedding_gradients, gradients.buckets, gradients.embeddings)
    for layer in ("embeddings", "filters", "filter_bias", "output"):
        expected = (
            embedding_gradients if layer == "embeddings" else getattr(gradients, layer)
        )
        weight_index = np.abs(expected).argmax()
        losses = []
        for step in (-1e-3, 1e-3):
            weights = getattr(network, layer).copy()
            weights.flat[weight_index] += step
            losses.append(
                -np.log1p(
                    -convnet.predict(network._replace(**{layer: weights}), index, text)[
                        0
                    ]
                )
            )
        assert (losses[1] - losses[0]) / 2e-3 == approx(
            expected.flat[weight_index], rel=0.02
        )


def test_detects_toxic_word_at_any_position_without_affecting_adjacent_texts(network):
    index = convnet.build_embedding_index(network.buckets)
    words = generate_text("long", n_words=80_000).split()
    texts = [
        " ".join([*words[:position], "GROBNIK!", *words[position:]])
        for position in (0, 8_191, 80_000)
    ]
    texts += [" ".join(words), "grobnik", "", generate_text("clean")]
    scores = convnet.predict(network, index, pa.array(texts))
    assert (scores >= 0.5).tolist() == [True, True, True, False, True, False, False]
    assert scores == approx(
        [convnet.predict(network, index, pa.array([text]))[0] for text in texts]
    )


def test_calibrates_thresholds_per_language(spark):
    rows = [
        ("de", 0.105, 0),
        ("de", 0.305, 1),
        (None, 0.705, 0),
        (None, 1.0, 1),
        ("en", 0.1, 0),
        ("en", 0.9, 1),
    ] * 9
    scored_df = spark.createDataFrame(
        [*rows, ("es", 0.05, 1)], "lang string, score double, label int"
    )
    thresholds_df = toxicity.calibrate_thresholds(scored_df)
    assert dict(thresholds_df.collect()) == {
        "de": 0.3,
        None: 0.71,
        "en": 0.5,
        "es": 0.5,
    }
    new_scores_df = spark.createDataFrame(
        [("de", 0.3), (None, 0.6), ("fr", 0.5), ("en", 0.4)],
        "lang string, score double",
    )
    result_df = toxicity.apply_thresholds(new_scores_df, thresholds_df).select(
        "lang", "rejected"
    )
    assert dict(result_df.collect()) == {
        "de": True,
        None: False,
        "fr": True,
        "en": False,
    }


def test_toxicity_has_high_recall_and_low_false_positive_rate_on_holdout(
    spark, large_corpus_dir
):
    holdout = collect_holdout_rows(
        spark, jobs.score_toxicity(spark, large_corpus_dir), large_corpus_dir
    )
    assert holdout.held_out.all() and all(
        zlib.crc32(str(doc_id).encode()) % 5 == 0 for doc_id in holdout.doc_id
    )
    assert (holdout.predicted == (holdout.score >= 0.5)).all()
    assert holdout.rejected[holdout.toxic == 1].mean() > 0.85
    assert holdout.rejected[holdout.toxic == 0].mean() < 0.01


def test_scores_are_independent_of_holdout_labels_and_language(
    spark, corpus_dir, tmp_path
):
    flipped_label = F.when(jobs.is_held_out(), 1 - F.col("toxic")).otherwise(
        F.col("toxic")
    )
    overrides = {"labels": {"toxic": flipped_label}, "documents": {"lang": F.lit("xx")}}
    for name, columns in overrides.items():
        read_table(spark, corpus_dir, name).withColumns(columns).write.parquet(
            f"{tmp_path}/{name}.parquet"
        )
    before_df, after_df = (
        jobs.score_toxicity(spark, str(data_dir)) for data_dir in (corpus_dir, tmp_path)
    )
    assert dict(before_df.select("doc_id", "score").collect()) == dict(
        after_df.select("doc_id", "score").collect()
    )


def test_edge_case_rows_are_not_rejected_without_labels(spark):
    rows = [*enumerate(EDGE_CASE_TEXTS), (None, "a"), (0, None)]
    empty_labels_df = spark.createDataFrame([], LABELS_SCHEMA)
    docs_df = documents(spark, rows, "label", "calibrated", "score").withColumn(
        "lang", F.lit(None).cast("string")
    )
    scored_rows = toxicity.with_toxicity(docs_df, empty_labels_df).collect()
    assert len(scored_rows) == len(rows)
    assert all(
        0 <= row.score < 0.5 and not row.rejected and row.calibrated == "own"
        for row in scored_rows
    )
    assert (
        toxicity.with_toxicity(documents(spark, [], "lang"), empty_labels_df).collect()
        == []
    )


def test_quality_counts_match_brute_force(spark, corpus):
    at_limit = generate_words(1, 40) + generate_words(2, 5) * 2
    cases = [
        " ".join(words)
        for words in (
            at_limit,
            at_limit[1:],
            at_limit[:9],
            at_limit[:10],
            generate_words(3, 90_000),
        )
    ]
    rows = [
        *enumerate([*EDGE_CASE_TEXTS, *cases, "a\n a\na\r\na\n \n \nA #|é"]),
        (None, "x"),
        (3, "word"),
    ]
    docs_df = documents(spark, [*rows, *corpus.items()], "measured", "kept", "n_words")
    model = quality.train_quality_model(
        docs_df, spark.createDataFrame([], LABELS_SCHEMA)
    )
    scored_rows = quality.with_quality(docs_df, model).collect()
    assert len(scored_rows) == len(rows) + len(corpus)
    for row in scored_rows:
        counts = brute_force.quality_counts(row.text)
        failed = counts[0] < 10 or 100 * counts[-1] > 20 * counts[0]
        assert tuple(row[name] for name in quality.COUNT_COLUMNS) == counts
        assert (row.base_failed, row.kept, row.measured) == (failed, not failed, "own")
    assert quality.with_quality(documents(spark, []), model).collect() == []


def test_platt_scaling_recovers_true_log_odds():
    rng = np.random.default_rng(0)
    margins = rng.normal(size=50_000)
    labels = rng.random(len(margins)) < convnet.sigmoid(3 * margins - 1)
    assert quality.fit_platt_scaling(margins, labels) == approx((3, -1), abs=0.1)


def test_quality_predictions_are_accurate_and_calibrated_on_holdout(
    spark, large_corpus_dir
):
    holdout = collect_holdout_rows(
        spark, jobs.judge_quality(spark, large_corpus_dir), large_corpus_dir
    )
    assert ((holdout.quality_probability >= 0.5) == holdout.quality).mean() > 0.97
    assert holdout.quality_probability.mean() == approx(
        holdout.quality.mean(), abs=0.015
    )
    assert (
        holdout.kept == (~holdout.base_failed & (holdout.quality_probability >= 0.5))
    ).all()
