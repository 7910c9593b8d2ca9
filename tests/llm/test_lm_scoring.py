"""Test cross-entropy difference scores against pure-Python reference n-gram models."""

import random

import numpy as np
import pytest
from pyspark.sql import functions as F
from pytest import approx

from cartwise.llm import jobs
from cartwise.llm.lm_scoring import Smoothing, cross_entropy_difference
from cartwise.session import temporary_setting
from cartwise.sources.tables import read_table
from tests.llm import brute_force
from tests.llm.texts import EDGE_CASE_TEXTS, documents, generate_words

TEXTS = dict(
    enumerate(
        [
            *EDGE_CASE_TEXTS,
            "the cat sat",
            "The cat sat on the mat",
            "the cat sat",
            "a b the cat b a",
        ]
    )
)


def assert_entropies(scored_df, expected):
    actual = {row.doc_id: row for row in scored_df.collect()}
    assert actual.keys() == expected.keys()
    for doc_id, (target, background) in expected.items():
        assert actual[doc_id][2:] == approx((target, background, target - background))


@pytest.mark.parametrize("order", [1, 2, 3])
def test_scores_match_brute_force_across_blocks_and_shards(spark, order):
    smoothing = Smoothing(order, 0.3, 2.0)
    docs_df = documents(spark, TEXTS.items(), "block", "in_target", "score")
    in_target = F.when(F.col("doc_id") > 0, F.col("doc_id") % 2 == 1)
    scored_df = cross_entropy_difference(
        docs_df.repartition(5), in_target, smoothing, shard_tokens=100
    )
    target = {doc_id: text for doc_id, text in TEXTS.items() if doc_id % 2}
    assert_entropies(
        scored_df, brute_force.compute_cross_entropies(TEXTS, target, *smoothing)
    )


def test_separate_target_corpus_is_used_for_training_but_not_scored(spark, corpus):
    texts = {doc_id: corpus[doc_id] for doc_id in range(60)} | {
        60: " ".join(corpus.values())[:700_000]
    }
    target = {-doc_id: corpus[doc_id] for doc_id in range(100, 130)}
    input_dfs = documents(spark, texts.items()), documents(
        spark, target.items()
    ).select("text")
    scored_df = cross_entropy_difference(
        *input_dfs, block_tokens=1, shard_tokens=30_000
    )
    assert_entropies(
        scored_df, brute_force.compute_cross_entropies(texts, target, *Smoothing())
    )


def test_empty_target_gives_zero_scores_including_null_and_duplicate_ids(spark):
    rows = [(None, "a b"), (1, "a b"), (1, "a b"), (2, None)]
    scored_rows = cross_entropy_difference(
        documents(spark, rows), F.lit(False)
    ).collect()
    assert sorted((row.n_tokens, row.score) for row in scored_rows) == [
        (1, 0),
        (3, 0),
        (3, 0),
        (3, 0),
    ]


def test_empty_input_returns_no_scores(spark):
    assert cross_entropy_difference(documents(spark, []), F.lit(True)).collect() == []


def test_high_quality_documents_have_lower_leave_one_out_scores(
    spark, corpus_dir, corpus
):
    scored_df = jobs.score_by_language_models(spark, corpus_dir)
    assert scored_df.count() == len(corpus)
    rows = scored_df.join(read_table(spark, corpus_dir, "labels"), "doc_id").toPandas()
    high_quality_scores, low_quality_scores = (
        rows.score[rows.quality == quality].to_numpy() for quality in (1, 0)
    )
    assert np.less.outer(high_quality_scores, low_quality_scores).mean() > 0.8


@pytest.mark.parametrize("max_fan_out", [3, 6])
def test_multi_level_fan_out_does_not_change_scores(spark, max_fan_out):
    rng = random.Random(0)
    words = generate_words("relays", 50)
    rows = [(n, ["the", *rng.choices(words, k=rng.randrange(40))]) for n in range(100)]
    docs_df = documents(spark, [*rows, (100, None)])
    in_target = F.col("doc_id") % 4 == 0
    direct_df = cross_entropy_difference(docs_df, in_target)
    with temporary_setting(spark, "spark.sql.execution.arrow.maxRecordsPerBatch", "4"):
        multi_level_df = cross_entropy_difference(
            docs_df,
            in_target,
            block_tokens=50,
            shard_tokens=100,
            max_fan_out=max_fan_out,
        )
    assert sorted(multi_level_df.collect()) == sorted(direct_df.collect())
