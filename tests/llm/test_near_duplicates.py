"""Test MinHash signatures, connected components and near-duplicate groups against brute-force results."""

import random

import numpy as np
import pyarrow as pa
import pytest
from pytest import approx

from cartwise.llm import jobs
from cartwise.llm.components import connected_components
from cartwise.llm.frames import stored
from cartwise.llm.minhash import (
    compute_lsh_buckets,
    build_shingle_sets,
    compute_signatures,
)
from cartwise.llm.near_duplicates import (
    drop_near_duplicates,
    find_near_duplicate_groups,
)
from tests.llm import brute_force
from tests.llm.texts import EDGE_CASE_TEXTS, documents, replace_words, generate_words


def collect_duplicate_groups(df):
    rows = df.collect()
    assert all(row.kept == (row.doc_id == row.component_id) for row in rows)
    return {row.doc_id: (row.n_shingles, row.component_id) for row in rows}


@pytest.mark.parametrize("shared", [2, 20, 2_000])
def test_signatures_estimate_jaccard_similarity_despite_empty_bins(shared):
    similarities = []
    for seed in range(40):
        words = generate_words(seed, 2 * shared)
        pair = [" ".join(words[: 3 * shared // 2]), " ".join(words[shared // 2 :])]
        shingle_sets = build_shingle_sets(pa.array(pair), 1)
        first, second = compute_signatures(shingle_sets, 240)
        assert set(first) <= set(shingle_sets[0])
        assert np.array_equal(first, compute_signatures(shingle_sets[:1], 240)[0])
        similarities.append(np.mean(first == second))
    assert np.mean(similarities) == approx(0.5, abs=0.02)


def test_connected_components_on_path_star_and_random_graphs(spark):
    rng = random.Random(0)
    path = random.Random(1).sample(range(-40, 40), 80)
    edges = [
        *zip(path, path[1:]),
        *((300, leaf) for leaf in range(200, 400)),
        (7, 7),
        (999, 999),
    ]
    edges += [(rng.randrange(500, 600), rng.randrange(500, 600)) for _ in range(70)]
    actual = dict(
        connected_components(
            spark.createDataFrame(edges, "a long, b long"), stored
        ).collect()
    )
    expected = brute_force.components({node for edge in edges for node in edge}, edges)
    assert actual == {node: group for node, group in expected.items() if node != group}


def test_corpus_groups_match_brute_force(spark, corpus_dir, corpus):
    assert collect_duplicate_groups(
        jobs.group_near_duplicates(spark, corpus_dir)
    ) == brute_force.near_duplicate_groups(corpus, 2)


def test_links_similar_bucket_members_when_none_match_the_centre(
    spark, nothing_is_small
):
    rng = random.Random(0)
    base = generate_words(0, 60)
    variants = [
        replace_words(base, rng.sample(range(24), rng.randint(3, 14)))
        for _ in range(150)
    ]
    texts = [" ".join(words) for words in variants]
    buckets = compute_lsh_buckets(
        build_shingle_sets(pa.array([" ".join(base[24:]), *texts]), 2), 1, 1
    ).ravel()
    texts = dict(
        enumerate(
            [" ".join(base[24:]), *np.array(texts)[buckets[1:] == buckets[0]].tolist()]
        )
    )
    expected = brute_force.near_duplicate_groups(texts, 2)
    group_sizes = np.bincount([group for _, group in expected.values()])
    assert (
        group_sizes[0] == 1
        and group_sizes.max() > 5
        and np.count_nonzero(group_sizes) > 5
    )

    options = {"shingle_words": 2, "bands": 1, "band_rows": 1, "tile_shingles": 4_000}
    assert (
        collect_duplicate_groups(
            find_near_duplicate_groups(documents(spark, texts.items()), **options)
        )
        == expected
    )


def test_groups_edge_cases_threshold_matches_transitive_chains_and_many_copies(spark):
    words = generate_words(1, 200)
    long_doc = generate_words(2, 90_000)
    cases = [
        words[:14],
        words[:12],
        words[50:64],
        words[50:61],
        long_doc,
        replace_words(long_doc, {5, 80_000}),
    ]
    cases += [words[100 + offset : 150 + offset] for offset in range(0, 40, 5)]
    texts = [
        *EDGE_CASE_TEXTS,
        *EDGE_CASE_TEXTS,
        "WORD\n",
        "Été",
        "été",
        *map(" ".join, cases),
        *["the same again"] * 300,
    ]
    texts = dict(enumerate(texts, -5))
    df = documents(spark, texts.items(), "kept", "digest", "node", "component_id")
    assert collect_duplicate_groups(
        find_near_duplicate_groups(df)
    ) == brute_force.near_duplicate_groups(texts, 5)


def test_deduplication_keeps_one_copy_and_all_null_id_rows(spark):
    rows = [
        (1, "a b"),
        (1, "a b"),
        (2, "A  b"),
        (None, "a b"),
        (None, "a b"),
        (3, "c"),
        (3, "d"),
        (4, "d"),
        (5, None),
    ]
    deduplicated_df = drop_near_duplicates(
        documents(spark, rows, "row", "count").select("row", "text", "doc_id", "count")
    )
    assert deduplicated_df.columns == ["row", "text", "doc_id", "count"]
    expected = [(1, "a b"), (3, "c"), (3, "d"), (5, None), (None, "a b"), (None, "a b")]
    assert (
        sorted(((row.doc_id, row.text) for row in deduplicated_df.collect()), key=str)
        == expected
    )


def test_texts_with_same_id_share_a_component_unless_blank(spark):
    rows = [(1, "a"), (3, "a"), (3, "b"), (4, "b"), (4, ""), (5, "")]
    groups_df = find_near_duplicate_groups(documents(spark, rows)).select(
        "doc_id", "component_id"
    )
    assert sorted(groups_df.collect()) == [
        (1, 1),
        (3, 1),
        (3, 1),
        (4, 1),
        (4, 4),
        (5, 5),
    ]


def test_empty_input_returns_no_groups(spark):
    assert find_near_duplicate_groups(documents(spark, [])).collect() == []
