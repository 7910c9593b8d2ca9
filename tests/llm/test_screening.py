"""Test that passage search cheaply prunes matches that cannot belong to a passage. All texts are synthetic."""

import random
from collections import Counter
from itertools import pairwise
from unittest.mock import patch

import numpy as np

from cartwise.llm import chaining, passages, screening
from cartwise.llm.frames import stored
from cartwise.llm.passages import MatchConfig, find_repeated_passages
from cartwise.llm.seeds import WORD_CODE_DTYPE, find_seed_matches
from tests.llm.texts import documents, generate_words
from tests.test_stored_inputs import event_log


def generate_edited_pairs(config):
    """Yield ``(passage, source)`` lists of word codes, with the maximum allowed edits applied to the source."""
    rng = random.Random(0)
    for _ in range(300):
        size = rng.randint(config.min_words, 99)
        vocabulary = range(rng.choice([2, 20, 10_000]))
        source = list(passage := rng.choices(vocabulary, k=size))
        edit_positions = rng.sample(
            range(1, size - 1), int(size * (1 - config.min_identity) + 1e-9)
        )
        for pos in sorted(edit_positions, reverse=True):
            source[pos : pos + 1] = rng.choice([[], [20_000], [20_000, source[pos]]])
        yield passage, source


def test_all_intact_seeds_in_passage_pass_density_filter():
    for config in (
        MatchConfig(),
        MatchConfig(30, 0.7),
        MatchConfig(50, 0.9),
        MatchConfig(20, 1),
    ):
        size = config.seed_words
        for passage, source in generate_edited_pairs(config):
            seeds = {tuple(source[pos : pos + size]) for pos in range(len(source))}
            intact = [
                pos
                for pos in range(len(passage) - size + 1)
                if tuple(passage[pos : pos + size]) in seeds
            ]
            assert config.dense(np.array(intact)).all()


def test_coincidental_phrase_matches_do_not_shuffle_document_words(spark, tmp_path):
    sources = [generate_words(f"source {i}", 1_500) for i in range(40)]
    texts = [
        sum(
            (
                source[60 * i :][:4] + generate_words(f"own {i} {n}", 8)
                for n, source in enumerate(sources)
            ),
            [],
        )
        for i in range(25)
    ]
    with event_log(spark, tmp_path) as events:
        assert (
            find_repeated_passages(
                documents(spark, enumerate(sources + texts))
            ).collect()
            == []
        )
    shuffle_metrics = [
        event["Task Metrics"]["Shuffle Write Metrics"]
        for event in events
        if "Task Metrics" in event
    ]
    assert sum(task["Shuffle Bytes Written"] for task in shuffle_metrics) < 13 * sum(
        map(len, sources + texts)
    )


def test_dead_end_runs_never_produce_passages():
    rng = random.Random(0)
    config = MatchConfig()
    outcome_counts = Counter()
    for _ in range(2_000):
        vocabulary, core = range(rng.choice([5, 40, 10_000])), list(
            range(rng.randint(4, 55))
        )
        prefix, suffix = (
            rng.choices(vocabulary, k=rng.choice([0, 2, 3, 45])) for _ in range(2)
        )
        gaps = [
            rng.choices(vocabulary, k=rng.choice([0, 1, 4, 12, 13, 30]))
            for _ in range(4)
        ]
        words, source = (
            prefix + gaps[i] + core + gaps[i + 2] + suffix for i in range(2)
        )
        run = chaining.SeedRun(len(prefix + gaps[0]), len(prefix + gaps[1]), 4)
        is_dead_end = chaining.is_dead_end(
            run, words, source, config.min_words, config.max_edits
        )
        assert not (
            is_dead_end and passages._find_chain_passages(config, [run], words, source)
        )
        outcome_counts[is_dead_end] += 1
    assert min(outcome_counts[True], outcome_counts[False]) > 200


def test_passage_source_passes_bigram_and_word_overlap_filters():
    for passage, source in generate_edited_pairs(MatchConfig()):
        hashes, source_hashes = (
            screening.hash_bigram_occurrences(np.array(words, WORD_CODE_DTYPE))
            for words in (passage, source)
        )
        assert (
            np.isin(source_hashes, hashes).sum()
            >= (Counter(pairwise(passage)) & Counter(pairwise(source))).total()
        )
        shared_mask = np.pad(np.isin(passage, source), 5)[None]
        assert all(
            screening.has_candidate_window(shared_mask, 5 + pos, 50, 0.8)
            for pos in (0, 25, len(passage) - 1)
        )


def test_short_single_word_runs_skip_pairwise_alignment():
    rows = []
    for doc_id in range(60):
        unique_words = range(1_000 * doc_id + 1, 1_000 * doc_id + 61)
        words = np.array(
            [*unique_words[:30], *[999] * (30 + doc_id % 20), *unique_words[30:]],
            WORD_CODE_DTYPE,
        )
        row = {
            "seed": 1,
            "share": 0,
            "doc_id": doc_id,
            "text_hash": 0,
            "offset": 0,
            "at": 30,
        }
        rows.append(row | {"words": words.tobytes(), "covered": bytes(len(words))})
    source_rows = [row | {"covered": None} for row in rows]
    with patch.object(chaining, "align", wraps=chaining.align) as align_spy:
        assert not list(
            passages._search_seed_contexts(MatchConfig(), source_rows + rows)
        )
    assert align_spy.call_count < len(rows)


def test_frequent_phrase_matches_are_not_shuffled_as_individual_records(
    spark, tmp_path
):
    phrase = generate_words("phrase", 10)
    df = documents(spark, [(1, phrase), (2, phrase * 2_000)])
    with event_log(spark, tmp_path) as events:
        matches_df = find_seed_matches(df, 4, 0, stored).select(
            "doc_id", "place", "source_id", "source_place"
        )
        assert sorted(matches_df.collect()) == [
            (2, pos, 1, pos % 10) for pos in range(20_000) if pos % 10 < 7
        ]
    shuffle_metrics = [
        event["Task Metrics"]["Shuffle Write Metrics"]
        for event in events
        if "Task Metrics" in event
    ]
    assert sum(task["Shuffle Records Written"] for task in shuffle_metrics) < 1_000


def test_long_single_word_run_is_compared_with_short_run_once():
    config, words = MatchConfig(), [7] * 500
    ((_, packed_runs, separate_chains),), source_requests = (
        passages._find_candidate_chains(
            config, ((pos, 1, 100, True) for pos in range(497))
        )
    )
    runs = [
        chaining.SeedRun(*run)
        for run in np.frombuffer(packed_runs, np.int32).reshape(-1, 3).tolist()
    ]
    assert (len(runs), source_requests) == (497, [(1, 0, 3)])
    assert (
        passages._get_entry_chains(
            config, runs, separate_chains, words, [*range(100, 200), *[7] * 4]
        )
        == []
    )
    assert (
        len(
            passages._get_entry_chains(
                config, runs, separate_chains, words, [*range(100, 200), *[7] * 40]
            )
        )
        == 497
    )


def test_pruning_single_word_runs_from_index_preserves_candidates():
    rng, rows = random.Random(0), []
    for doc_id in range(200):
        prefix, suffix = ([1_000 + doc_id] * rng.choice([0, 0, 30]) for _ in range(2))
        size = rng.randint(4, 70)
        words = np.array([*prefix, *[7] * size, *suffix], WORD_CODE_DTYPE).tobytes()
        rows.append(
            {
                "doc_id": doc_id,
                "at": len(prefix) + rng.choice([0, size - 4]),
                "words": words,
            }
        )
    pruned_index, full_index = (
        passages._SeedContextIndex(MatchConfig(), rows) for _ in range(2)
    )
    full_index._landmarks = np.arange(len(full_index._index))
    assert len(pruned_index._landmarks) < len(full_index._landmarks) / 4
    for row in rows:
        covered = np.zeros(len(row["words"]) // WORD_CODE_DTYPE.itemsize, bool)
        row["covered"] = covered.tobytes()
        assert (
            pruned_index._candidates(row, covered).tolist()
            == full_index._candidates(row, covered).tolist()
        )


def test_skips_candidate_lookup_for_documents_sharing_only_a_common_line():
    rng, rows = np.random.default_rng(0), []
    texts = rng.integers(1, 2**32 - 1, (600, 204), WORD_CODE_DTYPE)
    texts[:, 100:112] = texts[0, 100:112]
    texts[599, 100:170] = texts[300, 100:170]
    for doc_id, words in enumerate(texts):
        row = {
            "seed": 1,
            "share": 0,
            "doc_id": doc_id,
            "text_hash": 0,
            "offset": 0,
            "at": 100,
        }
        rows.append(row | {"words": words.tobytes(), "covered": bytes(len(words))})
    source_rows = [row | {"covered": None} for row in rows]
    find_candidates = passages._SeedContextIndex._candidates
    with patch.object(
        passages._SeedContextIndex,
        "_candidates",
        autospec=True,
        side_effect=find_candidates,
    ) as lookup_spy:
        actual = list(passages._search_seed_contexts(MatchConfig(), source_rows + rows))
    assert actual == [(599, 0, [(300, 100, 170, 100, 170, 1.0)])]
    assert {call.args[1]["doc_id"] for call in lookup_spy.call_args_list} == {599}


def test_batched_bigram_counts_match_per_context_counts():
    rng = np.random.default_rng(0)
    for width in (40, 255, 400):
        counter, sources = screening.SharedBigramCounter(width), rng.integers(
            0, 60, (150, width), np.uint16
        )
        for batch_size in (counter.AT_ONCE, 3):
            contexts = rng.integers(0, 60, (batch_size, width), np.uint16)
            expected = [
                np.isin(sources, context).sum(axis=1).tolist() for context in contexts
            ]
            assert counter.shared(contexts, sources).tolist() == expected


def test_vectorized_match_extension_agrees_with_per_run_alignment():
    rng = random.Random(0)
    config = MatchConfig()
    runs = []
    texts = []
    for _ in range(2_000):
        vocabulary, core = range(rng.choice([5, 40, 10_000])), list(
            range(rng.randint(4, 70))
        )
        prefix, suffix = (
            rng.choices(vocabulary, k=rng.choice([0, 2, 3, 45])) for _ in range(2)
        )
        gaps = [
            rng.choices(vocabulary, k=rng.choice([0, 1, 4, 12, 13, 30]))
            for _ in range(4)
        ]
        texts.append([prefix + gaps[i] + core + gaps[i + 2] + suffix for i in range(2)])
        runs.append(
            chaining.SeedRun(
                len(prefix + gaps[0]), len(prefix + gaps[1]), rng.randint(4, len(core))
            )
        )
    sides = [
        (np.concatenate(side), np.cumsum([0, *map(len, side)])) for side in zip(*texts)
    ]
    sides = [
        screening.Stretches(words, bounds[:-1], bounds[1:]) for words, bounds in sides
    ]
    limits = (config.min_words, config.max_edits)
    outcome_counts = Counter()
    extended_matches = screening.extend_exact_matches(
        *np.array(runs).T, *sides, *limits
    ).T.tolist()
    for run, pair, (start, end, is_closed) in zip(
        runs, texts, extended_matches, strict=True
    ):
        meets_min_length = end - start >= config.min_words
        assert (start, end) == chaining.extend_exact_match(run, *pair, config.min_words)
        assert chaining.is_dead_end(run, *pair, *limits) == (
            is_closed and not meets_min_length
        )
        if is_closed and meets_min_length:
            assert [
                passage[:2]
                for passage in passages._find_chain_passages(config, [run], *pair)
            ] == [(start, end)]
        outcome_counts[is_closed, meets_min_length] += 1
    assert len(outcome_counts) == 4 and min(outcome_counts.values()) > 50
