"""Test chaining, alignment and passage deduplication against brute-force results and known duplicates."""

import random
from collections import defaultdict
from unittest.mock import patch

import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from pytest import approx

from cartwise.llm import chaining, jobs
from cartwise.llm.frames import stored
from cartwise.llm.passages import MatchConfig, remove_passages, find_repeated_passages
from cartwise.llm.seeds import find_seed_matches
from tests.llm import brute_force
from tests.llm.texts import EDGE_CASE_TEXTS, documents, replace_words, generate_words
from tests.test_stored_inputs import event_log

many_examples = settings(max_examples=300)
PASSAGE = generate_words("passage", 120)
OTHER = generate_words("other", 70)
LONG = generate_words("long", 80_000)
FUZZY_PASSAGE = (
    replace_words(PASSAGE, {20, 95})[:45]
    + ["put", "in"]
    + PASSAGE[45:70]
    + replace_words(PASSAGE, {20, 95})[73:]
)
DOCS_WITH_DUPLICATES = [
    *enumerate(EDGE_CASE_TEXTS, 100),
    (1, generate_words(1, 30) + PASSAGE + generate_words(2, 40) + OTHER),
    (2, " ".join(["Kept before.", *PASSAGE]) + "\nKept  after. "),
    (3, generate_words(3, 20) + FUZZY_PASSAGE + generate_words(4, 20)),
    (4, generate_words(5, 20) + PASSAGE[:49] + generate_words(6, 20)),
    (5, generate_words(7, 20) + PASSAGE[30:80] + generate_words(8, 20)),
    (6, PASSAGE + generate_words(9, 40) + OTHER),
    (7, [word.replace("a", "A") for word in PASSAGE]),
    (8, generate_words(10, 60) * 3),
    (9, LONG),
    (10, ["start", *LONG[10:], "end"]),
    (11, ["twice", *OTHER]),
    (11, ["twice", *OTHER]),
    (12, ["a", *OTHER]),
    (12, ["b", *OTHER]),
    (None, PASSAGE),
]


@pytest.fixture(scope="module")
def cut(spark):
    df = documents(spark, DOCS_WITH_DUPLICATES, "found", "cut", "passages", "seed")
    rows_by_id = defaultdict(list)
    for row in (
        remove_passages(df, find_repeated_passages(df)).orderBy("text").collect()
    ):
        rows_by_id[row.doc_id].append(row)
    return rows_by_id


def covered(passages):
    return {pos for passage in passages for pos in range(passage.start, passage.end)}


@many_examples
@given(
    st.lists(st.integers(0, 3), max_size=80), st.lists(st.integers(0, 3), max_size=80)
)
def test_bit_parallel_edit_distance_matches_brute_force(first, second):
    assert chaining.edit_distance(first, second) == brute_force.edit_distance(
        first, second
    )


@many_examples
@given(
    st.lists(
        st.builds(
            chaining.SeedRun, st.integers(0, 99), st.integers(0, 99), st.integers(1, 20)
        ),
        max_size=25,
    )
)
def test_fenwick_sweep_finds_best_chain_ending_at_each_run(runs):
    runs, best_scores = sorted(runs), []
    for run in runs:
        gaps = [
            (
                run.start - r.start - r.length,
                run.source_start - r.source_start - r.length,
            )
            for r in runs
        ]
        gains = [
            score - 0.25 * sum(gap)
            for score, gap in zip(best_scores, gaps)
            if min(gap) >= 0
        ]
        best_scores.append(run.length + max([0, *gains]))
    assert [score for score, _ in chaining.score_chains(runs, 0.25)] == approx(
        best_scores
    )
    assert sorted(run for chain in chaining.chains(runs, 0.25) for run in chain) == runs


def test_removes_later_copy_and_records_its_source(cut):
    (row,) = cut[2]
    assert (row.text, row.n_removed_words, row.found, row.cut) == (
        "Kept before.\nKept  after. ",
        120,
        "own",
        "own",
    )
    assert row.passages == [(2, 122, 1, 30, 150, 1.0)]


def test_aligns_passage_with_substitutions_insertions_and_deletions(cut):
    assert cut[3][0].passages == [(20, 139, 1, 30, 150, approx(1 - 7 / 120))]


def generate_edited_copies():
    """Return synthetic ``(passage, copy)`` pairs with 10% to 20% of the words edited in each copy."""
    rng, pairs = random.Random(0), []
    for size in (50, 60, 100, 300):
        for step in (5, 6, 8, 10):
            passage = generate_words(f"every {step} of {size}", size)
            pairs.append((passage, replace_words(passage, range(2, size - 1, step))))
    for i in range(60):
        size = rng.choice([50, 60, 70])
        passage = generate_words(f"scattered {i}", size)
        copy = list(passage)
        for pos in sorted(
            rng.sample(range(3, size - 3), size // rng.choice([5, 7, 10])), reverse=True
        ):
            deletion = [[]] if len(copy) > 50 else []
            copy[pos : pos + 1] = rng.choice(
                [["changed"], ["added", passage[pos]], *deletion]
            )
        pairs.append((passage, copy))
    return pairs


def collect_deduplicated_texts(spark, texts):
    df = documents(spark, enumerate(texts))
    return [
        row.text
        for row in remove_passages(df, find_repeated_passages(df))
        .orderBy("doc_id")
        .collect()
    ]


def test_fully_removes_copies_with_up_to_20_percent_edits(spark):
    passages, copies = zip(*generate_edited_copies())
    dissimilar = replace_words(PASSAGE, range(1, 120, 4))
    originals = [" ".join(words) for words in (*passages, PASSAGE, dissimilar)]
    actual = collect_deduplicated_texts(
        spark, [*originals, *(["own", *copy, "words"] for copy in copies)]
    )
    assert actual == originals + ["own words"] * len(copies)


def test_finds_source_of_edited_copy_despite_earlier_partial_matches(
    spark, monkeypatch
):
    monkeypatch.setattr("cartwise.llm.passages._HOLDERS_PER_SHARE", 3, raising=False)
    rows = []
    for base_id, edit_positions in ((0, {33, 66}), (100, range(2, 100, 5))):
        passage = generate_words(f"in pieces {base_id}", 100)
        fragments = [passage[start : start + 40] for start in (0, 20, 40, 60)] * 5
        rows += [
            (base_id + n, fragment + generate_words(f"own {base_id + n}", 20))
            for n, fragment in enumerate(fragments)
        ]
        rows += [
            (base_id + 50, passage),
            (base_id + 51, replace_words(passage, edit_positions)),
        ]
    df = documents(spark, rows)
    modified_rows = (
        remove_passages(df, find_repeated_passages(df))
        .filter("n_removed_words > 0")
        .collect()
    )
    sources = {
        row.doc_id: (row.text, {passage.source_id for passage in row.passages})
        for row in modified_rows
    }
    assert sources == {51: ("", {50}), 151: ("", {150})}


def test_seed_length_is_derived_from_min_words_and_min_identity():
    assert [
        MatchConfig(50, identity).seed_words for identity in (0.7, 0.8, 0.9, 1)
    ] == [3, 4, 8, 50]


def test_minimum_passage_length_is_50_words(cut):
    assert (cut[4][0].n_removed_words, cut[5][0].n_removed_words) == (0, 50)


def test_preserves_unique_text_between_collinear_passages(cut):
    assert cut[6][0].text == " ".join(generate_words(9, 40))


def test_removes_full_document_and_very_long_copies(cut):
    assert (cut[7][0].text, cut[10][0].text) == ("", "start end")


def test_preserves_first_occurrences_intra_document_repeats_and_edge_cases(cut):
    assert [
        cut[100 + i][0].text for i in range(len(EDGE_CASE_TEXTS))
    ] == EDGE_CASE_TEXTS
    assert all(cut[doc_id][0].passages == [] for doc_id in (1, 8, 9, None))


def test_removal_applies_to_identical_rows_but_skips_second_text_with_same_id(cut):
    assert [row.text for row in cut[11] + cut[12]] == [
        "twice",
        "twice",
        "a",
        " ".join(["b", *OTHER]),
    ]


def test_finds_all_exact_repeats_in_texts_built_from_common_phrases(
    spark, nothing_is_small
):
    rng = random.Random(0)
    phrases = [generate_words(seed, rng.randint(3, 30)) for seed in range(7)]
    texts = [first + second for first in phrases for second in phrases]
    texts += [
        sum(rng.choices(phrases, k=rng.randint(2, 12)), []) for _ in range(300)
    ] + [phrases[0] * 30] * 2
    texts = {doc_id: " ".join(words) for doc_id, words in enumerate(texts)}
    passages_by_id = defaultdict(list)
    for passage in find_repeated_passages(documents(spark, texts.items())).collect():
        passages_by_id[passage.doc_id].append(passage)
        target = texts[passage.doc_id].split()[passage.start : passage.end]
        source = texts[passage.source_id].split()[
            passage.source_start : passage.source_end
        ]
        assert passage.source_id < passage.doc_id and len(target) >= 50
        assert (
            chaining.edit_distance(target, source)
            <= 0.2 * max(len(target), len(source)) + 1e-9
        )
    duplicate_positions = brute_force.find_duplicate_word_positions(texts)
    assert sum(map(bool, duplicate_positions.values())) > 100
    assert all(
        positions <= covered(passages_by_id[doc_id])
        for doc_id, positions in duplicate_positions.items()
    )


def test_removes_all_exact_repeats_from_corpus_and_preserves_unmatched_words(
    spark, corpus_dir, corpus
):
    rows = jobs.remove_repeated_passages(spark, corpus_dir).collect()
    duplicate_positions = brute_force.find_duplicate_word_positions(corpus)
    assert sorted(row.doc_id for row in rows) == sorted(corpus)
    for row in rows:
        removed, words = covered(row.passages), brute_force.words(
            corpus[row.doc_id], fold_case=False
        )
        assert duplicate_positions[
            row.doc_id
        ] <= removed and row.n_removed_words == len(removed)
        remaining_words = [word for pos, word in enumerate(words) if pos not in removed]
        assert brute_force.words(row.text, fold_case=False) == remaining_words


def test_empty_input_returns_no_passages(spark):
    assert (
        remove_passages(
            documents(spark, []), find_repeated_passages(documents(spark, []))
        ).collect()
        == []
    )


def test_unique_words_are_not_shuffled_as_individual_records(spark, tmp_path):
    df = documents(
        spark, [(doc_id, generate_words(doc_id, 2_000)) for doc_id in range(50)]
    )
    with event_log(spark, tmp_path) as events:
        assert find_repeated_passages(df).collect() == []
    shuffle_metrics = [
        event["Task Metrics"]["Shuffle Write Metrics"]
        for event in events
        if "Task Metrics" in event
    ]
    assert sum(task["Shuffle Records Written"] for task in shuffle_metrics) < 1_000
    assert sum(task["Shuffle Bytes Written"] for task in shuffle_metrics) < 12 * 100_000


def test_seeds_match_first_occurrence_within_and_across_blocks(spark):
    rng = random.Random(0)
    postings = defaultdict(list)
    ids = [2**63 - 1, *rng.sample(range(-500, 500), 60), -(2**63)]
    rows = [(doc_id, rng.choices("abcdefg", k=rng.randint(0, 90))) for doc_id in ids]
    for doc_id, words in sorted(rows):
        for pos in range(len(words) - 3):
            postings[tuple(words[pos : pos + 4])].append((doc_id, pos))
    expected = [
        (*hit, *hits[0])
        for hits in postings.values()
        if hits[0][0] != hits[-1][0]
        for hit in hits[1:]
    ]
    matches_df = find_seed_matches(documents(spark, rows).repartition(5), 4, 0, stored)
    actual = matches_df.select("doc_id", "place", "source_id", "source_place").collect()
    assert sorted(actual) == sorted(expected)


def test_two_waves_halve_peak_shuffle_size_without_changing_seed_matches(
    spark, tmp_path
):
    df = documents(
        spark,
        [(doc_id, generate_words(doc_id, 2_000) + PASSAGE) for doc_id in range(50)],
    )
    with event_log(spark, tmp_path) as events:
        matches = find_seed_matches(df, 4, 0, stored, waves=2).collect()
    bytes_by_stage = defaultdict(int)
    for task in (event for event in events if "Task Metrics" in event):
        bytes_by_stage[task["Stage ID"]] += task["Task Metrics"][
            "Shuffle Write Metrics"
        ]["Shuffle Bytes Written"]
    assert max(bytes_by_stage.values()) < 7 * 106_000
    assert len(matches) >= 49 * 117 and sorted(matches) == sorted(
        find_seed_matches(df, 4, 0, stored).collect()
    )


def test_finds_passages_across_multiple_waves(spark, monkeypatch):
    monkeypatch.setattr("cartwise.llm.passages._MIN_WAVE_BYTES", 1)
    fragments = [" ".join(PASSAGE[start : start + 40]) for start in (0, 20, 40, 60, 80)]
    actual = collect_deduplicated_texts(
        spark, [*fragments, PASSAGE, replace_words(PASSAGE, {33, 66, 99})]
    )
    assert actual == [*fragments, " ".join(PASSAGE), ""]


def test_alignment_exits_early_on_unrelated_words_around_common_line():
    comparisons = []

    class Word(int):
        __hash__ = int.__hash__

        def __eq__(self, other):
            comparisons.append(other)
            return int(self) == int(other)

    words, source = (
        list(
            map(
                Word,
                [*range(base, base + 60), *range(30), *range(base + 60, base + 120)],
            )
        )
        for base in (99, 900)
    )
    assert (
        MatchConfig().passage_around(
            chaining.Alignment(60, 90, 60, 90, 0), words, source
        )
        is None
    )
    assert len(comparisons) < 20


def test_early_exit_preserves_all_alignment_ends():
    rng, pairs = random.Random(0), []
    for _ in range(5_000):
        vocabulary = range(rng.choice([3, 10, 40, 1_000]))
        prefix, suffix, *middles = (
            rng.choices(vocabulary, k=rng.randint(0, max_len))
            for max_len in (3, 5, 30, 30)
        )
        pairs.append([prefix + middle + suffix for middle in middles])
    early_exit_results = [chaining._find_alignment_ends(*pair, 12) for pair in pairs]
    with patch.object(chaining, "_may_agree_again", lambda *_: True):
        assert [
            chaining._find_alignment_ends(*pair, 12) for pair in pairs
        ] == early_exit_results
