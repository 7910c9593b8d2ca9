"""Test that sketches prune most words from passage search without missing a passage. All texts are synthetic."""

import random
from unittest.mock import patch

import numpy as np

from cartwise.llm import passages, sketches
from cartwise.llm.passages import MatchConfig, find_repeated_passages
from tests.llm.test_screening import generate_edited_pairs
from tests.llm.texts import documents, replace_words, generate_words


def test_materializes_words_only_for_candidate_documents(spark):
    line = generate_words("line", 14)
    passage = generate_words("passage", 100)
    fragments = [passage[start : start + 40] for start in (0, 20, 40, 60)]
    unrelated = [
        generate_words(f"before {i}", 120) + line + generate_words(f"after {i}", 120)
        for i in range(40)
    ]
    df = documents(
        spark,
        enumerate([*fragments, passage, replace_words(passage, {33, 66}), *unrelated]),
    )
    original_search = passages._searched_wave
    searched_ids = set()

    def search_spy(materialized_df, config):
        searched_ids.update(
            row.doc_id for row in materialized_df.select("doc_id").collect()
        )
        return original_search(materialized_df, config)

    with patch.object(passages, "_searched_wave", search_spy):
        actual = (
            find_repeated_passages(df)
            .select("doc_id", "source_id", "start", "end")
            .collect()
        )
    assert actual == [(5, 4, 0, 100)]
    assert {4, 5} <= searched_ids <= set(range(6))


def test_sketch_filter_has_no_false_negatives():
    rng = random.Random(0)
    table = np.zeros(1 << 16, np.uint64)
    for config in (MatchConfig(), MatchConfig(30, 0.7), MatchConfig(90, 0.9)):
        for passage, source in generate_edited_pairs(config):
            noise = np.frombuffer(
                rng.randbytes(20 * (4 * config.min_words + 4)), np.uint8
            )
            words = np.maximum(noise, 1).reshape(20, -1)
            rows = sorted(rng.sample(range(20), 2))
            for row, text in zip(rows, (source, passage)):
                words[row] = np.pad(
                    np.array(text) % 255 + 1, (0, words.shape[1] - len(text))
                )
            contexts = np.arange(20), np.ones(20, bool), words
            assert (
                sketches._find_last_candidate(config.least_shared(2), *contexts, table)
                == rows[1]
            )
            assert not table.any()
