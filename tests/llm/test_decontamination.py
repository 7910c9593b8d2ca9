"""Test winnowing-based benchmark contamination detection against brute-force n-gram matching."""

import hashlib
import random

from cartwise.llm import jobs
from cartwise.llm.decontamination import with_contamination
from cartwise.sources.tables import read_table
from tests.llm import brute_force
from tests.llm.texts import EDGE_CASE_TEXTS, documents, generate_words

BENCHMARK_ITEM = generate_words("item", 40)


def benchmark(spark, items):
    return documents(spark, items, "print", "key").withColumnRenamed(
        "doc_id", "item_id"
    )


def test_corpus_contamination_matches_brute_force(spark, corpus_dir, corpus):
    expected = brute_force.compute_contamination(
        corpus, read_table(spark, corpus_dir, "benchmark").collect()
    )
    rows = jobs.find_contamination(spark, corpus_dir).collect()
    assert len(rows) == len(corpus) and any(row.contaminated for row in rows)
    for row in rows:
        n_words, n_hit, item_ids = expected[row.doc_id]
        digest = hashlib.sha256(",".join(item_ids).encode()).hexdigest()
        assert row[1:] == (
            n_words,
            n_hit,
            len(item_ids),
            digest,
            n_hit > 0 and 20 * n_hit >= n_words,
        )


def test_repetitive_texts_and_variable_length_items_match_brute_force(
    spark, nothing_is_small
):
    rng = random.Random(0)

    def generate_text(n_words):
        return "".join(
            rng.choice(["a", "A", "é"]) + rng.choice(" -\n_") for _ in range(n_words)
        )

    items = [(n, generate_text(n)) for n in range(3, 40)] + [
        (None, "x" * 3_000),
        (50, None),
        (51, "?!"),
    ]
    items += [(9, "Word"), (9, "Word")]
    texts = dict(
        enumerate(
            [
                *EDGE_CASE_TEXTS,
                *(generate_text(n) for n in range(120)),
                " ".join(generate_words(0, 90_000)),
            ]
        )
    )
    actual = (
        with_contamination(documents(spark, texts.items()), benchmark(spark, items))
        .drop("text")
        .collect()
    )
    assert {
        r.doc_id: (r.n_words, r.n_hit, r.item_ids) for r in actual
    } == brute_force.compute_contamination(texts, items)


def test_thirteen_word_and_five_percent_thresholds_are_inclusive(spark):
    rows = [
        (1, BENCHMARK_ITEM[:12]),
        (2, generate_words(2, 247) + BENCHMARK_ITEM[5:18]),
        (3, generate_words(3, 248) + BENCHMARK_ITEM[5:18]),
    ]
    rows += [
        (None, BENCHMARK_ITEM),
        (4, BENCHMARK_ITEM),
        (4, BENCHMARK_ITEM),
        (4, "clean"),
    ]
    docs_df = documents(spark, rows, "overlap", "hits", "key", "n_hit")
    actual = (
        with_contamination(docs_df, benchmark(spark, [(7, BENCHMARK_ITEM)]))
        .orderBy("doc_id", "n_hit")
        .collect()
    )
    assert {(row.overlap, row.hits, row.key) for row in actual} == {
        ("own", "own", "own")
    }
    full_match = ([(0, 40)], True)
    no_match = ([], False)
    expected = [
        full_match,
        no_match,
        ([(247, 260)], True),
        ([(248, 261)], False),
        no_match,
        full_match,
        full_match,
    ]
    assert [(row.hit_spans, row.contaminated) for row in actual] == expected


def test_handles_empty_documents_or_benchmark(spark):
    assert (
        with_contamination(
            documents(spark, []), benchmark(spark, [(1, BENCHMARK_ITEM)])
        ).collect()
        == []
    )
    (row,) = with_contamination(
        documents(spark, [(1, BENCHMARK_ITEM)]), benchmark(spark, [])
    ).collect()
    assert (row.n_words, row.n_hit, row.contaminated) == (40, 0, False)
