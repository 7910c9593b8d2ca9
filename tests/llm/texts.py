"""Synthetic texts and DataFrame helpers for the corpus tests."""

import random

import pyarrow as pa
from pyspark.sql import functions as F

EDGE_CASE_TEXTS = [
    None,
    "",
    " \t\r\n\v\f ",
    "word",
    "  Two  spaces\n\n\nand lines \n",
    "Grüße, ÉTÉ été 日本語のテキスト 👩‍👩‍👧 a b a b \x00\x1f\x7f",
    "it's we'll 'd ''s <s> </s> <unk> <|endoftext|>▁ ▁x 12345 6.7",
    "x" * 3_000,
    "a b " * 700,
    "\n" * 999 + " " * 999,
]


def generate_words(seed, n_words):
    """Return a list of random words. Different seeds produce almost no overlap."""
    rng = random.Random(seed)
    return [
        "".join(rng.choices("abcdefghijklmnopqrstuvwxyzé", k=rng.randint(4, 9)))
        for _ in range(n_words)
    ]


def replace_words(words, positions):
    """Return a copy of ``words`` with placeholders substituted at the given positions."""
    return [
        f"edit{pos}" if pos in positions else word for pos, word in enumerate(words)
    ]


def documents(spark, rows, *extra_columns):
    """Build a DataFrame from ``(doc_id, text or words)`` rows, adding ``extra_columns`` to test name collisions."""
    rows = [
        (doc_id, " ".join(text) if isinstance(text, list) else text)
        for doc_id, text in rows
    ]
    table = pa.Table.from_struct_array(
        pa.array(rows, pa.struct({"doc_id": pa.int64(), "text": pa.string()}))
    )
    return (
        spark.createDataFrame(table)
        .coalesce(2)
        .withColumns({name: F.lit("own") for name in extra_columns})
    )
