import os
from pathlib import Path

import pyarrow.parquet as pq
import pytest

from cartwise.llm.frames import BROADCAST_BYTES_SETTING
from cartwise.session import temporary_setting


@pytest.fixture(scope="session")
def corpus_dir():
    return str(Path(os.environ["TEST_DATA_DIR"]) / "sf0.01")


@pytest.fixture(scope="session")
def large_corpus_dir():
    return str(Path(os.environ["TEST_DATA_DIR"]) / "sf0.1")


@pytest.fixture(scope="session")
def corpus(corpus_dir):
    """Load the realistic test corpus as a mapping from document id to text."""
    return {
        row["doc_id"]: row["text"]
        for row in pq.read_table(f"{corpus_dir}/documents.parquet").to_pylist()
    }


@pytest.fixture
def nothing_is_small(spark):
    """Disable broadcast joins so every join exercises the large-table code path."""
    with (
        temporary_setting(spark, BROADCAST_BYTES_SETTING, "-1"),
        temporary_setting(spark, "spark.sql.autoBroadcastJoinThreshold", "-1"),
    ):
        yield
