"""Test the corpus jobs: parity with the reference SQL, physical plans and the CLI."""

import pytest

from cartwise.llm import __main__ as command_line
from cartwise.llm import jobs_sql
from cartwise.llm.frames import BROADCAST_BYTES_SETTING, broadcast_if_small
from cartwise.llm.jobs import JOBS
from cartwise.session import temporary_setting
from cartwise.sources.tables import read_table
from tests.helpers import assert_same_rows, get_physical_plan, run_sql


@pytest.mark.parametrize("name", ["group_near_duplicates", "find_contamination"])
def test_cli_job_output_matches_reference_sql(
    spark, corpus_dir, tmp_path, monkeypatch, name
):
    monkeypatch.setattr(command_line, "build_session", lambda: spark)
    command_line.main([name, corpus_dir, str(tmp_path)])
    expected = run_sql(corpus_dir, getattr(jobs_sql, name.upper()))
    assert_same_rows(read_table(spark, str(tmp_path), name).toArrow(), expected)


def test_count_tokens_prunes_columns_and_evaluates_arrow_udf_once(spark, corpus_dir):
    plan = get_physical_plan(JOBS["count_tokens"](spark, corpus_dir))
    assert "ReadSchema: struct<doc_id:bigint,text:string>" in plan
    assert plan.count("EvalPython") == plan.count("ArrowEvalPython") == 1


@pytest.mark.parametrize(
    ("limit", "join"), [(205, "BroadcastHashJoin"), (204, "SortMergeJoin")]
)
def test_broadcasts_only_when_measured_size_is_within_threshold(
    spark, nothing_is_small, limit, join
):
    lookup_df = spark.range(10)
    with temporary_setting(spark, BROADCAST_BYTES_SETTING, str(limit)):
        assert join in get_physical_plan(
            spark.range(100).join(broadcast_if_small(lookup_df, lookup_df.id), "id")
        )
