"""Tests for job outputs, job chaining and the CLI."""

from collections import Counter

import pytest

from cartwise import cli
from cartwise.jobs import JOBS
from cartwise.operators.monitoring import LOGGED_INPUTS
from cartwise.operators.quality import reconcile, require_unique
from cartwise.plans import (
    evaluation_sql,
    features_sql,
    funnels_sql,
    ingest_sql,
    sessions_sql,
)
from cartwise.sources.csv_feeds import FEEDS
from cartwise.sources.store import TableStore
from cartwise.sources.tables import read_table
from tests.helpers import assert_same_rows, collect_by_key, records, run_sql

OUTPUTS = {
    "load_raw_tables": [
        f"{feed.name}_{kind}" for feed in FEEDS for kind in ("raw", "rejected")
    ],
    "clean_events": [
        "events_clean",
        "reports/event_row_counts",
        "reports/events_by_type",
    ],
    "sessionize_events": ["events_sessionized"],
    "build_sessions": ["sessions", "reports/session_overview"],
    "build_session_funnels": ["session_funnels", "reports/funnel_rates"],
    "build_category_tree": ["category_tree_clean", "reports/tree_shape"],
    "build_item_features": [
        "item_features",
        "exports/item_features_csv",
        "reports/property_cleaning",
        "reports/item_completeness",
    ],
    "export_session_extracts": [
        "sessions",
        "session_funnels",
        "exports/sessions_parquet",
        "exports/session_funnels_parquet",
        "reports/session_nulls",
        "reports/repeated_sessions",
    ],
    "evaluate_scores": ["exports/model_metrics_json", "exports/topk_metrics_csv"],
    "approx_distinct_visitors": ["visitor_sketches"],
}


@pytest.mark.parametrize("name", OUTPUTS)
def test_job_writes_expected_tables_exports_and_reports(
    spark, awkward_dir, tmp_path, name
):
    JOBS[name](spark, awkward_dir, str(tmp_path))
    output_paths = [
        str(marker.parent.parent.relative_to(tmp_path))
        for marker in tmp_path.rglob("_COMPLETE")
    ]
    assert sorted(output_paths) == sorted(OUTPUTS[name])


@pytest.mark.parametrize("tables", ["shop_dir", "awkward_dir", "empty_dir"])
def test_clean_events_assigns_unique_ids_and_reports_row_count(
    spark, request, tables, tmp_path
):
    input_dir = request.getfixturevalue(tables)
    clean_events = JOBS["clean_events"](spark, input_dir, str(tmp_path)).toArrow()
    assert_same_rows(
        clean_events.drop(["event_id"]),
        run_sql(input_dir, sessions_sql.CLEAN_EVENTS_WITHOUT_IDS),
    )
    assert len(clean_events["event_id"].drop_null().unique()) == clean_events.num_rows
    counts_df = TableStore(spark, str(tmp_path)).read(
        "reports/event_row_counts", "json"
    )
    assert (
        collect_by_key(counts_df, "table_name", "row_count")["events_clean"]
        == clean_events.num_rows
    )


def test_rejection_reason_counts_sum_to_rejected_line_total(spark, awkward_dir):
    rejected_counts = Counter()
    for row in JOBS["rejected_line_report"](spark, awkward_dir).collect():
        rejected_counts[row.feed] += row.lines
    loads = run_sql(awkward_dir, ingest_sql.LOAD_RAW_TABLES).to_pylist()
    assert rejected_counts == {load["feed"]: load["rejected"] for load in loads}


def test_downstream_jobs_read_upstream_outputs(spark, awkward_dir, tmp_path):
    clean_dir = str(tmp_path / "clean")
    derived_dir = str(tmp_path / "built")
    JOBS["clean_events"](spark, awkward_dir, clean_dir)
    for name in ("build_sessions", "build_session_funnels", "build_ml_features"):
        JOBS[name](spark, clean_dir, derived_dir)
    cases = [
        ("sessionize_events", clean_dir, sessions_sql.SESSIONIZE_EVENTS),
        ("session_overview", derived_dir, sessions_sql.SESSION_OVERVIEW),
        ("funnel_stage_counts", derived_dir, funnels_sql.FUNNEL_STAGE_COUNTS),
        ("behaviour_by_outcome", derived_dir, funnels_sql.BEHAVIOUR_BY_OUTCOME),
        ("prefix_features", derived_dir, features_sql.PREFIX_FEATURES),
    ]
    for name, input_dir, query in cases:
        assert_same_rows(
            JOBS[name](spark, input_dir).toArrow(), run_sql(awkward_dir, query)
        )


def test_stored_predictions_are_evaluated_with_their_features(
    spark, awkward_dir, tmp_path
):
    store = TableStore(spark, str(tmp_path))
    score_log_df = read_table(spark, awkward_dir, "score_log")
    store.replace("test_predictions", score_log_df.drop(*LOGGED_INPUTS))
    store.replace("ml_features", score_log_df.select("session_id", *LOGGED_INPUTS))
    analysis_df = JOBS["error_analysis"](spark, str(tmp_path))
    assert_same_rows(
        analysis_df.toArrow(), run_sql(awkward_dir, evaluation_sql.ERROR_ANALYSIS)
    )


def test_mismatched_extract_fails_reconciliation(spark):
    table_df, extract_df = (
        spark.createDataFrame([("events", n)], "metric string, value long")
        for n in (5, 4)
    )
    with pytest.raises(
        ValueError, match="extract has 4 for events, but the table has 5"
    ):
        reconcile(table_df, extract_df)


def test_duplicate_key_fails_uniqueness_check(spark):
    with pytest.raises(ValueError, match="items has 2 rows that repeat their id"):
        require_unique(spark.range(3).union(spark.range(2)), ["id"], "items")


def test_cli_lists_all_jobs(capsys):
    cli.main(["list"])
    listed_jobs = [
        line.split()[0]
        for line in capsys.readouterr().out.splitlines()
        if line.startswith(" ")
    ]
    assert listed_jobs == list(JOBS)


def test_cli_runs_job_with_options(spark, awkward_dir, tmp_path, monkeypatch):
    monkeypatch.setattr(cli, "build_session", lambda settings: spark)
    query = "query=SELECT total_events FROM sessions WHERE visitorid = :robot"
    option_args = ["--option", query, "--option", 'parameters={"robot": 7000}']
    export_args = ["--output-dir", str(tmp_path), "--export", "json"]
    cli.main(
        ["run", "parameterised_session_query", awkward_dir, *option_args, *export_args]
    )
    exported_df = TableStore(spark, str(tmp_path)).read(
        "exports/parameterised_session_query_json", "json"
    )
    assert records(exported_df) == [{"total_events": 300}]


def test_cli_reports_missing_table(spark, tmp_path, monkeypatch, capsys):
    monkeypatch.setattr(cli, "build_session", lambda settings: spark)
    with pytest.raises(SystemExit, match="1"):
        cli.main(["run", "funnel_kpi_lock", str(tmp_path)])
    assert "holds no complete events_raw" in capsys.readouterr().err


@pytest.mark.parametrize(
    "arguments", [["--option", "colour=red"], ["--option", "red"], ["--export", "csv"]]
)
def test_cli_rejects_invalid_arguments_before_starting_spark(arguments):
    with pytest.raises(SystemExit):
        cli.main(["run", "funnel_kpi_lock", "anywhere", *arguments])
