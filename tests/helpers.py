"""Helpers for building test DataFrames and comparing results regardless of row order."""

import io
import math
from contextlib import redirect_stdout
from datetime import datetime, timedelta, timezone
from pathlib import Path

import duckdb
import numpy as np
import pyarrow as pa

from cartwise.operators.events import clean_events

START = datetime(2024, 1, 1, tzinfo=timezone.utc)
START_MS = int(START.timestamp() * 1000)
RAW_EVENTS_SCHEMA = (
    "event_ts_ms long, visitorid long, event string, itemid long, transactionid long,"
    " load_timestamp timestamp"
)


def at(seconds):
    """Return the timestamp ``seconds`` after 2024-01-01 00:00 UTC."""
    return START + timedelta(seconds=seconds)


def make_raw_event(visitor_id, event, seconds, loaded=None, item=None):
    """Build a raw clickstream row. The load time defaults to the event time."""
    loaded = seconds if loaded is None else loaded
    return START_MS + round(seconds * 1000), visitor_id, event, item, None, at(loaded)


def make_clean_events(spark, rows):
    """Build a cleaned events DataFrame from ``(visitor_id, event, seconds[, loaded])`` tuples."""
    raw_df = spark.createDataFrame(
        [make_raw_event(*row) for row in rows], RAW_EVENTS_SCHEMA
    )
    return clean_events(raw_df, keep=["load_timestamp"])


def records(df):
    """Collect a DataFrame as a list of dicts, with timestamps in UTC."""
    return df.toArrow().to_pylist()


def collect_by_key(df, key, value=None):
    """Collect rows, or just the ``value`` column, into a dict indexed by the unique ``key`` column."""
    rows = records(df)
    by_key = {row[key]: row if value is None else row[value] for row in rows}
    assert len(by_key) == len(rows), f"{key} is not unique"
    return by_key


def run_sql(data_dir, query):
    """Run a DuckDB query over the Parquet tables in ``data_dir`` and return an Arrow table."""
    with duckdb.connect() as conn:
        for path in Path(data_dir).glob("*.parquet"):
            conn.read_parquet(str(path)).create_view(path.stem)
        return pa.table(conn.sql(query))


def get_physical_plan(df, mode="simple"):
    """Return a DataFrame's physical plan as a string."""
    with redirect_stdout(io.StringIO()) as output:
        df.explain(mode)
    return output.getvalue()


def fit_newton_logistic(features, labels, loss_weight=0.05):
    """Fit class-balanced, L2-penalised logistic regression by Newton's method; return a predict function."""
    design = np.c_[features, np.ones(len(features))]
    weights = loss_weight * len(labels) / (2 * np.bincount(labels)[labels])
    penalty = np.diag([1.0] * features.shape[1] + [0.0])
    coefs = np.zeros(design.shape[1])
    for _ in range(30):
        probs = 1 / (1 + np.exp(-design @ coefs))
        gradient = penalty @ coefs + design.T @ (weights * (probs - labels))
        coefs -= np.linalg.solve(
            penalty + design.T * (weights * probs * (1 - probs)) @ design, gradient
        )
    return lambda rows: 1 / (1 + np.exp(-rows @ coefs[:-1] - coefs[-1]))


def _normalize_value(value):
    if isinstance(value, datetime) and value.tzinfo:
        return value.astimezone(timezone.utc).replace(tzinfo=None)
    return sorted(value) if isinstance(value, list) else value


def _sorted_rows(table):
    rows = [tuple(map(_normalize_value, row.values())) for row in table.to_pylist()]
    non_float_indices = [
        i
        for i, field in enumerate(table.schema)
        if not pa.types.is_floating(field.type)
    ]
    return sorted(rows, key=lambda row: repr([row[i] for i in non_float_indices]))


def _values_match(left, right):
    if isinstance(left, float) and right is not None:
        return math.isclose(left, right, rel_tol=1e-7, abs_tol=1e-10)
    return left == right


def assert_same_rows(actual, expected):
    """Assert that two Arrow tables have the same columns and rows, within floating-point tolerance."""
    assert actual.column_names == expected.column_names
    assert actual.num_rows == expected.num_rows
    for actual_row, expected_row in zip(
        _sorted_rows(actual), _sorted_rows(expected), strict=True
    ):
        assert all(
            map(_values_match, actual_row, expected_row)
        ), f"{actual.column_names}\n{actual_row}\n{expected_row}"
