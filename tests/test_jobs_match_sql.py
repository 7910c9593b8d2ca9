"""Check that every job with a reference SQL query returns the same rows as that query.

Each job runs on realistic tables, edge-case tables split into many tiny key ranges, and empty tables.
Physical plans must not contain Cartesian products, nested loop joins or Python UDFs.
"""

import re
from concurrent.futures import ThreadPoolExecutor
from importlib import import_module
from importlib.util import find_spec

import pytest

from cartwise.jobs import JOBS
from cartwise.operators.ranges import MIN_RANGE_ROWS_SETTING
from tests.helpers import assert_same_rows, get_physical_plan, run_sql

JOBS_REQUIRING_HOLDOUT = {"time_splits", "encode_features", "run_all_stages"}


def _get_reference_sql(job_name):
    module_name = f"{JOBS[job_name].__module__}_sql"
    return (
        getattr(import_module(module_name), job_name.upper(), None)
        if find_spec(module_name)
        else None
    )


JOBS_WITH_REFERENCE_SQL = [name for name in JOBS if _get_reference_sql(name)]


@pytest.fixture(scope="module")
def folders(shop_dir, awkward_dir, empty_dir):
    return {"shop": shop_dir, "awkward": awkward_dir, "empty": empty_dir}


@pytest.fixture(scope="module")
def results(request, spark, folders):
    """Run the selected cases in a thread pool, since a single case leaves most cores idle."""

    def run_job(name, tables):
        session = spark.newSession()
        if tables == "awkward":
            session.conf.set(MIN_RANGE_ROWS_SETTING, "2")
        df = JOBS[name](session, folders[tables])
        return df, df.toArrow()

    cases = [
        item.callspec.params
        for item in request.session.items
        if item.module is request.module
    ]
    pool = ThreadPoolExecutor(4)
    yield {
        (case["name"], case["tables"]): pool.submit(run_job, **case) for case in cases
    }
    pool.shutdown(cancel_futures=True)


@pytest.mark.parametrize("tables", ["shop", "awkward", "empty"])
@pytest.mark.parametrize("name", JOBS_WITH_REFERENCE_SQL)
def test_job_matches_reference_sql(results, folders, name, tables):
    future = results.pop((name, tables))
    if tables == "empty" and name in JOBS_REQUIRING_HOLDOUT:
        with pytest.raises(ValueError, match="sides are empty"):
            future.result()
    else:
        df, actual = future.result()
        assert_same_rows(actual, run_sql(folders[tables], _get_reference_sql(name)))
        assert not re.search(
            "CartesianProduct|NestedLoopJoin|EvalPython", get_physical_plan(df)
        )
