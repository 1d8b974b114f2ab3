"""Test that every plan with a SQL equivalent matches it on sample, edge-case and empty datasets."""

from __future__ import annotations

import inspect
from concurrent.futures import ThreadPoolExecutor

import pytest

from barloom.cli import REPORTS
from barloom.plans import sql, storage
from tests.support import assert_matches_sql

PLANS = REPORTS | dict(inspect.getmembers(storage, inspect.isfunction))


@pytest.fixture(scope="module")
def comparisons(request, spark, data_root, odd_dir, empty_dir):
    """Run the comparisons for this module's selected tests in a thread pool and yield their futures by plan name."""
    data_dirs = [str(data_root / "sf0.01"), odd_dir, empty_dir]
    names = [
        item.callspec.params["name"]
        for item in request.session.items
        if item.module is request.module
    ]
    pool = ThreadPoolExecutor(3)
    yield {
        name: pool.submit(
            assert_matches_sql, spark, PLANS[name], sql.load_statement(name), data_dirs
        )
        for name in names
    }
    pool.shutdown(cancel_futures=True)


@pytest.mark.parametrize(
    "name", sorted(name for name in PLANS if (sql.FOLDER / f"{name}.sql").exists())
)
def test_plan_matches_reference_sql(comparisons, name):
    comparisons[name].result()
