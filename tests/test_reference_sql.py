"""Every job that has a reference SQL statement matches it on DuckDB.

Each job runs on the ``sf0.01`` tables and on the small tables with nulls,
repeated rows and repeated keys, and must give the same multiset of rows as
its statement over the same Parquet files.
"""

from __future__ import annotations

import importlib

import pytest

from eventlens.plans import reference_sql, reference_sql_names
from tests.oracle import assert_same_rows

PACKAGES = ("alerts", "payments", "weblog", "marketing", "text", "ingest", "operations")


def _job(name):
    for package in PACKAGES:
        module = importlib.import_module(f"eventlens.plans.{package}")
        if hasattr(module, name):
            return getattr(module, name)
    return None


JOBS = [name for name in reference_sql_names() if _job(name) is not None]


@pytest.mark.parametrize("name", JOBS)
@pytest.mark.parametrize("tables", ["sf001", "odd"])
def test_matches_reference_sql(spark, request, name, tables):
    folder = request.getfixturevalue(tables)
    assert_same_rows(_job(name)(spark, folder), folder, reference_sql(name))
