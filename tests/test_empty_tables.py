"""Every job runs on tables with the right schemas and no rows."""

import inspect
import os
import tempfile

import pytest

from weiscope.plans import jobs
from weiscope.schemas import TABLES

JOBS = sorted(
    name
    for name, fn in inspect.getmembers(jobs, inspect.isfunction)
    if not name.startswith("_") and fn.__module__ == jobs.__name__
)


@pytest.fixture(scope="module")
def empty_tables(spark):
    folder = os.path.join(tempfile.mkdtemp(prefix="empty-tables-"), "tables")
    for name, schema in TABLES.items():
        spark.createDataFrame([], schema).write.parquet(f"{folder}/{name}.parquet")
    return folder


@pytest.mark.parametrize("name", JOBS)
def test_job_on_empty_tables(spark, empty_tables, name):
    result = getattr(jobs, name)(spark, empty_tables)
    rows = result.collect()
    if name in ("fork_before_after_gas_price",):
        # One row per configured fork, with no means.
        assert all(r.avg_before is None and r.avg_after is None for r in rows)
    else:
        assert rows == []
