"""Every query that has reference SQL returns the same rows as that SQL.

Checked on the small scale folder and on the folder with odd rows (NULLs,
repeated rows and repeated keys).
"""

from __future__ import annotations

import pytest

from fleetlens.plans import feed_jobs, jobs, pipelines
from fleetlens.reference_sql import reference_sql
from tests.compare import check_query

SQL = reference_sql()


def query(name):
    return next(getattr(module, name) for module in (jobs, pipelines, feed_jobs) if hasattr(module, name))


@pytest.mark.parametrize("name", sorted(SQL))
def test_matches_reference_small(spark, sf_small, name):
    check_query(spark, query(name), SQL[name], sf_small)


@pytest.mark.parametrize("name", sorted(SQL))
def test_matches_reference_odd(spark, odd_dir, name):
    check_query(spark, query(name), SQL[name], odd_dir)
