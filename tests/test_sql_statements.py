"""Every job that has a DuckDB statement beside it returns the same rows as DuckDB."""

from __future__ import annotations

import pytest

from orderpulse.plans import dashboard, feed_jobs, layout_jobs
from tests.compare import assert_same

MODULES = [dashboard, feed_jobs, layout_jobs]


def _pairs():
    out = []
    for mod in MODULES:
        for name in dir(mod):
            const = f"{name.upper()}_SQL"
            if callable(getattr(mod, name)) and hasattr(mod, const):
                out.append(pytest.param(mod, name, id=name))
    return out


@pytest.mark.parametrize("mod,name", _pairs())
def test_job_matches_sql(spark, sf001, mod, name):
    assert_same(getattr(mod, name)(spark, sf001), sf001, getattr(mod, f"{name.upper()}_SQL"))


@pytest.mark.parametrize("mod,name", _pairs())
def test_job_matches_sql_on_odd_rows(spark, odd_dir, mod, name):
    assert_same(getattr(mod, name)(spark, odd_dir), odd_dir, getattr(mod, f"{name.upper()}_SQL"))
