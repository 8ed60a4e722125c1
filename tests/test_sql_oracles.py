"""Every job that ships a plain-SQL statement of its result matches it in DuckDB.

A job ``name(spark, data_dir)`` in the library may come with a constant
``NAME_SQL`` in the same module; both are run over the same tables and the
rows compared as multisets (money and doubles to 6 decimals), on the regular
tables and on the odd ones with nulls, repeated rows and repeated keys.
"""

from __future__ import annotations

import importlib
import pkgutil

import pytest

import tillbook.plans
import tillbook.sources
import tillbook.streaming
from tests.oracle import assert_same


def _pairs():
    out = []
    for pkg in (tillbook.plans, tillbook.sources, tillbook.streaming):
        for info in pkgutil.iter_modules(pkg.__path__):
            mod = importlib.import_module(f"{pkg.__name__}.{info.name}")
            for const in dir(mod):
                if const.endswith("_SQL") and const.isupper():
                    fn = getattr(mod, const[:-4].lower(), None)
                    if callable(fn):
                        out.append(pytest.param(fn, getattr(mod, const), id=f"{info.name}.{const[:-4].lower()}"))
    return out


PAIRS = _pairs()


@pytest.fixture(params=["sf001", "odd_dir"])
def data(request):
    return request.getfixturevalue(request.param)


@pytest.mark.parametrize("job, sql", PAIRS)
def test_job_matches_sql(spark, data, job, sql):
    assert_same(job(spark, data), data, sql)
