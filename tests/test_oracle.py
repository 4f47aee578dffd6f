"""Every job with reference SQL returns what the SQL returns, on several table sizes."""

from __future__ import annotations

import pytest

from pkgrisk.jobs import catalog as jc
from pkgrisk.jobs import evidence as je
from pkgrisk.jobs import scores as js
from pkgrisk.jobs import streams as jst
from pkgrisk.jobs import trials as jt
from pkgrisk.jobs.oracle import oracle_queries

from .compare import assert_same, duck
from .conftest import data_dir

JOBS = {}
for module in (jc, je, js, jst, jt):
    for name in dir(module):
        JOBS.setdefault(name, getattr(module, name))

SQL = oracle_queries()
SIZES = ["odd", "sf0.001", "sf0.01"]


@pytest.fixture(scope="module")
def connections():
    return {s: duck(data_dir(s)) for s in SIZES}


@pytest.mark.parametrize("size", SIZES)
@pytest.mark.parametrize("name", sorted(SQL))
def test_job_matches_sql(spark, connections, name, size):
    df = JOBS[name](spark, data_dir(size))
    assert_same(df, connections[size], SQL[name])
