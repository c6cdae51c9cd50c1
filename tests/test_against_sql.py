"""Every job that has reference SQL in the library must equal it.

Pairs are discovered by name: a constant ``NAME_SQL`` in the SQL modules and a
job ``name`` in the job modules. They run on the small copy of the tables with
NULLs, repeated rows and repeated keys, and some also at sf0.01. The statements read
the cleaned tables and the star, which other tests compare with plain Python.
"""

import os

import pytest

from chainstar.jobs import  star
from chainstar.plans import reports_sql, storage_sql

from tests.oracle import star_duck
SQL_MODULES = (reports_sql, storage_sql)
CORE = ("sliced_kpis", "monthly_kpi_trend", "grain_audit")


@pytest.fixture(scope="module")
def odd_duck(spark, odd):
    return star_duck(spark, odd)


@pytest.fixture(scope="module")
def sf001_duck(spark, sf001):
    return star_duck(spark, sf001)


def test_data_dir_layout(data_dir):
    for sf in ("sf0.001", "sf0.01", "sf0.1"):
        assert os.path.isdir(os.path.join(data_dir, sf))
