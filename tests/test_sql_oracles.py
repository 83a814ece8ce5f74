import os

import pytest

from sql_compare import duck, rows_of_spark, rows_of_sql
from tidemark.queries import medals, platform, reports, requests, stores
from tidemark.queries.medals_sql import ORACLES as MEDAL_SQL
from tidemark.queries.platform_sql import ORACLES as PLATFORM_SQL
from tidemark.queries.requests_sql import ORACLES as REQUEST_SQL
from tidemark.queries.stores_sql import ORACLES as STORE_SQL


def _query(name):
    for module in (requests, platform, medals, stores, reports):
        if hasattr(module, name):
            return getattr(module, name)
    raise KeyError(name)


CASES = [(name, _query(name), sql) for oracles in (REQUEST_SQL, PLATFORM_SQL, MEDAL_SQL, STORE_SQL)
         for name, sql in oracles.items()]


@pytest.fixture(scope="module")
def sf_dir(data_root):
    return os.path.join(data_root, "sf0.01")


@pytest.fixture(scope="module")
def con(sf_dir):
    return duck(sf_dir)


@pytest.mark.parametrize("name,query,sql", CASES, ids=[c[0] for c in CASES])
def test_query_equals_reference_sql(spark, sf_dir, con, name, query, sql):
    got = query(spark, sf_dir)
    expected = rows_of_sql(con, sql)
    assert rows_of_spark(got) == expected
