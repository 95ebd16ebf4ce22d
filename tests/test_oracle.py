"""Every query that SQL can state is compared with its DuckDB formulation.

The SQL files are independent of the Spark plans (they use ASOF joins, NOT
EXISTS and window functions where Spark uses conditional aggregates and
anti-joins), and run over the same tables: the regular sf0.01 set and the
small set with nulls, repeated rows and repeated keys.
"""

from __future__ import annotations

import os

import pytest

from fundlake.oracle import oracle_queries
from fundlake.plans import entrypoints

from compare import duck_rows, same_rows

SQL = oracle_queries()


@pytest.mark.parametrize("folder", ["sf0.01", "odd"])
@pytest.mark.parametrize("name", sorted(SQL))
def test_query_matches_sql(spark, name, folder):
    table_dir = os.path.join(os.environ["TEST_DATA_DIR"], folder)
    got = [tuple(r) for r in getattr(entrypoints, name)(spark, table_dir).collect()]
    want = duck_rows(table_dir, SQL[name])
    ok, why = same_rows(got, want)
    assert ok, f"{name} on {folder}: {why}"
