"""Each query with SQL stating its result returns the same rows as that SQL run by DuckDB.

Run on the sf0.01 tables and on the small tables with nulls, repeated rows
and repeated keys. Queries whose SQL ends in an ORDER BY are compared in order.
"""

from __future__ import annotations

import os
import re

import pytest

from tillroll import jobs
from tillroll.plans.analytics_sql import ANALYTICS_SQL
from tillroll.plans.checks_sql import CHECKS_SQL
from tillroll.plans.load_sql import LOAD_SQL
from tillroll.plans.lookups_sql import LOOKUP_SQL
from tillroll.plans.reports_sql import REPORT_SQL

from rowcompare import assert_same_rows, duck

ALL_SQL = {**REPORT_SQL, **LOOKUP_SQL, **LOAD_SQL, **ANALYTICS_SQL, **CHECKS_SQL}



def _ordered(sql: str) -> bool:
    tail = sql.strip().rsplit(")", 1)[-1]
    return re.search(r"\bORDER\s+BY\b", tail, re.IGNORECASE) is not None


@pytest.mark.parametrize("tables", ["sf0.01", "odd"])
@pytest.mark.parametrize("name", sorted(ALL_SQL))
def test_query_matches_sql(spark, data_root, name, tables):
    source = os.path.join(data_root, tables)
    sql = ALL_SQL[name]
    got = getattr(jobs, name)(spark, source).collect()
    want = duck(source).execute(sql).fetchall()
    assert_same_rows([tuple(r) for r in got], want, ordered=_ordered(sql), places=6)
