"""Column profiles of delivered tables against DuckDB's counts."""

from __future__ import annotations

import os

import pytest

from aislewise.operators.profile import column_profile
from aislewise.sources.tables import read_source
from tests.conftest import duck


@pytest.mark.parametrize("table", ["sales_records", "products", "order_lines_prior"])
@pytest.mark.parametrize("folder", ["sf0.01", "odd"])
def test_profile_counts_match(spark, data_root, folder, table):
    base = os.path.join(data_root, folder)
    got = {r.column_name: r for r in column_profile(read_source(spark, base, table)).collect()}
    con = duck(base)
    for position, (name, kind, *_) in enumerate(con.sql(f"DESCRIBE {table}").fetchall(), start=1):
        kind = str(kind)
        rows, nulls, distinct = con.sql(
            f"SELECT count(*), count(*) - count({name}), count(DISTINCT {name}) FROM {table}"
        ).fetchall()[0]
        r = got[name]
        assert (r.position, r.rows, r.nulls, r.distinct_values) == (position, rows, nulls, distinct)
        if kind in ("BIGINT", "INTEGER", "VARCHAR"):
            lo, hi = con.sql(f"SELECT min({name})::VARCHAR, max({name})::VARCHAR FROM {table}").fetchall()[0]
            assert (r.min_value, r.max_value) == (lo, hi)
