"""Snapshot differences against the KPI computed twice by DuckDB, and the
landing-file audit against a line-by-line audit written with Python's csv
module."""

from __future__ import annotations

import csv
import re
from collections import Counter

from aislewise.plans import sales
from aislewise.plans.refresh import landing_file_audit
from aislewise.sources.landing import FILE_SPECS
from aislewise.sources.tables import read_source
from tests.conftest import duck

CUTOFF = "2024-06-01 00:00:00+00"


def test_snapshot_changes_is_the_multiset_difference(spark, sf01):
    raw = read_source(spark, sf01, "sales_records")
    got = Counter(tuple(r) for r in sales.snapshot_changes(raw, CUTOFF).collect())
    con = duck(sf01)
    new = Counter(tuple(r) for r in con.sql(sales.KPI_CATEGORY_SALES_SQL).fetchall())
    con.sql(f"CREATE OR REPLACE VIEW sales_records AS SELECT * FROM '{sf01}/sales_records.parquet' "
            f"WHERE ingested_at < TIMESTAMPTZ '{CUTOFF}'")
    old = Counter(tuple(r) for r in con.sql(sales.KPI_CATEGORY_SALES_SQL).fetchall())
    want = Counter({("removed", *k): v for k, v in (old - new).items()})
    want.update({("added", *k): v for k, v in (new - old).items()})
    assert got == want and sum(got.values()) > 0
    assert sales.snapshot_changes(raw, "2100-01-01 00:00:00+00").count() == 0


_INT = re.compile(r"^[+-]?[0-9]+$")
_DEC = re.compile(r"^[+-]?([0-9]+(\.[0-9]*)?|\.[0-9]+)([eE][+-]?[0-9]+)?$")


def _audit_file(kind: str, lines: list[str]) -> tuple:
    spec = FILE_SPECS.get(kind)
    clean = [ln.removeprefix("﻿").removesuffix("\r") for ln in lines]
    header_ok = spec is not None and clean[0] == spec.header
    crlf = all(ln.endswith("\r") for ln in lines)
    bad_shape = bad_value = 0
    for text in clean[1:]:
        if spec is None:
            bad_shape += 1
            continue
        fields = next(csv.reader([text], delimiter=spec.separator, quotechar='"', doublequote=True)) if text else [""]
        if len(fields) != spec.field_count:
            bad_shape += 1
            continue
        for (name, kind_of), value in zip(spec.fields, fields):
            if value == "" or kind_of == "string":
                continue
            pattern = _DEC if kind_of == "double" else _INT
            if not pattern.match(value):
                bad_value += 1
                break
    return len(lines) - 1, header_ok, crlf, bad_shape, bad_value


def test_landing_audit_matches_line_by_line_audit(spark, sf01):
    landing = read_source(spark, sf01, "landing_lines")
    files: dict[str, list[tuple[int, str]]] = {}
    for r in landing.collect():
        files.setdefault(r.path, []).append((r.line_number, r.line))
    got = {r.path: (r.data_lines, r.header_ok, r.crlf, r.bad_shape, r.bad_value)
           for r in landing_file_audit(landing).collect()}
    assert set(got) == set(files)
    for path, numbered in files.items():
        kind = re.search(r"(^|/)landing/([^/]+)/", path).group(2)
        want = _audit_file(kind, [line for _, line in sorted(numbered)])
        assert got[path] == want, path
