"""Keyless row edits, facets and profiles on small frames built here."""

from __future__ import annotations

import pytest
from pyspark.sql import functions as F

from aislewise.operators.editing import EditConflictError, delete_rows, update_rows
from aislewise.operators.facets import discover_facets, filter_facets
from aislewise.operators.profile import column_profile

SCHEMA = "x int, y string"
TARGET = "target struct<x:int,y:string>"


def frame(spark):
    return spark.createDataFrame([(1, "a"), (1, "a"), (1, "a"), (2, None), (2, None), (3, "c")], SCHEMA)


def test_update_one_of_identical_rows(spark):
    edits = spark.createDataFrame(
        [((1, "a"), 1, (10, "A")), ((1, "a"), 3, (11, None)), ((2, None), 2, (20, None)), ((3, "c"), 2, (30, "C"))],
        f"{TARGET}, occurrence int, new_row struct<x:int,y:string>",
    )
    out = sorted(update_rows(frame(spark), edits).collect(), key=repr)
    assert [tuple(r) for r in out] == sorted([(1, "a"), (10, "A"), (11, None), (2, None), (20, None), (3, "c")], key=lambda t: repr(tuple(t)))


def test_conflicting_edits_fail(spark):
    edits = spark.createDataFrame(
        [((1, "a"), 1, (10, "A")), ((1, "a"), 1, (12, "B"))], f"{TARGET}, occurrence int, new_row struct<x:int,y:string>"
    )
    with pytest.raises(EditConflictError):
        update_rows(frame(spark), edits)


def test_delete_some_copies(spark):
    targets = spark.createDataFrame([((1, "a"), 1), ((1, "a"), 1), ((2, None), 9), ((4, "z"), 1)], f"{TARGET}, n long")
    out = [tuple(r) for r in delete_rows(frame(spark), targets).collect()]
    assert sorted(out, key=repr) == sorted([(1, "a"), (3, "c")], key=repr)


def test_facets_count_every_row(spark):
    df = spark.createDataFrame(
        [("a", "x", 1), ("a", None, 2), ("B", "y", 3), ("b", "x", 4)] + [(f"v{i}", "x", i) for i in range(60)],
        "low string, tiny string, n int",
    )
    facets = discover_facets(df, max_distinct=5)
    assert {r.column_name for r in facets.collect()} == {"tiny"}
    assert facets.agg(F.sum("row_count")).first()[0] == df.count()
    assert {(r.value, r.row_count) for r in facets.collect()} == {("x", 62), (None, 1), ("y", 1)}


def test_filter_facets_null_and_empty_choices(spark):
    df = spark.createDataFrame([("a", "x"), ("a", None), ("b", "x"), ("a", "x")], "c1 string, c2 string")
    assert filter_facets(df, {"c1": ["a"], "c2": [None]}).count() == 1
    assert filter_facets(df, {"c1": ["a"], "c2": ["x"]}).count() == 2
    assert filter_facets(df, {"c1": []}).count() == 0
    assert filter_facets(df, {}).count() == 4


def test_profile_counts_nan_as_value(spark):
    df = spark.createDataFrame([(1.0, "b"), (float("nan"), None), (None, "a"), (1.0, "a")], "v double, s string")
    prof = {r.column_name: r for r in column_profile(df).collect()}
    assert prof["v"].nulls == 1 and prof["v"].distinct_values == 2 and prof["v"].rows == 4
    assert (prof["s"].min_value, prof["s"].max_value, prof["s"].position) == ("a", "b", 2)


def test_profile_writes_plain_numbers(spark):
    df = spark.createDataFrame([(0.0,), (12345678.9,), (0.00012,)], "v double")
    row = column_profile(df).first()
    assert (row.min_value, row.max_value) == ("0.0", "12345678.9")
    assert column_profile(df.filter("v > 0 AND v < 1")).first().min_value == "0.00012"
