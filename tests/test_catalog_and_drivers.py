"""Duplicate products, sales drivers, recommendations and edits of many copies."""

from __future__ import annotations

import math
import unicodedata

import numpy as np
from pyspark.sql import functions as F

from aislewise.operators.editing import delete_rows, update_rows
from aislewise.plans.baskets import fact_from
from aislewise.plans.catalog import merge_duplicate_products, merge_duplicate_products_query
from aislewise.plans.drivers import sales_drivers, sales_drivers_query
from aislewise.plans.sales import sales_clean_from
from aislewise.sources.tables import read_source


def _groups(rows):
    """product_id -> (smallest id, size) of groups of two or more ids, by plain search."""
    key = lambda x: " ".join(unicodedata.normalize("NFC", x).lower().split())
    names = {}
    for product, name in rows:
        if product is not None and name is not None and key(name):
            names.setdefault(key(name), set()).add(product)
    group = {}
    for ids in names.values():
        joined = set(ids).union(*(group.get(x, ()) for x in ids))
        group.update(dict.fromkeys(joined, joined))
    return {x: (min(ids), len(ids)) for x, ids in group.items() if len(ids) > 1}


def test_products_merge_by_name_whatever_its_form(spark, sf001):
    rows = [(1, "Crème  brûlée"), (2, unicodedata.normalize("NFD", " CRÈME BRÛLÉE　")), (2, "Custard"), (3, "custard"), (3, "custard"),
            (4, None), (5, None), (6, " "), (7, ""), (8, "Creme brulee"), (None, "custard"), (9, "Nuts 1 kg"), (10, "Nuts 2 kg")]
    found = merge_duplicate_products(spark.createDataFrame(rows, "product_id long, product_name string"))
    assert {r.product_id: (r.canonical_id, r.group_size) for r in found.collect()} == {1: (1, 3), 2: (1, 3), 3: (1, 3)}
    products = read_source(spark, sf001, "products").select("product_id", "product_name").collect()
    found = {r.product_id: (r.canonical_id, r.group_size) for r in merge_duplicate_products_query(spark, sf001).collect()}
    assert found == _groups(products) and found


def test_drivers_equal_a_direct_solution(spark, sf001):
    sales = sales_clean_from(spark, sf001).dropna(subset=["discount_pct", "marketing_spend"]).toPandas()
    for row in sales_drivers_query(spark, sf001).collect():
        own = sales[sales.category.isna() if row.category is None else sales.category == row.category]
        x = np.column_stack([np.ones(len(own)), own[["price", "discount_pct", "marketing_spend"]]]).astype(float)
        effects, *_ = np.linalg.lstsq(x, own.units.to_numpy(float), rcond=None)
        assert row.sale_count == len(own)
        if row.intercept is not None:
            rest, spread = own.units - x @ effects, own.units - own.units.mean()
            np.testing.assert_allclose(list(row)[2:], [*effects, 1 - (rest @ rest) / (spread @ spread)], rtol=1e-6, atol=1e-9)


def test_drivers_are_null_without_one_solution(spark):
    rows = [("constant", 5.0, float(k % 3), float(k), k % 4) for k in range(9)] + [("tied", float(k), 3.0 * k + 1, float(k * k), k) for k in range(9)]
    rows += [("few", float(k), float(k * k), float(k**3), k) for k in range(3)] + [("level", float(k), float(k * k), float(k**3), 7) for k in range(9)]
    found = {r.category: r for r in sales_drivers(spark.createDataFrame(rows, "category string, price double, discount_pct double, marketing_spend double, units int")).collect()}
    assert all(set(list(found[x])[2:]) == {None} for x in ("constant", "tied", "few"))
    assert found["level"].r_squared is None and math.isclose(found["level"].intercept, 7)


def test_edits_of_many_copies_number_none_of_them(spark):
    table = spark.range(20_000).select(F.lit(1).alias("x"), F.lit("copy").alias("y")).unionByName(spark.range(3).select(F.col("id").cast("int").alias("x"), F.lit(None).cast("string").alias("y")))
    target = F.struct(F.lit(1).alias("x"), F.lit("copy").alias("y")).alias("target")
    edits = spark.range(1, 5001).select(target, F.col("id").cast("int").alias("occurrence"), F.struct(F.col("id").cast("int").alias("x"), F.lit("new").alias("y")).alias("new_row"))
    changed = update_rows(table, edits)
    assert {r.y: r["count"] for r in changed.groupBy("y").count().collect()} == {"copy": 15_000, "new": 5000, None: 3}
    left = delete_rows(table, spark.range(1).select(target, F.lit(19_000).cast("long").alias("n")))
    assert {r.y: r["count"] for r in left.groupBy("y").count().collect()} == {"copy": 1000, None: 3}
    assert "Window" not in changed._jdf.queryExecution().toString() + left._jdf.queryExecution().toString()
