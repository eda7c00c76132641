"""Small hand-checked inputs covering the cleaning and fact-building rules.
All rows here are made up for the tests."""

from __future__ import annotations

import datetime as dt
import re

from pyspark.sql import functions as F

from aislewise.plans import baskets
from aislewise.plans.baskets import enrich_lines, kpi_aisle_orders, kpi_product_reorder
from aislewise.plans.sales import clean_sales, kpi_category_sales
from aislewise.sources import schemas as S
from aislewise.sources.tables import BasketTables

T0 = dt.datetime(2024, 1, 2, 2, 0, 0)
T1 = dt.datetime(2024, 1, 3, 2, 0, 0)


def sales_frame(spark, rows):
    return spark.createDataFrame(rows, S.SALES_RAW)


def test_sales_cleaning_rules(spark):
    raw = sales_frame(spark, [
        ("01-02-2023", "Toys", 100.0, 10.0, "Regular", 5.0, 2, T1),
        ("01-02-2023", " Toys ", 100.0, 10.0, "Regular ", 5.0, 2, T0),   # padding only: merges, keeps T0
        ("02-02-2023", "Toys", 50.0, None, "Premium", 5.0, 4, T0),       # NULL discount: NULL revenue
        ("03-02-2023", "Sports", 1.005, 0.0, "Regular", 1.0, 1, T0),     # rounds half up to 1.01
        ("04-02-2023", "Sports", None, 5.0, "Regular", 1.0, 3, T0),      # no price: dropped
        ("05-02-2023", "Sports", 20.0, 5.0, "Regular", 1.0, None, T0),   # no units: dropped
        ("31-02-2023", "Fashion", 10.0, 100.0, "Regular", 1.0, 7, T0),   # impossible date: NULL, kept
        ("06-02-2023", None, 8.0, 50.0, "Regular", 1.0, 1, T0),
        ("5-2-2023", "Fashion", 11.0, 0.0, "Regular", 1.0, 1, T0),       # unpadded: NULL date
        ("05-02-2023", "Toys\t", 1.0, 0.0, " Regular", 1.0, 1, T0), # tab and no-break space stay
        (None, None, None, None, None, None, None, T0),
    ])
    rows = clean_sales(raw).collect()
    assert len(rows) == 7
    clean = {(r.category, r.price): r for r in rows}
    toys = clean[("Toys", 100.0)]
    assert toys.ingested_at == T0 and toys.revenue == 180.0 and toys.order_date == dt.date(2023, 2, 1)
    assert clean[("Toys", 50.0)].revenue is None
    assert clean[("Sports", 1.005)].revenue == 1.01
    assert clean[("Fashion", 10.0)].order_date is None and clean[("Fashion", 11.0)].order_date is None
    assert clean[("Toys\t", 1.0)].segment == " Regular"
    kpi = {r.category: r for r in kpi_category_sales(clean_sales(raw)).collect()}
    assert kpi["Toys"].total_revenue == 180.0 and kpi["Toys"].units_sold == 6 and kpi["Toys"].avg_price == 75.0
    assert kpi[None].total_revenue == 4.0
    assert kpi["Sports"].total_revenue == 1.01
    assert kpi["Fashion"].units_sold == 8 and kpi["Fashion"].total_revenue == 11.0


def test_half_up_rate(spark):
    # 201 reorders in 400 lines is 0.5025, which rounds half up to 0.503.
    fact = spark.range(400).select(
        F.lit(1).cast("long").alias("product_id"), F.lit("Apple").alias("product_name"),
        (F.col("id") < 201).cast("int").alias("reordered"),
    )
    row = kpi_product_reorder(fact, minimum=10).first()
    assert row.times_ordered == 400 and row.reorder_rate == 0.503


def basket_tables(spark):
    departments = spark.createDataFrame([(1, "fresh"), (2, "unassigned")], S.DEPARTMENTS)
    aisles = spark.createDataFrame([(1, "fruit"), (2, "herbs")], S.AISLES)
    products = spark.createDataFrame([(10, "Apple", 1, 1), (11, "Basil", 2, 1), (12, "Mystery", 9, 2)], S.PRODUCTS)
    orders = spark.createDataFrame([
        (1, 7, "prior", 1, 0, 9, None, T0), (2, 7, "prior", 2, 3, 18, 4.0, T0), (3, 7, "train", 3, 5, 8, 2.0, T0),
    ], S.BASKET_ORDERS)
    lines = spark.createDataFrame([
        (1, 10, 1, 0, T0), (1, 10, 4, 1, T0), (1, 11, 2, 0, T0), (2, 10, 1, 1, T0), (2, 12, 2, None, T0),
        (2, 99, 3, 0, T0), (2, None, 4, 0, T0), (8, 10, 1, 1, T0),
    ], S.ORDER_LINES)
    return BasketTables(lines, orders, products, aisles, departments)


def test_fact_and_basket_kpis(spark):
    fact = enrich_lines(basket_tables(spark))
    rows = fact.collect()
    assert len(rows) == 6
    apple_first = [r for r in rows if r.order_id == 1 and r.product_id == 10]
    assert len(apple_first) == 1 and apple_first[0].reordered == 0
    mystery = [r for r in rows if r.product_id == 12][0]
    assert mystery.department == "unassigned" and mystery.aisle is None
    aisle = {(r.department, r.aisle): r for r in kpi_aisle_orders(fact).collect()}
    assert (aisle[("fresh", "fruit")].line_count, aisle[("fresh", "fruit")].order_count) == (2, 2)
    assert aisle[(None, None)].line_count == 1 and aisle[(None, None)].order_count == 1
    reorder = {r.product_id: r for r in kpi_product_reorder(fact, minimum=1).collect()}
    assert reorder[10].times_ordered == 2 and reorder[10].reorder_rate == 0.5
    assert reorder[12].reorder_rate is None
    assert reorder[None].times_ordered == 1
    assert kpi_product_reorder(fact).count() == 0


def test_repeated_keys_multiply_lines(spark):
    t = basket_tables(spark)
    doubled = BasketTables(t.lines, t.orders.unionByName(t.orders.filter("order_id = 1")),
                           t.products.unionByName(t.products.filter("product_id = 11")), t.aisles, t.departments)
    rows = enrich_lines(doubled).filter("order_id = 1").collect()
    # order 1 delivered twice doubles its two lines; Basil listed twice doubles again
    assert len(rows) == 2 * 1 + 2 * 2


def test_a_long_catalogue_leaves_lines_in_the_task_of_their_order(spark, monkeypatch):
    known = enrich_lines(basket_tables(spark)).collect()
    monkeypatch.setattr(baskets, "fits_broadcast", lambda rows: False)
    monkeypatch.setattr(baskets, "LINES_PER_TASK", 3)
    fact = enrich_lines(basket_tables(spark))
    assert sorted(fact.collect(), key=str) == sorted(known, key=str)
    plan = fact.groupBy("order_id").count()._jdf.queryExecution().executedPlan().toString()
    last_shuffle = re.search(r"Exchange .*", plan).group()
    assert "ShuffledHashJoin" in plan and "order_id" in last_shuffle and "REPARTITION_BY_NUM" in last_shuffle
