"""Results at the edges: long chains, columns that do not vary, empty facts,
other session time zones and the promised row order."""

from pyspark.sql import functions as F

from aislewise.functions import utc_date
from aislewise.operators.graph import connected_components
from aislewise.plans import baskets, sales
from aislewise.plans.basket_reports import hierarchy_rollup, volume_vs_reorder
from aislewise.session import cut_lineage


def test_components_of_a_long_chain(spark):
    chain = [*range(2, 3001), 1]
    edges = spark.createDataFrame(list(zip(chain, chain[1:])) + [(5000, 5000)], "src long, dst long")
    found = connected_components(edges).groupBy("component", "component_size").count().collect()
    assert {tuple(r) for r in found} == {(1, 3000, 3000), (5000, 1, 1)}


def test_size_estimates_do_not_grow_over_rounds(spark):
    table = spark.range(1000)
    for _ in range(4):
        table = cut_lineage(table.join(table.withColumnRenamed("id", "other"), F.col("id") == F.col("other")).select("id"))
    assert table.count() == 1000
    assert int(str(table._jdf.queryExecution().optimizedPlan().stats().sizeInBytes())) < 1_000_000


def test_correlation_without_variance_is_null(spark):
    kpi = spark.createDataFrame([(1, 20, 0.5), (2, 20, 0.25)], "product_id long, times_ordered long, reorder_rate double")
    assert [r.correlation for r in volume_vs_reorder(kpi).collect()] == [None]


def test_rollup_of_an_empty_fact_has_its_total(spark):
    fact = spark.createDataFrame([], "product_id long, department string, aisle string")
    assert [tuple(r) for r in hierarchy_rollup(fact).collect()] == [("total", None, None, 0, 1.0)]


def test_load_dates_are_utc_in_any_session(spark):
    zone = spark.conf.get("spark.sql.session.timeZone")
    try:
        spark.conf.set("spark.sql.session.timeZone", "America/New_York")
        row = spark.range(1).select(utc_date(F.timestamp_seconds(F.lit(1709258400))).cast("string")).first()
    finally:
        spark.conf.set("spark.sql.session.timeZone", zone)
    assert row[0] == "2024-03-01"


def test_kpis_come_in_descending_order(spark, sf001):
    for query, column in (
        (sales.kpi_category_sales_query, "total_revenue"), (baskets.kpi_aisle_orders_query, "line_count"), (baskets.kpi_product_reorder_query, "reorder_rate"),
    ):
        table = query(spark, sf001)
        column = column if column in table.columns else table.columns[-1]
        values = [r[column] for r in table.collect()]
        assert values == sorted(values, key=lambda x: (x is None, -(x or 0)))
