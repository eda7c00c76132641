"""Physical plans: no Python in the core jobs, partition pruning on the
partitioned orders table, and column pruning and filter pushdown into the
Parquet scans."""

from __future__ import annotations

import uuid

from pyspark.sql import functions as F
from aislewise.plans import basket_reports as br
from aislewise.plans import baskets, sales
from aislewise.session import scratch_dir
from aislewise.sources import schemas as S
from aislewise.sources.layers import LayerStore
from aislewise.sources.tables import read_source


def plan_of(df) -> str:
    return df._jdf.queryExecution().executedPlan().toString()


def test_core_jobs_run_without_python(spark, sf001):
    for df in (
        sales.kpi_category_sales(sales.sales_clean_from(spark, sf001)),
        baskets.kpi_aisle_orders(baskets.fact_from(spark, sf001)),
        baskets.kpi_product_reorder(baskets.fact_from(spark, sf001)),
        br.order_line_quarantine(*(read_source(spark, sf001, x) for x in ("order_lines_prior", "basket_orders", "products"))),
        br.stratified_line_sample_query(spark, sf001),
    ):
        plan = plan_of(df)
        assert "EvalPython" not in plan and "PythonUDF" not in plan


def test_eval_set_filter_prunes_partitions(spark, sf001):
    store = LayerStore(spark, scratch_dir(spark, "prune"), prefix=f"p_{uuid.uuid4().hex[:8]}")
    store.write(read_source(spark, sf001, "basket_orders"), "bronze", "orders", S.BASKET_ORDERS, ("eval_set",))
    df = store.read("bronze", "orders").filter(F.col("eval_set") == "train")
    plan = plan_of(df)
    assert "PartitionFilters: [isnotnull(eval_set" in plan and "(eval_set" in plan
    assert {r.eval_set for r in df.select("eval_set").distinct().collect()} == {"train"}


def test_scans_read_only_needed_columns(spark, sf001):
    plan = plan_of(sales.kpi_category_sales(sales.sales_clean_from(spark, sf001)))
    scan = [line for line in plan.splitlines() if "FileScan parquet" in line][0]
    assert "ReadSchema: struct<date_text:string,category:string,price:double,discount_pct:double," in scan
    plan = plan_of(br.order_time_heatmap_query(spark, sf001))
    scan = [line for line in plan.splitlines() if "FileScan parquet" in line][0]
    assert "ReadSchema: struct<order_id:bigint,order_dow:int,order_hour_of_day:int>" in scan


def test_filters_reach_the_scan(spark, sf001):
    df = read_source(spark, sf001, "sales_records").filter(F.col("segment") == "Loyalty")
    scan = [line for line in plan_of(df).splitlines() if "FileScan parquet" in line][0]
    assert "PushedFilters: [IsNotNull(segment), EqualTo(segment,Loyalty)]" in scan


def test_broadcast_only_below_checked_size(spark):
    from aislewise.operators.lookup import fits_broadcast, small_side

    small = spark.range(100).withColumn("name", F.lit("x" * 10))
    wide = spark.range(1000).withColumn("name", F.lit("x" * 1000))
    assert fits_broadcast(small) and not fits_broadcast(small, max_rows=99)
    assert not fits_broadcast(wide, max_bytes=100_000)
    # a side over the limit comes back unchanged, with no broadcast hint
    assert small_side(small, max_rows=10) is small
    assert small_side(small) is not small


def test_tasks_grow_in_number_with_the_lines(spark, sf001, monkeypatch):
    monkeypatch.setattr(baskets, "LINES_PER_TASK", 100)
    lines = read_source(spark, sf001, "order_lines_prior").select("order_id", "product_id", "add_to_cart_order", "reordered")
    fact = baskets.fact_from(spark, sf001)
    assert fact.rdd.getNumPartitions() >= lines.count() / 100
    # Repeats, orders and whatever is grouped by order share one shuffle of the lines.
    plan = plan_of(fact.groupBy("order_id", "aisle").count())
    assert plan.count("Exchange hashpartitioning(order_id") == 1


def test_distinct_counts_do_not_copy_the_lines(spark, sf001):
    fact = baskets.fact_from(spark, sf001)
    for report in (br.department_orders(fact), baskets.kpi_aisle_orders(fact)):
        assert "Expand" not in plan_of(report)
