"""Estimates, quantiles and sampling checked against exact answers at sf0.01."""

from __future__ import annotations

import math

from pyspark.sql import functions as F

from aislewise.plans import basket_reports as br
from aislewise.plans import sales
from aislewise.plans.baskets import fact_from, kpi_aisle_orders, kpi_product_reorder
from aislewise.sources.tables import read_source


def test_distinct_estimates_within_bounds(spark, sf01):
    exact = {(r.department, r.aisle): r for r in kpi_aisle_orders(fact_from(spark, sf01)).collect()}
    est = br.approx_kpi_aisle_orders_query(spark, sf01).collect()
    assert len(est) == len(exact)
    close = 0
    for r in est:
        e = exact[(r.department, r.aisle)]
        assert r.line_count == e.line_count
        for got, want in ((r.order_count_est, e.order_count), (r.product_count_est, e.product_count)):
            assert (got == 0) == (want == 0)
            assert abs(got - want) <= 0.10 * want
            close += abs(got - want) <= 0.05 * want
    assert close >= 0.95 * 2 * len(est)


def test_user_estimates_within_bounds(spark, sf01):
    fact = fact_from(spark, sf01)
    exact = {r.department: r[1] for r in fact.groupBy("department").agg(F.countDistinct("user_id")).collect()}
    for r in br.approx_distinct_users_by_department_query(spark, sf01).collect():
        assert abs(r.users_est - exact[r.department]) <= 0.10 * exact[r.department]


def _rank_ok(values, v, p):
    """The value's rank range (ties span several ranks) comes within 1% of
    p*n; small groups are allowed one row, since ranks are whole numbers."""
    n = len(values)
    tol = max(1.0, 0.01 * n)
    below = sum(1 for x in values if x < v)
    upto = sum(1 for x in values if x <= v)
    return below - tol <= p * n <= upto + tol


def test_price_quantiles_rank_error(spark, sf01):
    clean = sales.sales_clean_from(spark, sf01).filter(F.col("price").isNotNull())
    groups = {}
    for r in clean.select("category", "price").collect():
        groups.setdefault(r.category, []).append(r.price)
    for r in sales.price_quantiles_by_category_query(spark, sf01).collect():
        values = groups[r.category]
        for p, v in ((0.5, r.p50), (0.9, r.p90), (0.99, r.p99)):
            assert v in values and _rank_ok(values, v, p)


def test_volume_quantiles_rank_error(spark, sf01):
    values = [r.times_ordered for r in kpi_product_reorder(fact_from(spark, sf01), 1).collect()]
    rows = br.product_volume_quantiles_query(spark, sf01).collect()
    assert [r.probability for r in rows] == [0.25, 0.5, 0.75, 0.9, 0.99]
    for r in rows:
        assert r.value in values and _rank_ok(values, r.value, r.probability)


def test_heavy_hitters(spark, sf01):
    lines = read_source(spark, sf01, "order_lines_prior").filter(F.col("product_id").isNotNull())
    total = lines.count()
    counts = {r.product_id: r[1] for r in lines.groupBy("product_id").count().collect()}
    got = {r.product_id: r.est_lines for r in br.heavy_hitter_products_query(spark, sf01).collect()}
    assert {p for p, c in counts.items() if c > 0.01 * total} <= set(got)
    assert all(counts[p] >= 0.009 * total and abs(got[p] - counts[p]) <= 0.001 * total for p in got)


def test_stratified_sample_is_repeatable_and_balanced(spark, sf01):
    fact = fact_from(spark, sf01)
    a = br.stratified_line_sample(fact, 0.05, seed=3)
    b = br.stratified_line_sample(fact, 0.05, seed=3)
    assert a.exceptAll(b).count() == 0 and b.exceptAll(a).count() == 0
    assert a.exceptAll(fact).count() == 0
    sizes = {r.department: r[1] for r in fact.groupBy("department").count().collect()}
    kept = {r.department: r[1] for r in a.groupBy("department").count().collect()}
    for dept, n in sizes.items():
        k = kept.get(dept, 0)
        assert abs(k - n * 0.05) <= 4 * math.sqrt(n * 0.05 * 0.95) + 1


def test_sample_reads_the_lines_once(spark):
    # 20 lines come 100 times each, in blocks of 16 copies, and 1000 lines once.
    orders = spark.range(3000).select(F.when(F.col("id") < 2000, F.col("id") % 20).otherwise(F.col("id")).alias("order_id"))
    sample = br.stratified_line_sample(orders, 0.5, block=16)
    assert "HashAggregate" not in sample._jdf.queryExecution().executedPlan().toString()
    kept = [r.order_id for r in sample.collect()]
    assert 880 < sum(x < 20 for x in kept) < 1120 and 420 < sum(x >= 2000 for x in kept) < 580
