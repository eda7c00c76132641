"""Shopper reports against SQL and by their sums."""

import pytest
from pyspark.sql import functions as F

from aislewise.plans import shoppers
from aislewise.plans.basket_reports import department_orders_query
from tests.conftest import duck, duck_rows, spark_rows


@pytest.mark.parametrize("size", ["sf0.01", "odd"])
def test_replenishment_matches_sql(spark, data_root, size):
    folder = f"{data_root}/{size}"
    assert spark_rows(shoppers.replenishment_due_query(spark, folder)) == duck_rows(duck(folder), shoppers.REPLENISHMENT_DUE_SQL)


def test_segment_mix_adds_up(spark, sf01):
    mix = shoppers.segment_basket_mix_query(spark, sf01).toPandas()
    assert mix["segment"].nunique() >= 2
    assert mix.groupby("segment", dropna=False)["share"].sum().sub(1).abs().max() < 1e-9
    lines = {r.department: r.line_count for r in department_orders_query(spark, sf01).filter(F.col("line_count") > 0).collect()}
    assert mix.fillna({"department": "-"}).groupby("department")["line_count"].sum().to_dict() == {k or "-": v for k, v in lines.items()}


def test_segment_mix_stores_only_what_it_reads(spark, sf001, monkeypatch):
    stored, cut = [], shoppers.cut_lineage
    monkeypatch.setattr(shoppers, "cut_lineage", lambda df: (stored.append(df.columns), cut(df))[1])
    shoppers.segment_basket_mix_query(spark, sf001)
    assert {tuple(sorted(x)) for x in stored} == {("department", "order_id", "product_id", "reordered", "user_id")}
