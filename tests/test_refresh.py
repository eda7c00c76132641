"""Layer tables, the full refresh, the consistency gate and snapshots."""

from __future__ import annotations

import datetime as dt
import uuid

import pytest
from pyspark.sql import functions as F

from aislewise.plans import refresh
from aislewise.plans.baskets import fact_from, kpi_aisle_orders, kpi_product_reorder
from aislewise.plans.sales import kpi_category_sales, sales_clean_from
from aislewise.session import scratch_dir
from aislewise.sources import schemas as S
from aislewise.sources.files import move_into_place
from aislewise.sources.landing import LINES_HEADER, ORDERS_HEADER, PRODUCTS_HEADER, SALES_HEADER
from aislewise.sources.layers import LayerStore


def store(spark, name):
    return LayerStore(spark, scratch_dir(spark, name), prefix=f"t_{uuid.uuid4().hex[:8]}")


def test_full_refresh_twice_is_identical(spark, sf001):
    st = store(spark, "refresh-test")
    first = {(r.layer, r.table_name): r.rows for r in refresh.full_refresh(spark, sf001, st).collect()}
    gold = st.read("gold", "kpi_aisle_orders").collect()
    second = {(r.layer, r.table_name): r.rows for r in refresh.full_refresh(spark, sf001, st).collect()}
    assert first == second and len(first) == 12
    assert sorted(gold, key=repr) == sorted(st.read("gold", "kpi_aisle_orders").collect(), key=repr)
    assert first[("silver", "sales_clean")] == sales_clean_from(spark, sf001).count()


def test_orders_reload_drops_missing_partition(spark):
    st = store(spark, "partition-test")
    orders = spark.createDataFrame(
        [(1, 1, "prior", 1, 0, 0, None, dt.datetime(2024, 1, 1)), (2, 1, "train", 2, 0, 0, 1.0, dt.datetime(2024, 1, 1))],
        S.BASKET_ORDERS,
    )
    st.write(orders, "bronze", "orders", S.BASKET_ORDERS, ("eval_set",))
    st2 = LayerStore(spark, st.root, st.prefix)
    st2.write(orders.filter("eval_set = 'prior'"), "bronze", "orders", S.BASKET_ORDERS, ("eval_set",))
    assert [r.eval_set for r in st2.read("bronze", "orders").collect()] == ["prior"]
    assert st2.read("bronze", "orders").filter("eval_set = 'train'").count() == 0


def test_gate_fails_on_broken_gold(spark, sf001):
    clean = sales_clean_from(spark, sf001)
    fact = fact_from(spark, sf001)
    category = kpi_category_sales(clean)
    broken = category.withColumn("units_sold", F.col("units_sold") + 1)
    checks = refresh.kpi_consistency_checks(clean, fact, broken, kpi_aisle_orders(fact), kpi_product_reorder(fact))
    with pytest.raises(refresh.ConsistencyError):
        refresh.gate_refresh(checks)
    good = refresh.kpi_consistency_checks(clean, fact, category, kpi_aisle_orders(fact), kpi_product_reorder(fact))
    assert all(r.passed for r in refresh.gate_refresh(good).collect())


def test_failed_gate_keeps_the_old_gold_tables(spark, sf001, monkeypatch):
    st = store(spark, "gate-test")
    refresh.full_refresh(spark, sf001, st)
    before = st.read("gold", "kpi_category_sales").collect()
    monkeypatch.setattr(refresh, "kpi_category_sales", lambda sales: kpi_category_sales(sales).withColumn("units_sold", F.col("units_sold") + 1))
    with pytest.raises(refresh.ConsistencyError):
        refresh.full_refresh(spark, sf001, st)
    assert st.read("gold", "kpi_category_sales").collect() == before


def test_a_snapshot_without_its_marker_is_written_anew(spark, sf001):
    st, target = store(spark, "marker-test"), scratch_dir(spark, "marker-share")
    refresh.full_refresh(spark, sf001, st)
    # What a run leaves that stops while its files are moved: some rows, no marker.
    half = f"{target}/kpi_aisle_orders/version=1"
    st.read("gold", "kpi_aisle_orders").limit(3).write.option("mapreduce.fileoutputcommitter.marksuccessfuljobs", "false").parquet(half)
    rows = {r.table_name: r for r in refresh.publish_gold_snapshots(st, target, 1).collect()}
    assert all(r.written for r in rows.values())
    assert rows["kpi_aisle_orders"].rows == st.read("gold", "kpi_aisle_orders").count()
    assert not any(r.written for r in refresh.publish_gold_snapshots(st, target, 1).collect())


def test_a_folder_that_is_taken_is_left_alone(spark):
    root = scratch_dir(spark, "move-test")
    for name, rows in (("mine", 2), ("theirs", 3)):
        spark.range(rows).write.parquet(f"{root}/{name}")
    assert not move_into_place(spark, f"{root}/mine", f"{root}/theirs")
    assert spark.read.option("recursiveFileLookup", "true").parquet(f"{root}/theirs").count() == 3


def test_dropped_files_reach_gold(spark, tmp_path):
    # Made-up files: two sales, one of them repeated, and one product ordered twice.
    files = {
        "sales": SALES_HEADER + "\n" + "01-02-2023,Toys,10,50,Regular,5,2\n" * 2 + "02-02-2023,Toys,20,0,Regular,5,1\n",
        "aisles": "aisle_id;aisle\n1;snacks\n",
        "departments": "department_id;department\n4;pantry\n",
        "products": PRODUCTS_HEADER + "\n7;\"Nuts; Seeds\";1;4;\n",
        "orders": ORDERS_HEADER + "\n1;5;prior;1;0;10;\n2;5;prior;2;3;11;7.0\n3;5;train;3;3;11;7.0\n",
        "lines_prior": LINES_HEADER + "\n1;7;1;0\n2;7;1;1\n",
        "lines_train": LINES_HEADER + "\n3;7;1;1\n",
    }
    for name, text in files.items():
        (tmp_path / name).mkdir()
        (tmp_path / name / "part.csv").write_text(text)
    st = store(spark, "files-test")
    counts, checks = refresh.refresh_from_files(st, str(tmp_path), minimum=2)
    assert counts.count() == 12 and all(r.passed for r in checks.collect())
    gold = {name: [tuple(r) for r in st.read("gold", name).collect()] for name in ("kpi_category_sales", "kpi_aisle_orders", "kpi_product_reorder")}
    assert gold == {
        "kpi_category_sales": [("Toys", 30.0, 3, 15.0)],
        "kpi_aisle_orders": [("pantry", "snacks", 2, 2, 1)],
        "kpi_product_reorder": [(7, "Nuts; Seeds", 2, 0.5)],
    }


def test_publish_skips_complete_versions(spark, sf001):
    st = store(spark, "publish-test")
    refresh.full_refresh(spark, sf001, st)
    target = scratch_dir(spark, "share-test")
    first = {r.table_name: r for r in refresh.publish_gold_snapshots(st, target, 1).collect()}
    again = {r.table_name: r for r in refresh.publish_gold_snapshots(st, target, 1).collect()}
    newer = {r.table_name: r for r in refresh.publish_gold_snapshots(st, target, 2).collect()}
    assert all(r.written for r in first.values()) and not any(r.written for r in again.values())
    assert {k: r.rows for k, r in first.items()} == {k: r.rows for k, r in again.items()}
    assert all(r.written for r in newer.values())
    assert spark.read.parquet(f"{target}/kpi_category_sales/version=1").count() == first["kpi_category_sales"].rows


def test_silver_extras_match_queries(spark, sf001):
    from aislewise.plans import basket_reports as br
    from aislewise.plans import baskets, sales

    st = store(spark, "extras-test")
    refresh.full_refresh(spark, sf001, st)
    counts = {r.table_name: r.rows for r in refresh.refresh_silver_extras(st).collect()}
    assert counts["sales_quarantine"] == sales.sales_quarantine_query(spark, sf001).count()
    assert counts["order_line_quarantine"] == br.order_line_quarantine_query(spark, sf001).count()
    assert counts["order_lines_train_enriched"] == baskets.enrich_train_lines_query(spark, sf001).count()
    assert st.read("silver", "sales_quarantine").filter("reason = 'duplicate'").count() > 0
