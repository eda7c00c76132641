"""Loads from stored files, tables that change together, and corrections of tables in use."""

from __future__ import annotations

import datetime as dt
import threading
import uuid
from pathlib import Path

import pyarrow.parquet as pq
import pytest
from pyspark.sql import functions as F
from aislewise.plans import refresh
from aislewise.plans.baskets import enrich_lines, kpi_aisle_orders
from aislewise.plans.sales import clean_sales, kpi_category_sales
from aislewise.session import scratch_dir
from aislewise.sources import schemas as S
from aislewise.sources.delimited import read_delimited, write_delivery
from aislewise.sources.landing import SALES_HEADER, parse_files
from aislewise.sources.layers import LayerStore
from aislewise.sources.tables import BasketTables, read_source

from tests.conftest import spark_rows


def store(spark, name):
    return LayerStore(spark, scratch_dir(spark, name), prefix=f"t_{uuid.uuid4().hex[:8]}")


def rows(df):
    return spark_rows(df)[1]


@pytest.mark.parametrize("file_lines", [2, 1000])
def test_stored_files_keep_every_line(spark, file_lines):
    # Made-up lines: an odd header, empty lines, a carriage return, a quoted separator.
    files = {
        "landing/sales/a.csv": ["﻿" + SALES_HEADER + "\r", "\r", '01-02-2023,"Home, Garden",1.5,,Reg,5,x\r', "", "02-02-2023,Toys,1\r"],
        "landing/sales/b.csv": ["anything"], "landing/sales/c.csv": ["", "03-02-2023,Games,2,3,s,5,6,7,8"], "landing/other/d.csv": ["x", "lost"],
    }
    lines = spark.createDataFrame([(path, k, line) for path, text in files.items() for k, line in enumerate(text, 1)], S.LANDING_LINES)
    folder = scratch_dir(spark, "delivery")
    write_delivery(lines, folder, F.when(F.col("path").contains("/sales/"), "sales"), file_lines)
    found = read_delimited(spark, f"{folder}/place=sales", "sales")
    assert rows(found) == rows(parse_files(lines, "sales")) and found.count() == 5


def test_headers_are_left_out_of_files_read_in_blocks(spark, tmp_path):
    (tmp_path / "a.csv").write_text("aisle_id;aisle\n" + "".join(f"{k};name {k}\n" for k in range(5000)))
    (tmp_path / "b.csv").write_text("1;looks like data\n7;b\n")
    size = spark.conf.get("spark.sql.files.maxPartitionBytes")
    try:
        spark.conf.set("spark.sql.files.maxPartitionBytes", "10000")
        found = read_delimited(spark, str(tmp_path), "aisles").collect()
    finally:
        spark.conf.set("spark.sql.files.maxPartitionBytes", size)
    assert sorted(r.aisle_id for r in found) == sorted([*range(5000), 7])


def test_file_refreshes_equal_the_ingest_of_the_same_lines(spark, sf001):
    landing = read_source(spark, sf001, "landing_lines")
    expected = kpi_category_sales(clean_sales(refresh.bronze_sales_from_files(landing)))
    assert rows(refresh.refresh_sales_from_files_query(spark, sf001)) == rows(expected)
    # The ingest of lines reads files under landing/.
    lines = read_source(spark, sf001, "basket_files")
    kind = {"order_lines_prior": "lines", "orders": "orders", "products": "products"}
    bronze = {name: parse_files(lines.filter(F.col("path").contains(f"raw/{name}/")).withColumn("path", F.lit(f"landing/{kind[name]}/x")), kind[name]) for name in kind}
    catalog = {name: lines.filter(F.col("path").contains(f"raw/{name}/") & (F.col("line_number") > 1)).select(
        F.split(F.regexp_replace("line", "\r$", ""), ";").alias("f")).select(F.col("f")[0].cast("long").alias(f"{name[:-1]}_id"), F.col("f")[1].alias(name[:-1])) for name in ("aisles", "departments")}
    fact = enrich_lines(BasketTables(bronze["order_lines_prior"], bronze["orders"], bronze["products"], catalog["aisles"], catalog["departments"]))
    assert rows(refresh.refresh_baskets_from_files_query(spark, sf001)) == rows(kpi_aisle_orders(fact))


def test_tables_change_together_wherever_a_run_stops(spark, monkeypatch):
    st = store(spark, "together")
    names, table = ("aisles", "departments", "orders"), lambda n: {
        "aisles": (spark.createDataFrame([(n, "a")], S.AISLES), S.AISLES, ()), "departments": (spark.createDataFrame([(n, "d")], S.DEPARTMENTS), S.DEPARTMENTS, ()),
        "orders": (spark.createDataFrame([(n, 1, "prior", 1, 0, 0, None, None)], S.BASKET_ORDERS), S.BASKET_ORDERS, ("eval_set",)),
    }
    stage = lambda n: [st.stage(df, "bronze", name, schema, parts) for name, (df, schema, parts) in table(n).items()]
    state = lambda: {st.read("bronze", name).first()[0] for name in names}
    st.switch_all(stage(0))
    switch = LayerStore.switch
    for stop in (1, 2, 3):
        calls = []

        def stopping(self, staged, stop=stop, calls=calls):
            calls.append(staged)
            if len(calls) == stop:
                raise KeyboardInterrupt
            switch(self, staged)

        monkeypatch.setattr(LayerStore, "switch", stopping)
        with pytest.raises(KeyboardInterrupt):
            st.switch_all(stage(stop))
        monkeypatch.setattr(LayerStore, "switch", switch)
        LayerStore(spark, st.root, st.prefix).finish_switches()
        assert state() == {stop}
