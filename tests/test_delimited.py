"""Reading delivered files from storage: a round trip through files written
here. The file contents are made up for the tests."""

from __future__ import annotations

import datetime as dt
import os

from aislewise.session import scratch_dir
from aislewise.sources.delimited import read_delimited, stamp_load_time
from aislewise.sources.landing import SALES_HEADER


def write_files(folder: str, files: dict[str, str]) -> None:
    os.makedirs(folder, exist_ok=True)
    for name, text in files.items():
        with open(os.path.join(folder, name), "w", encoding="utf-8", newline="") as fh:
            fh.write(text)


def test_sales_files_round_trip(spark):
    folder = scratch_dir(spark, "delimited-sales").replace("file:", "")
    write_files(folder, {
        "a.csv": "﻿" + SALES_HEADER + "\r\n" + '01-02-2023,"Home, Garden",1.5,,Reg,5,x\r\n'
                 + '01-02-2023,"Kids ""Deluxe""",1.5,2,Reg,5,2.0\r\n' + "a,b\r\n",
        "b.csv": SALES_HEADER + "\n" + "01-02-2023, Toys ,3,4,s,5,6,7,8\n",
        "c.csv": SALES_HEADER + "\n",
    })
    rows = read_delimited(spark, folder, "sales", keep_path=True).collect()
    assert len(rows) == 4
    by_cat = {r.category: r for r in rows}
    assert by_cat["Home, Garden"].discount_pct is None and by_cat["Home, Garden"].units is None
    assert by_cat['Kids "Deluxe"'].units is None and by_cat['Kids "Deluxe"'].discount_pct == 2.0
    assert by_cat["b"].price is None
    assert by_cat[" Toys "].units == 6 and by_cat[" Toys "].source_path.endswith("b.csv")
    at = dt.datetime(2025, 3, 1, 2, 0)
    stamped = stamp_load_time(read_delimited(spark, folder, "sales"), at)
    assert {r.ingested_at for r in stamped.collect()} == {at}


def test_products_trailing_separator(spark):
    folder = scratch_dir(spark, "delimited-products").replace("file:", "")
    write_files(folder, {"p.csv": "product_id;product_name;aisle_id;department_id;\r\n"
                                  '7;"Nuts; Seeds";3;4;\r\n8;Plain;x;4;\r\n9;Short\r\n'})
    rows = {r.product_id: r for r in read_delimited(spark, folder, "products").collect()}
    assert rows[7].product_name == "Nuts; Seeds" and rows[7].department_id == 4
    assert rows[8].aisle_id is None
    assert rows[9].product_name == "Short" and rows[9].aisle_id is None
