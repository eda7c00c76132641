"""Parsing and validating delivered files held as lines. The file contents
are made up for the tests."""

from __future__ import annotations

from aislewise.sources.landing import SALES_HEADER, audit_files, parse_files
from aislewise.sources.schemas import LANDING_LINES


def landing(spark, files: dict[str, list[str]]):
    rows = [(path, i + 1, line) for path, lines in files.items() for i, line in enumerate(lines)]
    return spark.createDataFrame(rows, LANDING_LINES)


def test_sales_files_parse_by_position(spark):
    df = landing(spark, {
        "landing/sales/2024/01/01/a.csv": [
            "﻿" + SALES_HEADER + "\r",
            '01-02-2023,"Home, Garden",1.5,,Reg,5,x\r',
            '01-02-2023,"Kids ""Deluxe""",1.5,2,Reg,5,2.0\r',
            "a,b\r",
            ",,,,,,\r",
            "\r",
            "01-02-2023, Toys ,3,4,s,5,6,7,8\r",
        ],
        "landing/sales/2024/01/02/b.csv": [SALES_HEADER],
        "landing/orders/2024/01/02/c.csv": ["x;y", "1;2"],
    })
    rows = parse_files(df, "sales").collect()
    assert len(rows) == 6
    by_cat = {r.category: r for r in rows}
    assert by_cat["Home, Garden"].discount_pct is None and by_cat["Home, Garden"].units is None
    assert by_cat['Kids "Deluxe"'].units is None
    assert by_cat["b"].price is None and by_cat["b"].date_text == "a"
    assert by_cat[" Toys "].units == 6 and by_cat[" Toys "].price == 3.0
    assert sum(1 for r in rows if all(v is None for v in r)) == 2


def test_products_drop_trailing_field(spark):
    df = landing(spark, {"landing/products/2024/01/01/p.csv": [
        "product_id;product_name;aisle_id;department_id;", '7;"Nuts; Seeds";3;4;', "8;Plain;x;4;",
    ]})
    rows = {r.product_id: r for r in parse_files(df, "products").collect()}
    assert rows[7].product_name == "Nuts; Seeds" and rows[7].department_id == 4
    assert rows[8].aisle_id is None


def test_audit_flags_shape_values_header_and_crlf(spark):
    df = landing(spark, {
        "landing/sales/2024/01/01/a.csv": [
            SALES_HEADER + "\r", "01-02-2023,Toys,1,2,S,3,4\r", "01-02-2023,Toys,1,2,S,3\r",
            "01-02-2023,Toys,x,2,S,3,4\r", '01-02-2023,"A, B",1,2,S,3,4\r',
        ],
        "landing/lines/2024/01/01/b.csv": ["order_id;product_id;add_to_cart;reordered", "1;2;3;4", "1;2;3"],
    })
    audit = {r.kind: r for r in audit_files(df).collect()}
    sales = audit["sales"]
    assert (sales.data_lines, sales.header_ok, sales.crlf, sales.bad_shape, sales.bad_value) == (4, True, True, 1, 1)
    lines = audit["lines"]
    assert (lines.header_ok, lines.crlf, lines.bad_shape, lines.bad_value) == (False, False, 1, 0)
