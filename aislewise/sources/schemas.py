"""Fixed schemas of the delivered tables and of the layer tables.

Schemas are declared once here and never inferred; readers and writers both
select columns by these names so that a write binds by name, not position.
"""

from __future__ import annotations

from pyspark.sql import types as T

_S, _L, _I, _D = T.StringType(), T.LongType(), T.IntegerType(), T.DoubleType()
_TS, _DT = T.TimestampType(), T.DateType()


def _struct(*fields: tuple[str, T.DataType]) -> T.StructType:
    return T.StructType([T.StructField(n, t, True) for n, t in fields])


# Bronze tables: the delivered columns plus the load time.
SALES_RAW = _struct(
    ("date_text", _S), ("category", _S), ("price", _D), ("discount_pct", _D),
    ("segment", _S), ("marketing_spend", _D), ("units", _I), ("ingested_at", _TS),
)
DEPARTMENTS = _struct(("department_id", _L), ("department", _S))
AISLES = _struct(("aisle_id", _L), ("aisle", _S))
PRODUCTS = _struct(("product_id", _L), ("product_name", _S), ("aisle_id", _L), ("department_id", _L))
# Products loaded from dropped files carry the load time like the other tables.
PRODUCTS_LOADED = _struct(*[(f.name, f.dataType) for f in PRODUCTS.fields], ("ingested_at", _TS))
BASKET_ORDERS = _struct(
    ("order_id", _L), ("user_id", _L), ("eval_set", _S), ("order_number", _I),
    ("order_dow", _I), ("order_hour_of_day", _I), ("days_since_prior_order", _D),
    ("ingested_at", _TS),
)
ORDER_LINES = _struct(
    ("order_id", _L), ("product_id", _L), ("add_to_cart_order", _I), ("reordered", _I),
    ("ingested_at", _TS),
)
LANDING_LINES = _struct(("path", _S), ("line_number", _L), ("line", _S))

# Silver tables.
SALES_CLEAN = _struct(
    ("order_date", _DT), ("category", _S), ("price", _D), ("discount_pct", _D),
    ("segment", _S), ("marketing_spend", _D), ("units", _I), ("revenue", _D),
    ("ingested_at", _TS),
)
ORDER_LINES_ENRICHED = _struct(
    ("order_id", _L), ("product_id", _L), ("product_name", _S), ("aisle", _S),
    ("department", _S), ("user_id", _L), ("order_number", _I), ("order_dow", _I),
    ("order_hour_of_day", _I), ("reordered", _I),
)

# Quarantine tables beside silver: the delivered columns plus a reason.
SALES_QUARANTINE = _struct(*[(f.name, f.dataType) for f in SALES_RAW.fields], ("reason", _S))
ORDER_LINE_QUARANTINE = _struct(*[(f.name, f.dataType) for f in ORDER_LINES.fields], ("reason", _S))

# Gold tables.
KPI_CATEGORY_SALES = _struct(
    ("category", _S), ("total_revenue", _D), ("units_sold", _L), ("avg_price", _D),
)
KPI_AISLE_ORDERS = _struct(
    ("department", _S), ("aisle", _S), ("line_count", _L), ("order_count", _L),
    ("product_count", _L),
)
KPI_PRODUCT_REORDER = _struct(
    ("product_id", _L), ("product_name", _S), ("times_ordered", _L), ("reorder_rate", _D),
)

# Source table name -> schema, as delivered next to each other in one folder.
SOURCE_TABLES = {
    "sales_records": SALES_RAW,
    "departments": DEPARTMENTS,
    "aisles": AISLES,
    "products": PRODUCTS,
    "basket_orders": BASKET_ORDERS,
    "order_lines_prior": ORDER_LINES,
    "order_lines_train": ORDER_LINES,
    "landing_lines": LANDING_LINES,
}
