"""Delivered delimited files, held as one row per line (path, line_number,
line), parsed into typed bronze rows by fixed positional schemas.

Parsing is a Spark expression per line (``from_csv`` for tokenising, then
strict typing), so files of any number and size are read in parallel and
never pass through Python.
"""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from aislewise.functions import strict_double, strict_int, strict_long


@dataclass(frozen=True)
class FileSpec:
    """How one kind of delivered file is laid out."""

    kind: str
    separator: str
    header: str
    fields: tuple[tuple[str, str], ...]
    trailing_separator: bool = False

    @property
    def field_count(self) -> int:
        """Fields on a well-formed line, the empty one after a trailing
        separator included."""
        return len(self.fields) + (1 if self.trailing_separator else 0)


# The expected header line of each kind of file, as delivered.
SALES_HEADER = "Date,Product_Category,Price,Discount,Customer_Segment,Marketing_Spend,Units_Sold"
PRODUCTS_HEADER = "product_id;product_name;aisle_id;department_id;"
ORDERS_HEADER = "order_id;user_id;eval_set;order_number;order_dow;order_hour_of_day;days_since_prior_order"
LINES_HEADER = "order_id;product_id;add_to_cart_order;reordered"

FILE_SPECS = {
    "sales": FileSpec(
        "sales", ",", SALES_HEADER,
        (("date_text", "string"), ("category", "string"), ("price", "double"), ("discount_pct", "double"),
         ("segment", "string"), ("marketing_spend", "double"), ("units", "int")),
    ),
    "products": FileSpec(
        "products", ";", PRODUCTS_HEADER,
        (("product_id", "long"), ("product_name", "string"), ("aisle_id", "long"), ("department_id", "long")),
        trailing_separator=True,
    ),
    "orders": FileSpec(
        "orders", ";", ORDERS_HEADER,
        (("order_id", "long"), ("user_id", "long"), ("eval_set", "string"), ("order_number", "int"),
         ("order_dow", "int"), ("order_hour_of_day", "int"), ("days_since_prior_order", "double")),
    ),
    "lines": FileSpec(
        "lines", ";", LINES_HEADER,
        (("order_id", "long"), ("product_id", "long"), ("add_to_cart_order", "int"), ("reordered", "int")),
    ),
}

# Catalogue files, which are loaded whole and aren't part of the nightly drop.
CATALOG_SPECS = {
    "aisles": FileSpec("aisles", ";", "aisle_id;aisle", (("aisle_id", "long"), ("aisle", "string"))),
    "departments": FileSpec(
        "departments", ";", "department_id;department", (("department_id", "long"), ("department", "string"))
    ),
}

_TYPED = {"long": strict_long, "int": strict_int, "double": strict_double}
_QUOTED_FIELD = r'"([^"]|"")*"'


def file_kind(path: Column | str = "path") -> Column:
    """The folder after ``landing/`` in a file's path: sales, products, ..."""
    c = F.col(path) if isinstance(path, str) else path
    return F.regexp_extract(c, r"(^|/)landing/([^/]+)/", 2)


def clean_line(line: Column | str = "line") -> Column:
    """The line without a leading byte order mark or a final carriage return."""
    c = F.col(line) if isinstance(line, str) else line
    return F.regexp_replace(F.regexp_replace(c, "^\\x{FEFF}", ""), "\r$", "")


def tokens(spec: FileSpec, text: Column) -> Column:
    """The line's fields as a struct of strings: quoted fields may hold the
    separator, two quotes inside stand for one, missing fields are NULL and
    extra fields are dropped."""
    schema = ", ".join(f"`{name}` string" for name, _ in spec.fields)
    options = {"sep": spec.separator, "quote": '"', "escape": '"', "mode": "PERMISSIVE"}
    return F.from_csv(text, schema, options)


def typed_fields(spec: FileSpec, raw: Column) -> list[Column]:
    """Typed columns from the string struct; unparseable values are NULL."""
    out = []
    for name, kind in spec.fields:
        value = raw[name]
        out.append((_TYPED[kind](value) if kind in _TYPED else value).alias(name))
    return out


def field_count(spec: FileSpec, text: Column) -> Column:
    """Fields on the line, counting quoted separators as part of a field."""
    unquoted = F.regexp_replace(text, _QUOTED_FIELD, "")
    return F.size(F.split(unquoted, _regex_literal(spec.separator), -1))


def _regex_literal(sep: str) -> str:
    return "\\" + sep if sep in r".^$|?*+()[]{}\\" else sep


def files_of_kind(landing: DataFrame, kind: str) -> DataFrame:
    """Lines of every file of one kind."""
    return landing.filter(file_kind("path") == F.lit(kind))


def parse_files(landing: DataFrame, kind: str, keep_path: bool = False) -> DataFrame:
    """Typed rows of every data line (line 1 of each file is the header and
    is skipped whatever it says)."""
    spec = FILE_SPECS[kind]
    data = files_of_kind(landing, kind).filter(F.col("line_number") > 1)
    raw = tokens(spec, clean_line("line"))
    parsed = data.select(*(["path"] if keep_path else []), raw.alias("_raw"))
    cols = typed_fields(spec, F.col("_raw"))
    return parsed.select(*cols, *(["path"] if keep_path else []))


def audit_files(landing: DataFrame) -> DataFrame:
    """One row per delivered file: its kind, data lines, whether the header
    is the kind's, whether every line ends in CR, and how many data lines
    have the wrong number of fields or a value that does not parse."""
    kind = file_kind("path")
    text = clean_line("line")
    header_ok = F.lit(False)
    shape_ok = F.lit(None).cast("boolean")
    value_ok = F.lit(None).cast("boolean")
    for spec in FILE_SPECS.values():
        is_kind = kind == F.lit(spec.kind)
        header_ok = F.when(is_kind, text == F.lit(spec.header)).otherwise(header_ok)
        shape_ok = F.when(is_kind, field_count(spec, text) == F.lit(spec.field_count)).otherwise(shape_ok)
        raw = tokens(spec, text)
        bad_fields = [
            raw[name].isNotNull() & _TYPED[t](raw[name]).isNull() for name, t in spec.fields if t in _TYPED
        ]
        any_bad = F.greatest(*bad_fields) if len(bad_fields) > 1 else bad_fields[0]
        value_ok = F.when(is_kind, ~any_bad).otherwise(value_ok)
    is_data = F.col("line_number") > 1
    return (
        landing.select("path", "line_number", kind.alias("kind"), F.col("line").endswith("\r").alias("_cr"),
                       header_ok.alias("_header_ok"), shape_ok.alias("_shape_ok"), value_ok.alias("_value_ok"))
        .groupBy("path")
        .agg(
            F.first("kind").alias("kind"),
            F.count(F.when(is_data, 1)).alias("data_lines"),
            F.coalesce(F.bool_or(F.when(F.col("line_number") == 1, F.col("_header_ok"))), F.lit(False)).alias("header_ok"),
            F.bool_and("_cr").alias("crlf"),
            F.count(F.when(is_data & ~F.coalesce(F.col("_shape_ok"), F.lit(False)), 1)).alias("bad_shape"),
            F.count(F.when(is_data & F.col("_shape_ok") & ~F.col("_value_ok"), 1)).alias("bad_value"),
        )
    )
