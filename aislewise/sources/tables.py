"""Typed scans of the delivered Parquet tables."""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession

from aislewise.sources.schemas import SOURCE_TABLES


def read_source(spark: SparkSession, base_dir: str, name: str) -> DataFrame:
    """Scan ``<base_dir>/<name>.parquet`` with its declared column order.

    Only a projection is added, so Catalyst still prunes columns and pushes
    filters into the Parquet scan of whatever the caller selects later.
    """
    df = spark.read.parquet(f"{base_dir.rstrip('/')}/{name}.parquet")
    schema = SOURCE_TABLES.get(name)
    if schema is None:
        return df
    return df.select(*[df[f.name].cast(f.dataType).alias(f.name) for f in schema.fields])


@dataclass(frozen=True)
class BasketTables:
    """The grocery basket store: a fact of order lines and its dimensions."""

    lines: DataFrame
    orders: DataFrame
    products: DataFrame
    aisles: DataFrame
    departments: DataFrame


def read_baskets(spark: SparkSession, base_dir: str, lines: str = "order_lines_prior") -> BasketTables:
    """The five tables the order-line fact is built from."""
    return BasketTables(
        lines=read_source(spark, base_dir, lines),
        orders=read_source(spark, base_dir, "basket_orders"),
        products=read_source(spark, base_dir, "products"),
        aisles=read_source(spark, base_dir, "aisles"),
        departments=read_source(spark, base_dir, "departments"),
    )
