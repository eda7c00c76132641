"""Catalogue products that are listed under several ids."""

from __future__ import annotations

import unicodedata

import pandas as pd
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from aislewise.operators.graph import connected_components
from aislewise.session import cut_lineage
from aislewise.sources.tables import read_source


def name_key(name: Column) -> Column:
    """A product name without differences that don't count: accents composed, lower
    case, single spaces and none at the ends. NULL if nothing is left. Spark has no
    function for composed accents, so names pass through Python as Arrow batches."""

    @F.pandas_udf("string")
    def normal(names: pd.Series) -> pd.Series:
        return names.map(lambda x: " ".join(unicodedata.normalize("NFC", x).lower().split()) or None, na_action="ignore")

    return normal(name)


def merge_duplicate_products(products: DataFrame) -> DataFrame:
    """product_id, canonical_id and group_size of every id that shares its product
    with others: ids are the same product if they have a name in common, directly or
    through further ids. The smallest id of a group stands for it."""
    named = products.filter("product_id IS NOT NULL AND product_name IS NOT NULL").select("product_id", "product_name").distinct()
    named = cut_lineage(named.select("product_id", name_key(F.col("product_name")).alias("name")).filter("name IS NOT NULL").distinct())
    # Linking each id to the smallest one of its name connects them all.
    least = named.groupBy("name").agg(F.min("product_id").alias("dst"))
    edges = named.join(least, "name").select(F.col("product_id").alias("src"), "dst").filter("src != dst")
    groups = connected_components(edges)
    return groups.select(F.col("node").alias("product_id"), F.col("component").alias("canonical_id"), F.col("component_size").alias("group_size"))


def merge_duplicate_products_query(spark: SparkSession, base_dir: str) -> DataFrame:
    return merge_duplicate_products(read_source(spark, base_dir, "products"))
