"""What shoppers buy and when they are due to buy it again."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from aislewise.plans.baskets import fact_from, unique_orders
from aislewise.plans.models import shopper_features, user_segments
from aislewise.session import cut_lineage
from aislewise.sources.tables import read_source


def segment_basket_mix(fact: DataFrame, segments: DataFrame) -> DataFrame:
    """Lines per shopper segment and department, and their share of the
    segment's lines. ``segments`` has one row per user_id; shoppers without one
    form the NULL segment."""
    lines = fact.filter(F.col("product_id").isNotNull()).select("user_id", "department")
    # Lines are counted per shopper first, so the join has a row per shopper and department.
    counts = lines.groupBy("user_id", "department").agg(F.count(F.lit(1)).alias("n"))
    named = counts.join(segments.select("user_id", F.col("segment").cast("string").alias("segment")), "user_id", "left")
    mix = named.groupBy("segment", "department").agg(F.sum("n").alias("line_count"))
    return mix.withColumn("share", F.col("line_count") / F.sum("line_count").over(Window.partitionBy("segment")))


def replenishment_due(lines: DataFrame, orders: DataFrame, min_orders: int = 3) -> DataFrame:
    """Products that a shopper has bought in at least ``min_orders`` orders and
    not for at least their mean gap between those orders. Days are counted
    along the shopper's own orders; ``orders`` has one row per order."""
    own = Window.partitionBy("user_id")
    gap = F.coalesce("days_since_prior_order", F.lit(0.0))
    so_far = own.orderBy("order_number").rangeBetween(Window.unboundedPreceding, Window.currentRow)
    days = orders.select("order_id", "user_id", F.sum(gap).over(so_far).alias("day"), F.sum(gap).over(own).alias("today"))
    bought = lines.filter(F.col("product_id").isNotNull()).select("order_id", "product_id").distinct().join(days, "order_id")
    rhythm = bought.groupBy("user_id", "product_id").agg(
        F.count(F.lit(1)).alias("order_count"), F.min("day").alias("first"), F.max("day").alias("last"), F.max("today").alias("today")
    )
    return (
        rhythm.filter((F.col("order_count") >= min_orders) & (F.col("last") > F.col("first")))
        .select("user_id", "product_id", "order_count", F.try_divide(F.col("last") - F.col("first"), F.col("order_count") - 1).alias("mean_gap"),
                (F.col("today") - F.col("last")).alias("days_since_last"))
        .filter("days_since_last >= mean_gap")
    )


def segment_basket_mix_query(spark: SparkSession, base_dir: str) -> DataFrame:
    fact = cut_lineage(fact_from(spark, base_dir).select("order_id", "product_id", "department", "user_id", "reordered"))
    return segment_basket_mix(fact, user_segments(shopper_features(unique_orders(spark, base_dir), fact)))


def replenishment_due_query(spark: SparkSession, base_dir: str, min_orders: int = 3) -> DataFrame:
    return replenishment_due(read_source(spark, base_dir, "order_lines_prior"), unique_orders(spark, base_dir), min_orders)


REPLENISHMENT_DUE_SQL = """
WITH orders AS (SELECT DISTINCT * EXCLUDE (ingested_at) FROM basket_orders),
days AS (
  SELECT o.order_id, o.user_id, sum(coalesce(e.days_since_prior_order, 0)) FILTER (WHERE e.order_number <= o.order_number) AS day,
         sum(coalesce(e.days_since_prior_order, 0)) AS today
  FROM orders o JOIN orders e USING (user_id) GROUP BY ALL
), bought AS (SELECT DISTINCT order_id, product_id FROM order_lines_prior WHERE product_id IS NOT NULL),
rhythm AS (
  SELECT user_id, product_id, count(*) AS order_count, (max(day) - min(day)) / (count(*) - 1) AS mean_gap, max(today) - max(day) AS days_since_last
  FROM bought JOIN days USING (order_id) GROUP BY ALL HAVING count(*) >= 3
)
SELECT * FROM rhythm WHERE mean_gap > 0 AND days_since_last >= mean_gap
"""
