"""Shoppers and departments over calendar time, from the log of checkouts: who
stays, what is bought when, and how many orders to expect.

The log has one row per product put in the cart (order_id, user_id, ordered_at,
product_id). All dates are in UTC, whatever the session's time zone.
"""

from __future__ import annotations

import datetime as dt

from pyspark.ml import Pipeline
from pyspark.ml.feature import VectorAssembler
from pyspark.ml.regression import GBTRegressor
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from aislewise.functions import utc_date
from aislewise.operators.lookup import small_side
from aislewise.session import cut_lineage
from aislewise.sources.tables import read_source

#: Days that a shopper counts as active after a purchase, its own day included.
ACTIVE_DAYS = 28
#: Days ahead for which orders are predicted.
AHEAD_DAYS = 90
RECENT_DAYS = (14, 30, 60, 90, 180, 360)


def shopper_retention(checkouts: DataFrame) -> DataFrame:
    """Of the shoppers whose first checkout fell in a month, how many ordered in
    each month since. Rows without a shopper or time don't count."""
    known = checkouts.filter("user_id IS NOT NULL AND ordered_at IS NOT NULL")
    # A shopper has few months, so one shuffle brings them together however often they buy.
    months = known.groupBy("user_id").agg(F.collect_set(F.trunc(utc_date("ordered_at"), "month")).alias("months"))
    active = months.select(F.array_min("months").alias("cohort_month"), F.explode("months").alias("month"))
    since = 12 * (F.year("month") - F.year("cohort_month")) + F.month("month") - F.month("cohort_month")
    counts = active.groupBy("cohort_month", since.cast("int").alias("months_since")).agg(F.count(F.lit(1)).alias("active_shoppers"))
    size = F.max(F.when(F.col("months_since") == 0, F.col("active_shoppers"))).over(Window.partitionBy("cohort_month"))
    return counts.withColumn("cohort_size", size).withColumn("retention", F.col("active_shoppers") / F.col("cohort_size"))


def basket_date_trends(checkouts: DataFrame, products: DataFrame, departments: DataFrame, active_days: int = ACTIVE_DAYS) -> DataFrame:
    """Orders, lines and active shoppers per date and department. A shopper is
    active in a department on the day of a purchase there and on the
    ``active_days`` - 1 days after it. Products without a department, and rows
    without a known product, belong to the NULL department."""
    names = small_side(departments.select("department_id", "department").distinct())
    named = small_side(products.select("product_id", "department_id").join(names, "department_id", "left").select("product_id", "department").distinct())
    rows = (
        checkouts.filter("ordered_at IS NOT NULL").select(utc_date("ordered_at").alias("order_date"), "order_id", "user_id", "product_id")
        .join(named, "product_id", "left")
    )
    lines = rows.select("order_date", "department", "order_id", "product_id").distinct()
    counts = lines.groupBy("order_date", "department").agg(F.countDistinct("order_id").alias("order_count"), F.count("product_id").alias("line_count"))
    # Each active day adds a shopper until the allowance or their next active day
    # ends it, so that running totals count everybody once.
    days = rows.filter("user_id IS NOT NULL").select("department", "user_id", "order_date").distinct()
    following = F.lead("order_date").over(Window.partitionBy("department", "user_id").orderBy("order_date"))
    days = days.withColumn("until", F.least(F.date_add("order_date", active_days), following))
    changes = days.select("department", F.explode(F.array(
        F.struct(F.col("order_date"), F.lit(1).alias("change")), F.struct(F.col("until").alias("order_date"), F.lit(-1).alias("change"))
    )).alias("at")).select("department", "at.*")
    changes = changes.groupBy("order_date", "department").agg(F.sum("change").alias("change"))
    # From here on there is one row per date and department.
    both = counts.withColumn("change", F.lit(0).cast("long")).unionByName(changes, allowMissingColumns=True)
    daily = both.groupBy("order_date", "department").agg(*[F.sum(x).alias(x) for x in ("order_count", "line_count", "change")])
    so_far = Window.partitionBy("department").orderBy("order_date").rowsBetween(Window.unboundedPreceding, Window.currentRow)
    return daily.withColumn("active_shoppers", F.sum("change").over(so_far)).filter("order_count IS NOT NULL").drop("change")


def shopper_rhythm(checkouts: DataFrame, until: dt.datetime) -> DataFrame:
    """One row per shopper with a checkout before ``until``: their number of orders
    in recent periods and over all, and how long ago they first and last ordered."""
    before = checkouts.filter((F.col("ordered_at") < F.lit(until)) & F.col("user_id").isNotNull())
    ago = (F.unix_seconds(F.lit(until)) - F.unix_seconds("ordered_at")) / 86400.0
    # An order counts in every period that holds one of its rows.
    orders = before.select("user_id", "order_id", ago.alias("ago")).groupBy("user_id", "order_id").agg(F.min("ago").alias("last"), F.max("ago").alias("first"))
    recent = [F.count(F.when(F.col("last") <= n, F.col("order_id"))).cast("double").alias(f"orders_{n}") for n in RECENT_DAYS]
    shoppers = orders.groupBy("user_id").agg(F.count("order_id").cast("double").alias("orders"), F.max("first").alias("joined"), F.min("last").alias("silent"), *recent)
    gap = (F.col("joined") - F.col("silent") + 1) / F.greatest("orders", F.lit(1.0))
    return shoppers.withColumns({"gap": gap, "missed": F.col("silent") / gap, "rate": F.col("orders") / (F.col("joined") + 1)})


def expected_shopper_orders(checkouts: DataFrame, cutoff: dt.datetime) -> DataFrame:
    """user_id and the orders expected of each shopper in the AHEAD_DAYS days from
    ``cutoff`` on. Boosted trees learn from the period just before ``cutoff`` how
    a shopper's rhythm up to then tells what follows. Later rows are never read.
    Without anything to learn from, the orders of the last period are expected."""
    known = checkouts.filter(F.col("ordered_at") < F.lit(cutoff)).select("user_id", "order_id", "ordered_at")
    start = cutoff - dt.timedelta(days=AHEAD_DAYS)
    followed = known.filter((F.col("ordered_at") >= F.lit(start)) & F.col("user_id").isNotNull()).groupBy("user_id").agg(F.countDistinct("order_id").cast("double").alias("label"))
    past = cut_lineage(shopper_rhythm(known, start).join(followed, "user_id", "left").fillna(0.0, ["label"]))
    now = cut_lineage(shopper_rhythm(known, cutoff))
    if past.isEmpty():
        return now.select("user_id", F.col(f"orders_{AHEAD_DAYS}").alias("expected_orders"))
    features = [x for x in now.columns if x != "user_id"]
    trees = GBTRegressor(featuresCol="features", labelCol="label", predictionCol="expected", maxIter=20, maxDepth=4, stepSize=0.2, minInstancesPerNode=10, seed=7)
    model = Pipeline(stages=[VectorAssembler(inputCols=features, outputCol="features"), trees]).fit(past)
    return model.transform(now).select("user_id", F.greatest("expected", F.lit(0.0)).alias("expected_orders"))


def shopper_retention_query(spark: SparkSession, base_dir: str) -> DataFrame:
    return shopper_retention(read_source(spark, base_dir, "checkouts"))


def basket_date_trends_query(spark: SparkSession, base_dir: str) -> DataFrame:
    return basket_date_trends(*[read_source(spark, base_dir, x) for x in ("checkouts", "products", "departments")])


def expected_shopper_orders_query(spark: SparkSession, base_dir: str, cutoff: dt.datetime = dt.datetime(2024, 10, 1, tzinfo=dt.timezone.utc)) -> DataFrame:
    return expected_shopper_orders(read_source(spark, base_dir, "checkouts"), cutoff)


SHOPPER_RETENTION_SQL = """
WITH active AS (
  SELECT DISTINCT user_id, CAST(date_trunc('month', ordered_at AT TIME ZONE 'UTC') AS DATE) AS month
  FROM checkouts WHERE user_id IS NOT NULL AND ordered_at IS NOT NULL
), joined AS (SELECT user_id, min(month) AS cohort_month FROM active GROUP BY user_id),
sizes AS (SELECT cohort_month, count(*) AS cohort_size FROM joined GROUP BY cohort_month)
SELECT cohort_month, CAST(date_diff('month', cohort_month, month) AS INT) AS months_since, count(*) AS active_shoppers,
       cohort_size, count(*) / cohort_size AS retention
FROM active JOIN joined USING (user_id) JOIN sizes USING (cohort_month) GROUP BY cohort_month, month, cohort_size
"""

BASKET_DATE_TRENDS_SQL = """
WITH named AS (SELECT DISTINCT product_id, department FROM products LEFT JOIN departments USING (department_id)),
lines AS (
  SELECT CAST(ordered_at AT TIME ZONE 'UTC' AS DATE) AS order_date, department, order_id, user_id, c.product_id
  FROM checkouts c LEFT JOIN named USING (product_id) WHERE ordered_at IS NOT NULL
), days AS (SELECT DISTINCT order_date, department, user_id FROM lines),
dates AS (SELECT DISTINCT order_date, department FROM lines),
active AS (
  SELECT d.order_date, d.department, count(DISTINCT user_id) AS active_shoppers
  FROM dates d JOIN days a ON a.department IS NOT DISTINCT FROM d.department AND a.order_date BETWEEN d.order_date - 27 AND d.order_date
  GROUP BY ALL
), counts AS (
  SELECT order_date, department, count(DISTINCT order_id) AS order_count,
         count(DISTINCT CASE WHEN product_id IS NOT NULL THEN (order_id, product_id) END) AS line_count
  FROM lines GROUP BY ALL
)
SELECT c.order_date, c.department, order_count, line_count, active_shoppers
FROM counts c JOIN active a ON a.order_date = c.order_date AND a.department IS NOT DISTINCT FROM c.department
"""
