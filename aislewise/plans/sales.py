"""Sales domain: bronze sales records to the silver sales table and its KPIs.

The silver table holds one row per distinct sale. Sales carry no id, so a
sale is identified by all of its values after trimming; rows equal in them
(padding and load time aside) are one sale, kept with its earliest load time.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from aislewise.functions import (
    utc_date,
    day_first_date,
    exact_mean,
    exact_money_sum,
    is_day_first_date,
    net_revenue,
    round_half_up,
    trim_spaces,
)
from aislewise.operators.lookup import small_side
from aislewise.operators.relational import drop_blank_rows, require_not_null
from aislewise.sources import schemas as S
from aislewise.sources.layers import stored
from aislewise.sources.tables import read_source

# Columns that identify a distinct sale once category and segment are trimmed.
SALE_KEY = ["date_text", "category", "price", "discount_pct", "segment", "marketing_spend", "units"]

SALES_CLEAN_COLUMNS = [
    "order_date", "category", "price", "discount_pct", "segment", "marketing_spend",
    "units", "revenue", "ingested_at",
]


def usable_sales(raw: DataFrame) -> DataFrame:
    """Rows with a price and units, category and segment stripped of ASCII
    spaces; the raw date text is kept because it is part of the sale key."""
    business = [c for c in raw.columns if c != "ingested_at"]
    kept = require_not_null(drop_blank_rows(raw, business), ["price", "units"])
    return kept.select(
        "date_text",
        trim_spaces("category").alias("category"),
        "price",
        "discount_pct",
        trim_spaces("segment").alias("segment"),
        "marketing_spend",
        "units",
        "ingested_at",
    )


def merge_sales(trimmed: DataFrame) -> DataFrame:
    """One row per distinct sale (NULLs equal) with its earliest load time.

    A grouping, not a sort: Spark combines copies map-side before the
    shuffle, so a sale repeated in a third of all rows stays cheap.
    """
    return trimmed.groupBy(*SALE_KEY).agg(F.min("ingested_at").alias("ingested_at"))


def finish_sales(merged: DataFrame) -> DataFrame:
    """Parse the sale date and add net revenue; project the silver columns."""
    return merged.select(
        day_first_date("date_text").alias("order_date"),
        "category",
        "price",
        "discount_pct",
        "segment",
        "marketing_spend",
        "units",
        net_revenue("price", "discount_pct", "units").alias("revenue"),
        "ingested_at",
    )


def clean_sales(raw: DataFrame) -> DataFrame:
    """Bronze sales to silver: keep rows with price and units, trim text,
    merge duplicates, parse the date (NULL when invalid, row kept) and add
    net revenue (NULL when the discount is missing)."""
    return finish_sales(merge_sales(usable_sales(raw)))


def kpi_category_sales(sales_clean: DataFrame) -> DataFrame:
    """Gold KPI per category: exact revenue total, units and mean list price.

    Rows with NULL revenue still count toward units and the mean price.
    """
    return by_revenue(
        sales_clean.groupBy("category").agg(
            exact_money_sum("revenue").alias("total_revenue"),
            F.sum("units").cast("long").alias("units_sold"),
            round_half_up(exact_mean("price"), 2).alias("avg_price"),
        )
    )


def by_revenue(kpi: DataFrame) -> DataFrame:
    """Categories with the highest revenue first."""
    return kpi.orderBy(F.col("total_revenue").desc_nulls_last(), F.col("category").asc_nulls_last())


def category_kpi_history(raw: DataFrame) -> DataFrame:
    """The category KPI as it stood after each load date (UTC), from bronze sales.

    A sale counts from its first delivery on. Sales are summed per load date and
    category first; running totals and the dates without change follow from these
    few rows, so no load's sales are read again for a later one."""
    loads = raw.select(utc_date("ingested_at").alias("load_date")).filter("load_date IS NOT NULL").distinct()
    last = loads.agg(F.max("load_date")).first()[0]
    sales = clean_sales(raw).withColumn("load_date", utc_date("ingested_at")).filter("load_date IS NOT NULL")
    daily = sales.groupBy("category", "load_date").agg(
        F.sum(F.col("revenue").cast("decimal(28,2)")).alias("revenue"), F.sum("units").alias("units"),
        F.sum(F.col("price").cast("decimal(28,8)")).alias("prices"), F.count("price").alias("priced"),
    )
    days = Window.partitionBy("category").orderBy("load_date")
    total = lambda x: F.sum(x).over(days.rowsBetween(Window.unboundedPreceding, Window.currentRow))
    until = F.coalesce(F.date_sub(F.lead("load_date").over(days), 1), F.lit(last).cast("date"))
    standing = daily.select(
        "load_date", "category", until.alias("until"),
        total("revenue").cast("double").alias("total_revenue"), total("units").cast("long").alias("units_sold"),
        F.try_divide(total("prices").cast("double"), total("priced")).alias("avg_price"),
    )
    standing = standing.withColumn("load_date", F.explode(F.sequence("load_date", "until"))).drop("until")
    return standing.join(small_side(loads), "load_date", "left_semi")


def monthly_category_sales(sales_clean: DataFrame) -> DataFrame:
    """Revenue, units and sale count per calendar month and category."""
    return (
        sales_clean.filter(F.col("order_date").isNotNull())
        .groupBy(F.trunc("order_date", "month").alias("month"), "category")
        .agg(
            exact_money_sum("revenue").alias("revenue"),
            F.sum("units").cast("long").alias("units"),
            F.count(F.lit(1)).alias("sale_count"),
        )
    )


def segment_category_sales(sales_clean: DataFrame) -> DataFrame:
    """The category KPI split by customer segment."""
    return sales_clean.groupBy("segment", "category").agg(
        exact_money_sum("revenue").alias("total_revenue"),
        F.sum("units").cast("long").alias("units_sold"),
        round_half_up(exact_mean("price"), 2).alias("avg_price"),
    )


def discount_band_sales(sales_clean: DataFrame, width: float = 10.0) -> DataFrame:
    """Sales count, units and revenue per discount band of ``width`` points."""
    band = (F.floor(F.col("discount_pct") / F.lit(width)) * F.lit(width)).cast("double")
    return (
        sales_clean.groupBy(band.alias("band_start"))
        .agg(
            F.count(F.lit(1)).alias("sale_count"),
            F.sum("units").cast("long").alias("units"),
            exact_money_sum("revenue").alias("revenue"),
        )
        .select(
            "band_start", "sale_count", "units",
            round_half_up(F.col("units") / F.col("sale_count"), 4).alias("mean_units"),
            "revenue",
        )
    )


def price_quantiles_by_category(sales_clean: DataFrame, accuracy: int = 10000) -> DataFrame:
    """Approximate median, 90th and 99th percentile list price per category.

    ``percentile_approx`` keeps a bounded Greenwald-Khanna summary per group
    (rank error about 1/accuracy), so a huge category never gathers its
    prices in one place.
    """
    q = F.percentile_approx("price", [0.5, 0.9, 0.99], accuracy)
    return (
        sales_clean.filter(F.col("price").isNotNull())
        .groupBy("category")
        .agg(q.alias("q"))
        .select("category", F.col("q")[0].alias("p50"), F.col("q")[1].alias("p90"), F.col("q")[2].alias("p99"))
    )


def revenue_share(kpi: DataFrame) -> DataFrame:
    """Each category's percentage of all revenue, from the small gold table.

    The window without partitioning runs in one task, which is right here:
    the gold table has one row per category.
    """
    total = F.sum("total_revenue").over(Window.partitionBy())
    share = F.when(total != 0, round_half_up(F.lit(100.0) * F.col("total_revenue") / total, 2))
    return kpi.select("category", "total_revenue", share.alias("share_pct"))


def category_leaders(sales_clean: DataFrame) -> DataFrame:
    """Leading category by revenue and by average ticket; ties all kept."""
    per_category = sales_clean.groupBy("category").agg(
        exact_money_sum("revenue").alias("revenue"),
        round_half_up(exact_mean("revenue"), 2).alias("avg_ticket"),
    )
    measures = per_category.select(
        "category",
        F.explode(
            F.array(
                F.struct(F.lit("revenue").alias("measure"), F.col("revenue").alias("value")),
                F.struct(F.lit("avg_ticket").alias("measure"), F.col("avg_ticket").alias("value")),
            )
        ).alias("m"),
    ).select("m.measure", "category", "m.value").filter(F.col("value").isNotNull())
    best = F.max("value").over(Window.partitionBy("measure"))
    return measures.withColumn("_best", best).filter(F.col("value") == F.col("_best")).drop("_best")


def category_weekday_profile(sales_clean: DataFrame) -> DataFrame:
    """Each category's revenue and sales by weekday of the sale (1 = Sunday
    .. 7 = Saturday), with the weekday's share of the category's revenue; the
    share window runs over at most seven rows per category."""
    per_day = (
        sales_clean.filter(F.col("order_date").isNotNull())
        .groupBy("category", F.dayofweek("order_date").alias("weekday"))
        .agg(exact_money_sum("revenue").alias("revenue"), F.count(F.lit(1)).alias("sale_count"))
    )
    category_total = F.sum("revenue").over(Window.partitionBy("category"))
    share = F.when(category_total != 0, round_half_up(F.col("revenue") / category_total, 4))
    return per_day.select("category", "weekday", "revenue", "sale_count", share.alias("revenue_share"))


def sales_anomaly_days(sales_clean: DataFrame, history_days: int = 28, threshold: float = 3.0) -> DataFrame:
    """Days on which a category's revenue departs from its recent run: more
    than ``threshold`` standard deviations from the mean of its previous
    ``history_days`` days with sales. The window runs over one row per day
    and category, so its size is bounded by the calendar."""
    daily = (
        sales_clean.filter(F.col("order_date").isNotNull() & F.col("revenue").isNotNull())
        .groupBy("order_date", "category")
        .agg(exact_money_sum("revenue").alias("revenue"))
    )
    before = Window.partitionBy("category").orderBy("order_date").rowsBetween(-history_days, -1)
    scored = daily.select(
        "order_date", "category", "revenue",
        F.avg("revenue").over(before).alias("_mean"),
        F.stddev_samp("revenue").over(before).alias("_sd"),
        F.count("revenue").over(before).alias("_n"),
    )
    z = (F.col("revenue") - F.col("_mean")) / F.col("_sd")
    return scored.filter((F.col("_n") == history_days) & (F.col("_sd") > 0) & (F.abs(z) > threshold)).select(
        "order_date", "category", "revenue",
        round_half_up(F.col("_mean"), 2).alias("expected_revenue"),
        round_half_up(z, 2).alias("z_score"),
    )


def late_sales_monitor(raw: DataFrame) -> DataFrame:
    """Per nightly load: rows, unreadable dates, rows more than a day late and
    the worst delay in days, over all delivered rows, repeats included."""
    load_date = utc_date("ingested_at")
    sale_date = day_first_date("date_text")
    delay = F.datediff(load_date, sale_date)
    return raw.groupBy(load_date.alias("load_date")).agg(
        F.count(F.lit(1)).alias("rows"),
        F.count(F.when(~is_day_first_date("date_text"), 1)).alias("bad_dates"),
        F.count(F.when(delay > 1, 1)).alias("late_rows"),
        F.max(delay).cast("int").alias("max_delay_days"),
    )


def snapshot_changes(raw: DataFrame, cutoff) -> DataFrame:
    """Rows of the category KPI that differ between the version built from
    loads before ``cutoff`` and the version built from every load.

    A multiset difference: each KPI row is counted per version, and only the
    surplus on either side is reported, NULLs comparing equal.
    """
    cols = ["category", "total_revenue", "units_sold", "avg_price"]
    old = kpi_category_sales(clean_sales(raw.filter(F.col("ingested_at") < F.lit(cutoff).cast("timestamp"))))
    new = kpi_category_sales(clean_sales(raw))
    removed = old.select(*cols).exceptAll(new.select(*cols)).withColumn("change", F.lit("removed"))
    added = new.select(*cols).exceptAll(old.select(*cols)).withColumn("change", F.lit("added"))
    return removed.unionByName(added).select("change", *cols)


def sales_quarantine(raw: DataFrame) -> DataFrame:
    """Bronze sales rows that cleaning drops, merges or cannot fully use, each
    with the first reason that applies.

    In each set of rows that cleaning merges, the row kept is the one with
    the earliest load time; every other row is a duplicate. The kept row per
    sale is found by a grouping (combined map-side, so a sale repeated in a
    third of all rows costs one row per partition) and joined back on the
    sale as a struct key, a join whose hot keys adaptive execution splits.
    Row ids are drawn on the scan of the delivered table, whose partitions
    are the same on every read, so both branches agree on them.
    """
    cols = raw.columns
    keyed = raw.select(
        *cols,
        trim_spaces("category").alias("_category"),
        trim_spaces("segment").alias("_segment"),
        F.monotonically_increasing_id().alias("_rid"),
    )
    key = F.struct("date_text", "_category", "price", "discount_pct", "_segment", "marketing_spend", "units")
    keyed = keyed.withColumn("_key", key)
    first = (
        keyed.filter(F.col("price").isNotNull() & F.col("units").isNotNull())
        .groupBy("_key")
        .agg(F.min(F.struct("ingested_at", "category", "segment", "_rid"))["_rid"].alias("_first"))
    )
    flagged = keyed.join(first, "_key", "left")
    reason = (
        F.when(F.col("price").isNull(), "missing_price")
        .when(F.col("units").isNull(), "missing_units")
        .when(F.col("_rid") != F.col("_first"), "duplicate")
        .when(~is_day_first_date("date_text"), "bad_date")
        .when(F.col("discount_pct").isNull(), "missing_discount")
    )
    return flagged.withColumn("reason", reason).filter(F.col("reason").isNotNull()).select(*cols, "reason")


# ---------------------------------------------------------------------------
# Queries over a folder of delivered tables.


def sales_clean_from(spark: SparkSession, base_dir: str) -> DataFrame:
    return clean_sales(read_source(spark, base_dir, "sales_records"))


def clean_sales_query(spark: SparkSession, base_dir: str) -> DataFrame:
    """The silver sales table, stored and read back."""
    return stored(sales_clean_from(spark, base_dir), "silver", "sales_clean", S.SALES_CLEAN)


def category_kpi_history_query(spark: SparkSession, base_dir: str) -> DataFrame:
    return category_kpi_history(read_source(spark, base_dir, "sales_records"))


def kpi_category_sales_query(spark: SparkSession, base_dir: str) -> DataFrame:
    """The gold category table, stored and read back."""
    kpi = kpi_category_sales(sales_clean_from(spark, base_dir))
    return by_revenue(stored(kpi, "gold", "kpi_category_sales", S.KPI_CATEGORY_SALES))


def monthly_category_sales_query(spark: SparkSession, base_dir: str) -> DataFrame:
    return monthly_category_sales(sales_clean_from(spark, base_dir))


def segment_category_sales_query(spark: SparkSession, base_dir: str) -> DataFrame:
    return segment_category_sales(sales_clean_from(spark, base_dir))


def discount_band_sales_query(spark: SparkSession, base_dir: str) -> DataFrame:
    return discount_band_sales(sales_clean_from(spark, base_dir))


def price_quantiles_by_category_query(spark: SparkSession, base_dir: str) -> DataFrame:
    return price_quantiles_by_category(sales_clean_from(spark, base_dir))


def revenue_share_query(spark: SparkSession, base_dir: str) -> DataFrame:
    return revenue_share(kpi_category_sales(sales_clean_from(spark, base_dir)))


def category_leaders_query(spark: SparkSession, base_dir: str) -> DataFrame:
    return category_leaders(sales_clean_from(spark, base_dir))


def category_weekday_profile_query(spark: SparkSession, base_dir: str) -> DataFrame:
    return category_weekday_profile(sales_clean_from(spark, base_dir))


def sales_anomaly_days_query(spark: SparkSession, base_dir: str) -> DataFrame:
    return sales_anomaly_days(sales_clean_from(spark, base_dir))


def late_sales_monitor_query(spark: SparkSession, base_dir: str) -> DataFrame:
    return late_sales_monitor(read_source(spark, base_dir, "sales_records"))


def sales_quarantine_query(spark: SparkSession, base_dir: str) -> DataFrame:
    """The quarantine table beside silver sales, stored and read back."""
    return stored(sales_quarantine(read_source(spark, base_dir, "sales_records")), "silver", "sales_quarantine", S.SALES_QUARANTINE)


def snapshot_changes_query(spark: SparkSession, base_dir: str, cutoff: str | None = None) -> DataFrame:
    """With no cutoff given, compare against the version as of the median
    load time, so that both versions are substantial."""
    raw = read_source(spark, base_dir, "sales_records")
    if cutoff is None:
        cutoff = raw.agg(F.percentile_approx("ingested_at", 0.5)).first()[0]
    return snapshot_changes(raw, cutoff)


# ---------------------------------------------------------------------------
# Expected results as SQL (DuckDB dialect) stating what the queries above return, over
# views named after the delivered tables. Tests compare each query with it.

_HALF_UP = "CAST(round(CAST(CAST({x} AS VARCHAR) AS DECIMAL(38,18)), {n}) AS DOUBLE)"


def _half_up(x: str, n: int) -> str:
    return _HALF_UP.format(x=x, n=n)


SALES_CLEAN_SQL = f"""
WITH usable AS (
  SELECT date_text, trim(category, ' ') AS category, price, discount_pct,
         trim(segment, ' ') AS segment, marketing_spend, units, ingested_at
  FROM sales_records WHERE price IS NOT NULL AND units IS NOT NULL
), merged AS (
  SELECT date_text, category, price, discount_pct, segment, marketing_spend, units,
         min(ingested_at) AS ingested_at
  FROM usable GROUP BY ALL
)
SELECT CASE WHEN regexp_full_match(date_text, '[0-9]{{2}}-[0-9]{{2}}-[0-9]{{4}}')
             AND substr(date_text, 7, 4) <> '0000'
            THEN CAST(try_strptime(date_text, '%d-%m-%Y') AS DATE) END AS order_date,
       category, price, discount_pct, segment, marketing_spend, units,
       {_half_up("price * (1 - discount_pct / 100.0) * units", 2)} AS revenue,
       ingested_at
FROM merged
"""

_MONEY_SUM = "CAST(round(sum(CAST(revenue AS DECIMAL(18,2))), 2) AS DOUBLE)"


def _exact_mean(x: str) -> str:
    return f"(CAST(sum(CAST({x} AS DECIMAL(30,8))) AS DOUBLE) / count({x}))"


KPI_CATEGORY_SALES_SQL = f"""
WITH clean AS ({SALES_CLEAN_SQL})
SELECT category, {_MONEY_SUM} AS total_revenue, CAST(sum(units) AS BIGINT) AS units_sold,
       {_half_up(_exact_mean("price"), 2)} AS avg_price
FROM clean GROUP BY category
ORDER BY total_revenue DESC NULLS LAST, category NULLS LAST
"""

CATEGORY_KPI_HISTORY_SQL = f"""
WITH clean AS ({SALES_CLEAN_SQL}),
loads AS (SELECT DISTINCT CAST(ingested_at AT TIME ZONE 'UTC' AS DATE) AS load_date FROM sales_records WHERE ingested_at IS NOT NULL)
SELECT load_date, category, {_MONEY_SUM} AS total_revenue, CAST(sum(units) AS BIGINT) AS units_sold, {_exact_mean("price")} AS avg_price
FROM loads JOIN clean ON CAST(ingested_at AT TIME ZONE 'UTC' AS DATE) <= load_date GROUP BY load_date, category
"""

MONTHLY_CATEGORY_SALES_SQL = f"""
WITH clean AS ({SALES_CLEAN_SQL})
SELECT CAST(date_trunc('month', order_date) AS DATE) AS month, category,
       {_MONEY_SUM} AS revenue, CAST(sum(units) AS BIGINT) AS units, count(*) AS sale_count
FROM clean WHERE order_date IS NOT NULL GROUP BY ALL
"""

SEGMENT_CATEGORY_SALES_SQL = f"""
WITH clean AS ({SALES_CLEAN_SQL})
SELECT segment, category, {_MONEY_SUM} AS total_revenue, CAST(sum(units) AS BIGINT) AS units_sold,
       {_half_up(_exact_mean("price"), 2)} AS avg_price
FROM clean GROUP BY ALL
"""

DISCOUNT_BAND_SALES_SQL = f"""
WITH clean AS ({SALES_CLEAN_SQL}),
banded AS (SELECT CAST(floor(discount_pct / 10) * 10 AS DOUBLE) AS band_start, units, revenue FROM clean)
SELECT band_start, count(*) AS sale_count, CAST(sum(units) AS BIGINT) AS units,
       {_half_up("CAST(sum(units) AS DOUBLE) / count(*)", 4)} AS mean_units,
       {_MONEY_SUM} AS revenue
FROM banded GROUP BY band_start
"""

REVENUE_SHARE_SQL = f"""
WITH kpi AS ({KPI_CATEGORY_SALES_SQL}),
t AS (SELECT sum(total_revenue) AS total FROM kpi)
SELECT category, total_revenue,
       CASE WHEN t.total <> 0 THEN {_half_up("100.0 * total_revenue / t.total", 2)} END AS share_pct
FROM kpi, t
"""

CATEGORY_LEADERS_SQL = f"""
WITH clean AS ({SALES_CLEAN_SQL}),
per AS (
  SELECT category, {_MONEY_SUM} AS revenue, {_half_up(_exact_mean("revenue"), 2)} AS avg_ticket
  FROM clean GROUP BY category
), m AS (
  SELECT 'revenue' AS measure, category, revenue AS value FROM per WHERE revenue IS NOT NULL
  UNION ALL
  SELECT 'avg_ticket', category, avg_ticket FROM per WHERE avg_ticket IS NOT NULL
)
SELECT measure, category, value FROM m
WHERE value = (SELECT max(value) FROM m m2 WHERE m2.measure = m.measure)
"""

CATEGORY_WEEKDAY_PROFILE_SQL = f"""
WITH clean AS ({SALES_CLEAN_SQL}),
d AS (SELECT category, CAST(dayofweek(order_date) + 1 AS INTEGER) AS weekday, {_MONEY_SUM} AS revenue,
             count(*) AS sale_count
      FROM clean WHERE order_date IS NOT NULL GROUP BY ALL)
SELECT category, weekday, revenue, sale_count,
       CASE WHEN sum(revenue) OVER (PARTITION BY category) <> 0
            THEN {_half_up("revenue / sum(revenue) OVER (PARTITION BY category)", 4)} END AS revenue_share
FROM d
"""

SALES_ANOMALY_DAYS_SQL = f"""
WITH clean AS ({SALES_CLEAN_SQL}),
daily AS (SELECT order_date, category, {_MONEY_SUM} AS revenue FROM clean
          WHERE order_date IS NOT NULL AND revenue IS NOT NULL GROUP BY ALL),
scored AS (
  SELECT order_date, category, revenue,
         avg(revenue) OVER w AS m, stddev_samp(revenue) OVER w AS sd, count(revenue) OVER w AS n
  FROM daily
  WINDOW w AS (PARTITION BY category ORDER BY order_date ROWS BETWEEN 28 PRECEDING AND 1 PRECEDING))
SELECT order_date, category, revenue, {_half_up("m", 2)} AS expected_revenue,
       {_half_up("(revenue - m) / sd", 2)} AS z_score
FROM scored WHERE n = 28 AND sd > 0 AND abs((revenue - m) / sd) > 3.0
"""

_VALID_DATE = (
    "coalesce(regexp_full_match(date_text, '[0-9]{2}-[0-9]{2}-[0-9]{4}') "
    "AND substr(date_text, 7, 4) <> '0000' "
    "AND try_strptime(date_text, '%d-%m-%Y') IS NOT NULL, false)"
)

LATE_SALES_MONITOR_SQL = f"""
WITH r AS (
  SELECT CAST(timezone('UTC', ingested_at) AS DATE) AS load_date,
         {_VALID_DATE} AS valid, date_text
  FROM sales_records
), d AS (
  SELECT load_date, valid,
         CASE WHEN valid THEN CAST(strptime(date_text, '%d-%m-%Y') AS DATE) END AS sale_date
  FROM r
)
SELECT load_date, count(*) AS rows, count(*) FILTER (WHERE NOT valid) AS bad_dates,
       count(*) FILTER (WHERE valid AND load_date - sale_date > 1) AS late_rows,
       CAST(max(load_date - sale_date) AS INTEGER) AS max_delay_days
FROM d GROUP BY load_date
"""

SALES_QUARANTINE_SQL = f"""
WITH r AS (
  SELECT *, row_number() OVER (
      PARTITION BY date_text, trim(category, ' '), price, discount_pct, trim(segment, ' '),
                   marketing_spend, units
      ORDER BY ingested_at, category, segment) AS copy
  FROM sales_records
), q AS (
  SELECT date_text, category, price, discount_pct, segment, marketing_spend, units, ingested_at,
         CASE WHEN price IS NULL THEN 'missing_price'
              WHEN units IS NULL THEN 'missing_units'
              WHEN copy > 1 THEN 'duplicate'
              WHEN NOT {_VALID_DATE} THEN 'bad_date'
              WHEN discount_pct IS NULL THEN 'missing_discount' END AS reason
  FROM r
)
SELECT * FROM q WHERE reason IS NOT NULL
"""
