"""Basket domain: prior order lines to the silver fact and its KPIs.

The fact has one row per kept order line, matching order row and matching
product row. Orders and products are not de-duplicated: a repeated order or
product row multiplies lines, as delivered.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from aislewise.functions import round_half_up
from aislewise.operators.dealing import task_count
from aislewise.operators.dedup import keep_first_line
from aislewise.operators.lookup import fits_broadcast, small_side
from aislewise.sources import schemas as S
from aislewise.sources.layers import stored
from aislewise.sources.tables import BasketTables, read_baskets, read_source

FACT_COLUMNS = [
    "order_id", "product_id", "product_name", "aisle", "department", "user_id",
    "order_number", "order_dow", "order_hour_of_day", "reordered",
]

#: Lines that a task joins and counts at a time, and the fewest worth a task of their own.
LINES_PER_TASK, FEWEST_LINES = 500_000, 50_000


def product_dimension(products: DataFrame, aisles: DataFrame, departments: DataFrame) -> DataFrame:
    """Products named by their aisle and department, NULL where an id matches
    nothing. Flattening the snowflake on the small side first leaves a single
    lookup join on the large fact."""
    aisle_names = small_side(aisles.select("aisle_id", "aisle"))
    department_names = small_side(departments.select("department_id", "department"))
    return (
        products.select("product_id", "product_name", "aisle_id", "department_id")
        .join(aisle_names, "aisle_id", "left")
        .join(department_names, "department_id", "left")
        .select("product_id", "product_name", "aisle", "department")
    )


def enrich_lines(
    tables: BasketTables, extra_order_columns: tuple[str, ...] = (), repeats: bool = False
) -> DataFrame:
    """The flat order-line fact from any line table (prior or train).

    One line per (order, product) is kept, paired with every order row of its
    order (lines without an order are lost) and every product row of its
    product (NULL attributes when there is none). Lines are shuffled once, by
    ``order_id``: in that order repeats are dropped, orders are joined, and
    whatever is grouped by order afterwards needs no other shuffle. The product
    dimension is broadcast when its checked size allows. A longer catalogue is
    joined by shuffle, for which lines are neither sorted nor held in memory, and
    lines then return to the task of their order. That also lets adaptive execution
    split the lines of popular products over several tasks.

    With ``repeats``, repeated lines stay, which saves sorting all lines for
    reports that read only distinct orders and products.
    """
    lines = tables.lines.select("order_id", "product_id", "add_to_cart_order", "reordered")
    tasks = task_count(lines, LINES_PER_TASK, FEWEST_LINES)
    lines = lines.repartition(tasks, "order_id")
    lines = lines if repeats else keep_first_line(lines)
    orders = tables.orders.select(
        "order_id", "user_id", "order_number", "order_dow", "order_hour_of_day", *extra_order_columns
    )
    products = product_dimension(tables.products, tables.aisles, tables.departments)
    short = fits_broadcast(products)
    fact = (
        lines.join(orders, "order_id", "inner")
        .join(products.hint("broadcast" if short else "shuffle_hash"), "product_id", "left")
        .select(*FACT_COLUMNS, *extra_order_columns)
    )
    # Reports of distinct orders and products mostly do without the catalogue, and Spark then leaves out the join.
    return fact if short or repeats else fact.repartition(tasks, "order_id")


def kpi_aisle_orders(fact: DataFrame) -> DataFrame:
    """Gold KPI per (department, aisle) name pair: lines with a product, and
    exact distinct orders and products."""
    # An order counts with its first line in the aisle, so lines are read once and
    # combined by product before they are shuffled.
    place = F.row_number().over(Window.partitionBy("order_id", "department", "aisle").orderBy("product_id"))
    first = ((place == 1) & F.col("order_id").isNotNull()).cast("int")
    products = fact.select("department", "aisle", "product_id", first.alias("_orders")).groupBy("department", "aisle", "product_id").agg(
        F.count("product_id").alias("_lines"), F.sum("_orders").alias("_orders")
    )
    return by_line_count(
        products.groupBy("department", "aisle").agg(
            F.sum("_lines").alias("line_count"),
            F.sum("_orders").alias("order_count"),
            F.count("product_id").alias("product_count"),
        )
    )


def by_line_count(kpi: DataFrame) -> DataFrame:
    """Aisles with the most lines first."""
    return kpi.orderBy(F.col("line_count").desc(), F.col("department").asc_nulls_last(), F.col("aisle").asc_nulls_last())


def kpi_product_reorder(fact: DataFrame, minimum: int = 10) -> DataFrame:
    """Gold KPI per (product_id, product_name): all lines and the mean of the
    non-NULL reorder flags, for products with at least ``minimum`` lines."""
    return by_reorder_rate(
        fact.groupBy("product_id", "product_name")
        .agg(
            F.count(F.lit(1)).alias("times_ordered"),
            round_half_up(F.avg("reordered"), 3).alias("reorder_rate"),
        )
        .filter(F.col("times_ordered") >= minimum)
    )


def by_reorder_rate(kpi: DataFrame) -> DataFrame:
    """Products with the highest reorder rate first."""
    return kpi.orderBy(F.col("reorder_rate").desc_nulls_last(), F.col("product_id").asc_nulls_last())


def fact_from(
    spark: SparkSession, base_dir: str, lines: str = "order_lines_prior", extra_order_columns: tuple[str, ...] = (),
    repeats: bool = False,
) -> DataFrame:
    return enrich_lines(read_baskets(spark, base_dir, lines), extra_order_columns, repeats)


def enrich_order_lines_query(spark: SparkSession, base_dir: str) -> DataFrame:
    """The silver order-line fact, stored and read back."""
    return stored(fact_from(spark, base_dir), "silver", "order_lines_enriched", S.ORDER_LINES_ENRICHED)


def enrich_train_lines_query(spark: SparkSession, base_dir: str) -> DataFrame:
    """The same fact of the train lines, stored and read back."""
    train = fact_from(spark, base_dir, "order_lines_train")
    return stored(train, "silver", "order_lines_train_enriched", S.ORDER_LINES_ENRICHED)


def kpi_aisle_orders_query(spark: SparkSession, base_dir: str) -> DataFrame:
    """The gold aisle table, stored and read back."""
    kpi = kpi_aisle_orders(fact_from(spark, base_dir))
    return by_line_count(stored(kpi, "gold", "kpi_aisle_orders", S.KPI_AISLE_ORDERS))


def kpi_product_reorder_query(spark: SparkSession, base_dir: str, minimum: int = 10) -> DataFrame:
    """The gold reorder table, stored and read back."""
    kpi = kpi_product_reorder(fact_from(spark, base_dir), minimum)
    return by_reorder_rate(stored(kpi, "gold", "kpi_product_reorder", S.KPI_PRODUCT_REORDER))


def unique_orders(spark: SparkSession, base_dir: str) -> DataFrame:
    """Delivered orders with repeated deliveries counted once (copies of an
    order are identical in every column but the load time)."""
    orders = read_source(spark, base_dir, "basket_orders").drop("ingested_at")
    return orders.dropDuplicates(["order_id"])


# ---------------------------------------------------------------------------
# Expected results as SQL (DuckDB dialect) over views named after the delivered tables.

_HALF_UP = "CAST(round(CAST(CAST({x} AS VARCHAR) AS DECIMAL(38,18)), {n}) AS DOUBLE)"


def _half_up(x: str, n: int) -> str:
    return _HALF_UP.format(x=x, n=n)


def _enrich_sql(lines_table: str) -> str:
    return f"""
WITH kept AS (
  SELECT order_id, product_id, add_to_cart_order, reordered FROM (
    SELECT *, row_number() OVER (PARTITION BY order_id, product_id
                                 ORDER BY add_to_cart_order, reordered NULLS LAST) AS rn
    FROM {lines_table}) WHERE rn = 1
)
SELECT l.order_id, l.product_id, p.product_name, a.aisle, d.department, o.user_id,
       o.order_number, o.order_dow, o.order_hour_of_day, l.reordered
FROM kept l
JOIN basket_orders o ON o.order_id = l.order_id
LEFT JOIN products p ON p.product_id = l.product_id
LEFT JOIN aisles a ON a.aisle_id = p.aisle_id
LEFT JOIN departments d ON d.department_id = p.department_id
"""


ORDER_LINES_ENRICHED_SQL = _enrich_sql("order_lines_prior")
TRAIN_LINES_ENRICHED_SQL = _enrich_sql("order_lines_train")

KPI_AISLE_ORDERS_SQL = f"""
WITH fact AS ({ORDER_LINES_ENRICHED_SQL})
SELECT department, aisle, count(product_id) AS line_count, count(DISTINCT order_id) AS order_count,
       count(DISTINCT product_id) AS product_count
FROM fact GROUP BY department, aisle
ORDER BY line_count DESC, department NULLS LAST, aisle NULLS LAST
"""


def kpi_product_reorder_sql(minimum: int = 10) -> str:
    return f"""
WITH fact AS ({ORDER_LINES_ENRICHED_SQL})
SELECT product_id, product_name, count(*) AS times_ordered,
       {_half_up("avg(reordered)", 3)} AS reorder_rate
FROM fact GROUP BY product_id, product_name HAVING count(*) >= {minimum}
ORDER BY reorder_rate DESC NULLS LAST, product_id NULLS LAST
"""


KPI_PRODUCT_REORDER_SQL = kpi_product_reorder_sql(10)
