"""Reports over the basket store: time patterns, basket sizes, shopper
profiles, reorder breakdowns, rankings, the hierarchy and data quality.

Every report is an aggregation of the order-line fact or of the delivered
tables with partial (map-side) aggregation, so hot products and hot orders
are combined before any shuffle.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from aislewise.functions import round_half_up
from aislewise.operators.dealing import dealt
from aislewise.operators.dedup import keep_first_line
from aislewise.operators.lookup import small_side
from aislewise.operators.relational import top_k
from aislewise.operators.scalar import attach_row, with_totals
from aislewise.plans.baskets import (
    ORDER_LINES_ENRICHED_SQL,
    fact_from,
    kpi_aisle_orders,
    kpi_product_reorder,
    kpi_product_reorder_sql,
    unique_orders,
)
from aislewise.plans.sales import SALES_CLEAN_SQL, exact_mean, exact_money_sum, sales_clean_from
from aislewise.session import cut_lineage
from aislewise.sources import schemas as S
from aislewise.sources.layers import stored
from aislewise.sources.tables import read_source


def order_time_heatmap(orders: DataFrame) -> DataFrame:
    """Distinct orders per weekday and hour of day."""
    return orders.groupBy("order_dow", "order_hour_of_day").agg(F.countDistinct("order_id").alias("order_count"))


def days_between_orders_histogram(orders: DataFrame) -> DataFrame:
    """Distinct orders per days-since-previous-order value (NULL for first
    orders), with each value's share of all orders."""
    per_value = orders.groupBy("days_since_prior_order").agg(F.countDistinct("order_id").alias("order_count"))
    with_total = with_totals(per_value, orders, F.countDistinct("order_id").alias("_all"))
    return with_total.select(
        "days_since_prior_order",
        "order_count",
        round_half_up(F.col("order_count") / F.col("_all"), 4).alias("share"),
    )


def basket_sizes(fact: DataFrame) -> DataFrame:
    """Distinct products per order (0 when every line lacks a product)."""
    return fact.groupBy("order_id").agg(F.countDistinct("product_id").alias("basket_size"))


def basket_size_distribution(fact: DataFrame) -> DataFrame:
    """How many orders have each basket size."""
    return basket_sizes(fact).groupBy("basket_size").agg(F.count(F.lit(1)).alias("order_count"))


def user_order_summary(orders: DataFrame, fact: DataFrame) -> DataFrame:
    """Per-user profile from the delivered orders and the user's fact lines."""
    from_orders = orders.groupBy("user_id").agg(
        F.countDistinct("order_id").alias("order_count"),
        F.countDistinct(F.when(F.col("eval_set") == "prior", F.col("order_id"))).alias("prior_orders"),
        round_half_up(F.avg("days_since_prior_order"), 4).alias("mean_days_between"),
    )
    lines = dealt(cut_lineage(fact.select("user_id", "product_id", "reordered")), "user_id", "product_id")
    from_lines = lines.groupBy("user_id").agg(
        F.count("product_id").alias("line_count"),
        F.countDistinct("product_id").alias("distinct_products"),
        round_half_up(F.avg("reordered"), 4).alias("reorder_ratio"),
    )
    return from_orders.join(from_lines, "user_id", "left").select(
        "user_id",
        "order_count",
        "prior_orders",
        "mean_days_between",
        F.coalesce("line_count", F.lit(0)).alias("line_count"),
        F.coalesce("distinct_products", F.lit(0)).alias("distinct_products"),
        "reorder_ratio",
    )


def department_reorder_rate(fact: DataFrame) -> DataFrame:
    """Reorder rate per (department, aisle) and per department, one pass.

    ``rollup`` computes both levels from one partial aggregation; the grouping
    id tells a rolled-up aisle from a real NULL aisle.
    """
    agg = fact.rollup("department", "aisle").agg(
        F.grouping_id("department", "aisle").alias("_gid"),
        F.count(F.lit(1)).alias("line_count"),
        round_half_up(F.avg("reordered"), 3).alias("reorder_rate"),
    )
    level = F.when(F.col("_gid") == 0, "aisle").when(F.col("_gid") == 1, "department")
    return (
        agg.withColumn("level", level)
        .filter(F.col("level").isNotNull())
        .select("level", "department", "aisle", "line_count", "reorder_rate")
    )


def cart_position_reorder(lines: DataFrame) -> DataFrame:
    """Reorder rate by cart position over the de-duplicated delivered lines."""
    kept = keep_first_line(lines.select("order_id", "product_id", "add_to_cart_order", "reordered"))
    return kept.groupBy("add_to_cart_order").agg(
        F.count(F.lit(1)).alias("line_count"),
        round_half_up(F.avg("reordered"), 3).alias("reorder_rate"),
    )


def days_gap_reorder_rate(fact_with_gap: DataFrame) -> DataFrame:
    """Reorder rate by days since the user's previous order."""
    return fact_with_gap.groupBy("days_since_prior_order").agg(
        F.count(F.lit(1)).alias("line_count"),
        round_half_up(F.avg("reordered"), 3).alias("reorder_rate"),
    )


def hourly_reorder_heatmap(fact: DataFrame) -> DataFrame:
    """Lines and reorder rate per weekday and hour of the order: when repeat
    shopping happens, next to the plain order-time heatmap."""
    return fact.groupBy("order_dow", "order_hour_of_day").agg(
        F.count(F.lit(1)).alias("line_count"),
        round_half_up(F.avg("reordered"), 3).alias("reorder_rate"),
    )


def reorder_by_order_number(fact: DataFrame) -> DataFrame:
    """Orders, lines and reorder rate by the order's position in the
    shopper's history (1st, 2nd, ... order): how repeat habits form."""
    return fact.groupBy("order_number").agg(
        F.countDistinct("order_id").alias("order_count"),
        F.count(F.lit(1)).alias("line_count"),
        round_half_up(F.avg("reordered"), 3).alias("reorder_rate"),
    )


def top_products_per_department(fact: DataFrame, k: int = 3) -> DataFrame:
    """The ``k`` most ordered products of each department.

    Counting first reduces the input of the ranking window to one row per
    (department, product); Spark then keeps only the top ``k`` per
    department before and after the shuffle (window group limit).
    """
    counts = (
        fact.filter(F.col("department").isNotNull() & F.col("product_id").isNotNull())
        .groupBy("department", "product_id")
        .agg(F.count(F.lit(1)).alias("line_count"))
    )
    w = Window.partitionBy("department").orderBy(F.col("line_count").desc(), F.col("product_id").asc())
    return (
        counts.withColumn("rank", F.row_number().over(w))
        .filter(F.col("rank") <= k)
        .select("department", "rank", "product_id", "line_count")
    )


def approx_kpi_aisle_orders(fact: DataFrame, rsd: float = 0.01) -> DataFrame:
    """The aisle KPI with HyperLogLog++ estimates of distinct orders and
    products: one fixed-size sketch per group instead of a distinct set, so
    no shuffle carries the raw ids."""
    return fact.groupBy("department", "aisle").agg(
        F.count("product_id").alias("line_count"),
        F.approx_count_distinct("order_id", rsd).alias("order_count_est"),
        F.approx_count_distinct("product_id", rsd).alias("product_count_est"),
    )


def approx_distinct_users_by_department(fact: DataFrame, rsd: float = 0.01) -> DataFrame:
    """Lines and estimated distinct shoppers per department."""
    return fact.groupBy("department").agg(
        F.count(F.lit(1)).alias("line_count"),
        F.approx_count_distinct("user_id", rsd).alias("users_est"),
    )


def product_volume_quantiles(
    kpi: DataFrame, probabilities: tuple[float, ...] = (0.25, 0.5, 0.75, 0.9, 0.99), accuracy: int = 10000
) -> DataFrame:
    """Approximate quantiles of times ordered over the products."""
    q = kpi.agg(F.percentile_approx("times_ordered", list(probabilities), accuracy).alias("q"))
    pairs = F.arrays_zip(F.array(*[F.lit(float(p)) for p in probabilities]).alias("probability"), F.col("q").alias("value"))
    return q.select(F.explode(pairs).alias("z")).select(
        F.col("z.probability").alias("probability"), F.col("z.value").cast("long").alias("value")
    )


def heavy_hitter_products(lines: DataFrame, share: float = 0.01) -> DataFrame:
    """Products holding more than ``share`` of all lines with a product.

    Per-product counts are combined map-side, so even a product in a third
    of all lines adds one row per partition to the shuffle; the counts are
    exact, well within the allowed error.
    """
    with_product = lines.filter(F.col("product_id").isNotNull())
    counts = with_product.groupBy("product_id").agg(F.count(F.lit(1)).alias("est_lines"))
    counted = with_totals(counts, with_product, F.count(F.lit(1)).alias("_total"))
    return counted.filter(F.col("est_lines") > F.lit(share) * F.col("_total")).select("product_id", "est_lines")


def stratified_line_sample(fact: DataFrame, fraction: float = 0.01, seed: int = 17, block: int = 1024) -> DataFrame:
    """Keep each fact row independently with probability ``fraction``.

    Copy ``j`` of a distinct row is kept when a hash of the row, ``j`` and
    the seed falls below ``fraction``: a draw that does not depend on how
    rows are partitioned, so reruns give the same rows. Identical rows are
    first counted map-side; the draws of a row's copies are then taken in
    blocks of ``block`` copies, and rows with more copies than one block
    have their blocks spread over tasks, so a row repeated in a large share
    of the fact is never sampled inside one task. The fact is read once: the
    rows drawn so far are stored with the blocks that are still to be drawn.
    """
    cols = fact.columns
    distinct = fact.groupBy(*cols).agg(F.count(F.lit(1)).alias("_c")).withColumn(
        "_h", F.xxhash64(F.lit(seed), *[F.col(c) for c in cols])
    )
    starts = F.sequence(F.lit(0), ((F.col("_c") - 1) / F.lit(block)).cast("long"))
    threshold = int(fraction * float(1 << 53))
    kept = F.expr(
        f"aggregate(sequence(_b * {block} + 1, least(_c, (_b + 1) * {block})), 0, "
        f"(acc, j) -> acc + if((xxhash64(_h, j) & {(1 << 53) - 1}) < {threshold}, 1, 0))"
    )
    drawn = distinct.withColumn("_b", F.explode(starts)).withColumn("_k", F.when(F.col("_c") <= block, kept))
    drawn = cut_lineage(drawn.filter(F.col("_k").isNull() | (F.col("_k") > 0)))
    large = drawn.filter(F.col("_k").isNull()).repartition("_h", "_b").withColumn("_k", kept)
    blocks = drawn.filter(F.col("_k").isNotNull()).unionByName(large).filter(F.col("_k") > 0)
    rows = blocks.select(F.explode(F.array_repeat(F.struct(*[F.col(c) for c in cols]), F.col("_k"))).alias("_r"))
    return rows.select(*[F.col(f"_r.{c}").alias(c) for c in cols])


def user_product_history(fact: DataFrame) -> DataFrame:
    """Per user and product: orders with it, first and last order number,
    the user's orders and the share of them holding the product."""
    with_product = fact.filter(F.col("product_id").isNotNull()).select("user_id", "product_id", "order_id", "order_number")
    with_product = cut_lineage(with_product.distinct())
    pairs = dealt(with_product, "user_id", "product_id").groupBy("user_id", "product_id").agg(
        F.countDistinct("order_id").alias("orders_with_product"),
        F.min("order_number").alias("first_order_number"),
        F.max("order_number").alias("last_order_number"),
    )
    users = with_product.groupBy("user_id").agg(F.countDistinct("order_id").alias("user_orders"))
    return pairs.join(users, "user_id").select(
        "user_id", "product_id", "orders_with_product", "first_order_number", "last_order_number", "user_orders",
        round_half_up(F.col("orders_with_product") / F.col("user_orders"), 4).alias("purchase_share"),
    )


def executive_totals(sales_clean: DataFrame, fact: DataFrame) -> DataFrame:
    """One row of headline figures from both domains."""
    sales_row = sales_clean.agg(
        exact_money_sum("revenue").alias("total_revenue"),
        F.sum("units").cast("long").alias("units_sold"),
        round_half_up(exact_mean("price"), 2).alias("avg_price"),
    )
    basket_row = fact.agg(
        F.countDistinct("order_id").alias("order_count"),
        F.countDistinct("product_id").alias("product_count"),
        F.countDistinct("department").alias("department_count"),
        F.countDistinct("aisle").alias("aisle_count"),
    )
    return attach_row(sales_row, basket_row)


def department_orders(fact: DataFrame) -> DataFrame:
    """Per department: lines, distinct orders and products, and the sum of
    its aisles' distinct order counts (distinct (aisle, order) pairs)."""
    # An order counts with its first line in the department, and with its first in each
    # aisle: there the rank by aisle is the line's own number.
    in_order = Window.partitionBy("order_id", "department").orderBy("aisle")
    lines = fact.select("order_id", "department", "product_id", F.row_number().over(in_order).alias("_n"), F.rank().over(in_order).alias("_rank"))
    products = lines.groupBy("department", "product_id").agg(
        F.count("product_id").alias("_lines"),
        F.count_if((F.col("_n") == 1) & F.col("order_id").isNotNull()).alias("_orders"),
        F.count_if(F.col("_n") == F.col("_rank")).alias("_aisle_orders"),
    )
    return products.groupBy("department").agg(
        F.sum("_lines").alias("line_count"),
        F.sum("_orders").alias("order_count"),
        F.count("product_id").alias("product_count"),
        F.sum("_aisle_orders").alias("aisle_order_sum"),
    )


def hierarchy_rollup(fact: DataFrame) -> DataFrame:
    """Lines per aisle, department and overall, each with its share of the
    parent. The fact is counted once per aisle; departments and the total, which
    is there for an empty fact too, are sums of those counts."""
    aisles = cut_lineage(
        fact.filter(F.col("product_id").isNotNull()).groupBy("department", "aisle").agg(F.count(F.lit(1)).alias("line_count"))
    )
    no_name = F.lit(None).cast("string")
    departments = aisles.groupBy("department").agg(F.sum("line_count").alias("line_count"))
    total = departments.agg(F.coalesce(F.sum("line_count"), F.lit(0)).alias("line_count"))
    share = lambda parent: round_half_up(F.col("line_count") / parent, 4).alias("parent_share")
    in_department = F.sum("line_count").over(Window.partitionBy("department"))
    columns = ["department", "aisle", "line_count"]
    return (
        aisles.select(F.lit("aisle").alias("level"), *columns, share(in_department))
        .unionByName(attach_row(departments, total.withColumnRenamed("line_count", "_total")).withColumn("aisle", no_name)
                     .select(F.lit("department").alias("level"), *columns, share(F.col("_total"))))
        .unionByName(total.select(F.lit("total").alias("level"), no_name.alias("department"), no_name.alias("aisle"), "line_count",
                                  F.lit(1.0).alias("parent_share")))
    )


def catalog_hierarchy(products: DataFrame, aisles: DataFrame, departments: DataFrame, lines: DataFrame) -> DataFrame:
    """Catalogue products per (department, aisle) and how many were ordered."""
    named = (
        products.filter(F.col("product_id").isNotNull())
        .join(small_side(aisles.select("aisle_id", "aisle")), "aisle_id", "left")
        .join(small_side(departments.select("department_id", "department")), "department_id", "left")
        .select("department", "aisle", "product_id")
        .distinct()
    )
    ordered = lines.filter(F.col("product_id").isNotNull()).select("product_id").distinct().withColumn("_ordered", F.lit(1))
    return (
        named.join(ordered, "product_id", "left")
        .groupBy("department", "aisle")
        .agg(F.count(F.lit(1)).alias("catalog_products"), F.count("_ordered").alias("ordered_products"))
    )


def top_reorder_products(kpi: DataFrame, k: int = 10) -> DataFrame:
    """The ``k`` products with the highest reorder rate (a top-k report)."""
    order = [
        F.col("reorder_rate").desc(), F.col("times_ordered").desc(), F.col("product_id").asc(),
        F.col("product_name").asc_nulls_last(),
    ]
    top = top_k(kpi.filter(F.col("reorder_rate").isNotNull()), order, k)
    return top.select("rank", "product_id", "product_name", "times_ordered", "reorder_rate")


def busiest_departments(fact: DataFrame, k: int = 5) -> DataFrame:
    """The ``k`` departments with the most distinct orders."""
    per = (
        fact.filter(F.col("department").isNotNull())
        .groupBy("department")
        .agg(F.countDistinct("order_id").alias("order_count"), F.count("product_id").alias("line_count"))
    )
    order = [F.col("order_count").desc(), F.col("line_count").desc(), F.col("department").asc()]
    return top_k(per, order, k).select("rank", "department", "order_count", "line_count")


def busiest_aisles(kpi: DataFrame, k: int = 10) -> DataFrame:
    """The ``k`` aisles with the most ordered lines, from the aisle KPI."""
    order = [
        F.col("line_count").desc(), F.col("order_count").desc(), F.col("department").asc_nulls_last(),
        F.col("aisle").asc(),
    ]
    return top_k(kpi.filter(F.col("aisle").isNotNull()), order, k).select(
        "rank", "department", "aisle", "line_count", "order_count"
    )


def volume_vs_reorder(kpi: DataFrame, width: int = 5) -> DataFrame:
    """Products and mean reorder rate per volume band, with the overall
    Pearson correlation of volume and rate on every row."""
    bands = kpi.groupBy((F.floor(F.col("times_ordered") / width) * width).cast("long").alias("band_start")).agg(
        F.count(F.lit(1)).alias("product_count"),
        round_half_up(F.avg("reorder_rate"), 4).alias("mean_rate"),
    )
    rated = kpi.filter(F.col("reorder_rate").isNotNull())
    volume, rate = F.col("times_ordered").cast("double"), F.col("reorder_rate")
    # NULL where either column does not vary, as the correlation is undefined.
    corr = F.try_divide(F.covar_pop(volume, rate), F.stddev_pop(volume) * F.stddev_pop(rate))
    return with_totals(bands, rated, corr.alias("correlation"))


def search_products(products: DataFrame, text: str) -> DataFrame:
    """Products whose name contains ``text`` literally, ignoring case."""
    needle = F.lower(F.lit(text))
    return products.filter(F.lower(F.col("product_name")).contains(needle))


def conflicting_line_flags(lines: DataFrame) -> DataFrame:
    """Repeated (order, product) lines, whether their flags disagree and the
    flag of the line the fact keeps."""
    kept = F.min_by("reordered", F.struct(F.col("add_to_cart_order"), F.col("reordered").isNull(), F.col("reordered")))
    return (
        lines.filter(F.col("product_id").isNotNull())
        .groupBy("order_id", "product_id")
        .agg(
            F.count(F.lit(1)).alias("line_count"),
            (F.bool_or(F.col("reordered") == 0) & F.bool_or(F.col("reordered") == 1)).alias("_conflict"),
            kept.alias("kept_reordered"),
        )
        .filter(F.col("line_count") >= 2)
        .select("order_id", "product_id", "line_count", F.coalesce("_conflict", F.lit(False)).alias("has_conflict"), "kept_reordered")
    )


def order_line_quarantine(lines: DataFrame, orders: DataFrame, products: DataFrame) -> DataFrame:
    """Delivered lines that the fact build drops or degrades, with the first
    reason that applies. Existence checks are joins against distinct keys,
    so repeated orders or products never multiply lines here. Row ids are
    drawn on the scan of the delivered lines, whose partitions are the same
    on every read."""
    cols = lines.columns
    ided = lines.withColumns({"_rid": F.monotonically_increasing_id(), "_key": F.struct("order_id", "product_id")})
    # The line the fact keeps per (order, product), found map-side combined
    # and joined back on the key, so a hot key is split, not gathered.
    winner = F.struct(
        F.col("add_to_cart_order"), F.col("reordered").isNull(), F.col("reordered"), F.col("ingested_at"), F.col("_rid")
    )
    kept = ided.groupBy("_key").agg(F.min(winner)["_rid"].alias("_kept"))
    order_ids = orders.select("order_id").distinct().withColumn("_has_order", F.lit(True))
    product_ids = products.filter(F.col("product_id").isNotNull()).select("product_id").distinct().withColumn("_has_product", F.lit(True))
    flagged = (
        ided.join(kept, "_key", "left")
        .join(order_ids, "order_id", "left")
        .join(small_side(product_ids), "product_id", "left")
    )
    reason = (
        F.when(F.col("product_id").isNull(), "null_product")
        .when(F.col("_rid") != F.col("_kept"), "duplicate_key")
        .when(F.col("_has_order").isNull(), "orphan_order")
        .when(F.col("_has_product").isNull(), "unknown_product")
        .when(F.col("reordered").isNull(), "null_flag")
    )
    return flagged.withColumn("reason", reason).filter(F.col("reason").isNotNull()).select(*cols, "reason")


def product_catalog_audit(products: DataFrame, aisles: DataFrame, departments: DataFrame) -> DataFrame:
    """Catalogue products with repeated rows, conflicting attributes, missing
    names or ids that match no aisle or department."""
    aisle_ids = small_side(aisles.select("aisle_id").distinct().withColumn("_aisle_ok", F.lit(True)))
    department_ids = small_side(departments.select("department_id").distinct().withColumn("_dept_ok", F.lit(True)))
    checked = products.join(aisle_ids, "aisle_id", "left").join(department_ids, "department_id", "left")
    row = F.struct("product_name", "aisle_id", "department_id")
    audit = checked.groupBy("product_id").agg(
        F.count(F.lit(1)).alias("row_count"),
        F.count_distinct(row).alias("variants"),
        F.bool_or(F.col("product_name").isNull()).alias("missing_name"),
        F.bool_or(F.col("_aisle_ok").isNull()).alias("unknown_aisle"),
        F.bool_or(F.col("_dept_ok").isNull()).alias("unknown_department"),
    )
    return audit.filter(
        (F.col("row_count") > 1) | F.col("missing_name") | F.col("unknown_aisle") | F.col("unknown_department")
    )


# ---------------------------------------------------------------------------
# Queries over a folder of delivered tables.


def order_time_heatmap_query(spark: SparkSession, base_dir: str) -> DataFrame:
    return order_time_heatmap(read_source(spark, base_dir, "basket_orders"))


def days_between_orders_histogram_query(spark: SparkSession, base_dir: str) -> DataFrame:
    return days_between_orders_histogram(read_source(spark, base_dir, "basket_orders"))


def basket_size_distribution_query(spark: SparkSession, base_dir: str) -> DataFrame:
    return basket_size_distribution(fact_from(spark, base_dir))


def user_order_summary_query(spark: SparkSession, base_dir: str) -> DataFrame:
    return user_order_summary(unique_orders(spark, base_dir), fact_from(spark, base_dir))


def department_reorder_rate_query(spark: SparkSession, base_dir: str) -> DataFrame:
    return department_reorder_rate(fact_from(spark, base_dir))


def cart_position_reorder_query(spark: SparkSession, base_dir: str) -> DataFrame:
    return cart_position_reorder(read_source(spark, base_dir, "order_lines_prior"))


def days_gap_reorder_rate_query(spark: SparkSession, base_dir: str) -> DataFrame:
    return days_gap_reorder_rate(fact_from(spark, base_dir, extra_order_columns=("days_since_prior_order",)))


def hourly_reorder_heatmap_query(spark: SparkSession, base_dir: str) -> DataFrame:
    return hourly_reorder_heatmap(fact_from(spark, base_dir))


def reorder_by_order_number_query(spark: SparkSession, base_dir: str) -> DataFrame:
    return reorder_by_order_number(fact_from(spark, base_dir))


def top_products_per_department_query(spark: SparkSession, base_dir: str, k: int = 3) -> DataFrame:
    return top_products_per_department(fact_from(spark, base_dir), k)


def approx_kpi_aisle_orders_query(spark: SparkSession, base_dir: str) -> DataFrame:
    return approx_kpi_aisle_orders(fact_from(spark, base_dir))


def approx_distinct_users_by_department_query(spark: SparkSession, base_dir: str) -> DataFrame:
    return approx_distinct_users_by_department(fact_from(spark, base_dir))


def product_volume_quantiles_query(spark: SparkSession, base_dir: str) -> DataFrame:
    return product_volume_quantiles(kpi_product_reorder(fact_from(spark, base_dir), minimum=1))


def heavy_hitter_products_query(spark: SparkSession, base_dir: str, share: float = 0.01) -> DataFrame:
    return heavy_hitter_products(read_source(spark, base_dir, "order_lines_prior"), share)


def stratified_line_sample_query(spark: SparkSession, base_dir: str, fraction: float = 0.01, seed: int = 17) -> DataFrame:
    return stratified_line_sample(fact_from(spark, base_dir), fraction, seed)


def user_product_history_query(spark: SparkSession, base_dir: str) -> DataFrame:
    return user_product_history(fact_from(spark, base_dir, repeats=True))


def executive_totals_query(spark: SparkSession, base_dir: str) -> DataFrame:
    return executive_totals(sales_clean_from(spark, base_dir), fact_from(spark, base_dir, repeats=True))


def department_orders_query(spark: SparkSession, base_dir: str) -> DataFrame:
    return department_orders(fact_from(spark, base_dir))


def hierarchy_rollup_query(spark: SparkSession, base_dir: str) -> DataFrame:
    return hierarchy_rollup(fact_from(spark, base_dir))


def catalog_hierarchy_query(spark: SparkSession, base_dir: str) -> DataFrame:
    return catalog_hierarchy(
        read_source(spark, base_dir, "products"),
        read_source(spark, base_dir, "aisles"),
        read_source(spark, base_dir, "departments"),
        read_source(spark, base_dir, "order_lines_prior"),
    )


def top_reorder_products_query(spark: SparkSession, base_dir: str, k: int = 10, minimum: int = 10) -> DataFrame:
    return top_reorder_products(kpi_product_reorder(fact_from(spark, base_dir), minimum), k)


def busiest_departments_query(spark: SparkSession, base_dir: str, k: int = 5) -> DataFrame:
    return busiest_departments(fact_from(spark, base_dir), k)


def busiest_aisles_query(spark: SparkSession, base_dir: str, k: int = 10) -> DataFrame:
    return busiest_aisles(kpi_aisle_orders(fact_from(spark, base_dir)), k)


def volume_vs_reorder_query(spark: SparkSession, base_dir: str, width: int = 5, minimum: int = 10) -> DataFrame:
    return volume_vs_reorder(kpi_product_reorder(fact_from(spark, base_dir), minimum), width)


def search_products_query(spark: SparkSession, base_dir: str, text: str = "organic") -> DataFrame:
    return search_products(read_source(spark, base_dir, "products"), text)


def conflicting_line_flags_query(spark: SparkSession, base_dir: str) -> DataFrame:
    return conflicting_line_flags(read_source(spark, base_dir, "order_lines_prior"))


def order_line_quarantine_query(spark: SparkSession, base_dir: str) -> DataFrame:
    """The quarantine table beside the order-line fact, stored and read back."""
    rows = order_line_quarantine(
        read_source(spark, base_dir, "order_lines_prior"),
        read_source(spark, base_dir, "basket_orders"),
        read_source(spark, base_dir, "products"),
    )
    return stored(rows, "silver", "order_line_quarantine", S.ORDER_LINE_QUARANTINE)


def product_catalog_audit_query(spark: SparkSession, base_dir: str) -> DataFrame:
    return product_catalog_audit(
        read_source(spark, base_dir, "products"),
        read_source(spark, base_dir, "aisles"),
        read_source(spark, base_dir, "departments"),
    )


# ---------------------------------------------------------------------------
# Expected results as SQL (DuckDB dialect) over views named after the delivered tables.


_HALF_UP = "CAST(round(CAST(CAST({x} AS VARCHAR) AS DECIMAL(38,18)), {n}) AS DOUBLE)"


def _half_up(x: str, n: int) -> str:
    return _HALF_UP.format(x=x, n=n)


_FACT = f"fact AS ({ORDER_LINES_ENRICHED_SQL})"
_UNIQUE_ORDERS = "uo AS (SELECT DISTINCT ON (order_id) * EXCLUDE (ingested_at) FROM basket_orders)"

ORDER_TIME_HEATMAP_SQL = """
SELECT order_dow, order_hour_of_day, count(DISTINCT order_id) AS order_count
FROM basket_orders GROUP BY ALL
"""

DAYS_BETWEEN_ORDERS_HISTOGRAM_SQL = f"""
WITH t AS (SELECT count(DISTINCT order_id) AS n FROM basket_orders),
h AS (SELECT days_since_prior_order, count(DISTINCT order_id) AS order_count FROM basket_orders GROUP BY ALL)
SELECT days_since_prior_order, order_count, {_half_up("order_count / t.n", 4)} AS share FROM h, t
"""

BASKET_SIZE_DISTRIBUTION_SQL = f"""
WITH {_FACT}, s AS (SELECT order_id, count(DISTINCT product_id) AS basket_size FROM fact GROUP BY order_id)
SELECT basket_size, count(*) AS order_count FROM s GROUP BY basket_size
"""

USER_ORDER_SUMMARY_SQL = f"""
WITH {_FACT}, {_UNIQUE_ORDERS},
o AS (SELECT user_id, count(DISTINCT order_id) AS order_count,
             count(DISTINCT order_id) FILTER (WHERE eval_set = 'prior') AS prior_orders,
             {_half_up("avg(days_since_prior_order)", 4)} AS mean_days_between
      FROM uo GROUP BY user_id),
l AS (SELECT user_id, count(product_id) AS line_count, count(DISTINCT product_id) AS distinct_products,
             {_half_up("avg(reordered)", 4)} AS reorder_ratio FROM fact GROUP BY user_id)
SELECT o.user_id, order_count, prior_orders, mean_days_between, coalesce(line_count, 0) AS line_count,
       coalesce(distinct_products, 0) AS distinct_products, reorder_ratio
FROM o LEFT JOIN l USING (user_id)
"""

DEPARTMENT_REORDER_RATE_SQL = f"""
WITH {_FACT}
SELECT 'aisle' AS level, department, aisle, count(*) AS line_count, {_half_up("avg(reordered)", 3)} AS reorder_rate
FROM fact GROUP BY department, aisle
UNION ALL
SELECT 'department', department, NULL, count(*), {_half_up("avg(reordered)", 3)} FROM fact GROUP BY department
"""

CART_POSITION_REORDER_SQL = f"""
WITH kept AS (
  SELECT * FROM (SELECT *, row_number() OVER (PARTITION BY order_id, product_id
                 ORDER BY add_to_cart_order, reordered NULLS LAST) AS rn FROM order_lines_prior) WHERE rn = 1)
SELECT add_to_cart_order, count(*) AS line_count, {_half_up("avg(reordered)", 3)} AS reorder_rate
FROM kept GROUP BY add_to_cart_order
"""

DAYS_GAP_REORDER_RATE_SQL = f"""
WITH {_FACT}, {_UNIQUE_ORDERS}
SELECT uo.days_since_prior_order, count(*) AS line_count, {_half_up("avg(reordered)", 3)} AS reorder_rate
FROM fact JOIN uo USING (order_id) GROUP BY uo.days_since_prior_order
"""

HOURLY_REORDER_HEATMAP_SQL = f"""
WITH {_FACT}
SELECT order_dow, order_hour_of_day, count(*) AS line_count, {_half_up("avg(reordered)", 3)} AS reorder_rate
FROM fact GROUP BY ALL
"""

REORDER_BY_ORDER_NUMBER_SQL = f"""
WITH {_FACT}
SELECT order_number, count(DISTINCT order_id) AS order_count, count(*) AS line_count,
       {_half_up("avg(reordered)", 3)} AS reorder_rate
FROM fact GROUP BY order_number
"""

TOP_PRODUCTS_PER_DEPARTMENT_SQL = f"""
WITH {_FACT}, c AS (
  SELECT department, product_id, count(*) AS line_count FROM fact
  WHERE department IS NOT NULL AND product_id IS NOT NULL GROUP BY ALL),
r AS (SELECT *, CAST(row_number() OVER (PARTITION BY department ORDER BY line_count DESC, product_id) AS INTEGER) AS rank FROM c)
SELECT department, rank, product_id, line_count FROM r WHERE rank <= 3
"""

USER_PRODUCT_HISTORY_SQL = f"""
WITH {_FACT}, f AS (SELECT * FROM fact WHERE product_id IS NOT NULL),
p AS (SELECT user_id, product_id, count(DISTINCT order_id) AS orders_with_product,
             min(order_number) AS first_order_number, max(order_number) AS last_order_number
      FROM f GROUP BY ALL),
u AS (SELECT user_id, count(DISTINCT order_id) AS user_orders FROM f GROUP BY user_id)
SELECT p.user_id, product_id, orders_with_product, first_order_number, last_order_number, user_orders,
       {_half_up("orders_with_product / user_orders", 4)} AS purchase_share
FROM p JOIN u USING (user_id)
"""

EXECUTIVE_TOTALS_SQL = f"""
WITH clean AS ({SALES_CLEAN_SQL}), {_FACT},
s AS (SELECT CAST(round(sum(CAST(revenue AS DECIMAL(18,2))), 2) AS DOUBLE) AS total_revenue,
             CAST(sum(units) AS BIGINT) AS units_sold,
             {_half_up("CAST(sum(CAST(price AS DECIMAL(30,8))) AS DOUBLE) / count(price)", 2)} AS avg_price FROM clean),
b AS (SELECT count(DISTINCT order_id) AS order_count, count(DISTINCT product_id) AS product_count,
             count(DISTINCT department) AS department_count, count(DISTINCT aisle) AS aisle_count FROM fact)
SELECT * FROM s, b
"""

DEPARTMENT_ORDERS_SQL = f"""
WITH {_FACT}
SELECT department, count(product_id) AS line_count, count(DISTINCT order_id) AS order_count,
       count(DISTINCT product_id) AS product_count, count(DISTINCT (aisle, order_id)) AS aisle_order_sum
FROM fact GROUP BY department
"""

HIERARCHY_ROLLUP_SQL = f"""
WITH {_FACT}, f AS (SELECT * FROM fact WHERE product_id IS NOT NULL),
a AS (SELECT department, aisle, count(*) AS n FROM f GROUP BY ALL),
d AS (SELECT department, count(*) AS n FROM f GROUP BY ALL),
t AS (SELECT count(*) AS n FROM f)
SELECT 'aisle' AS level, a.department, a.aisle, a.n AS line_count, {_half_up("a.n / d.n", 4)} AS parent_share
FROM a JOIN d ON a.department IS NOT DISTINCT FROM d.department
UNION ALL
SELECT 'department', d.department, NULL, d.n, {_half_up("d.n / t.n", 4)} FROM d, t
UNION ALL
SELECT 'total', NULL, NULL, t.n, 1.0 FROM t
"""

CATALOG_HIERARCHY_SQL = """
WITH named AS (
  SELECT DISTINCT d.department, a.aisle, p.product_id FROM products p
  LEFT JOIN aisles a ON a.aisle_id = p.aisle_id LEFT JOIN departments d ON d.department_id = p.department_id
  WHERE p.product_id IS NOT NULL),
ordered AS (SELECT DISTINCT product_id FROM order_lines_prior WHERE product_id IS NOT NULL)
SELECT department, aisle, count(*) AS catalog_products, count(o.product_id) AS ordered_products
FROM named LEFT JOIN ordered o USING (product_id) GROUP BY department, aisle
"""

TOP_REORDER_PRODUCTS_SQL = f"""
WITH kpi AS ({kpi_product_reorder_sql(10)})
SELECT CAST(row_number() OVER (ORDER BY reorder_rate DESC, times_ordered DESC, product_id, product_name NULLS LAST) AS INTEGER) AS rank,
       product_id, product_name, times_ordered, reorder_rate
FROM kpi WHERE reorder_rate IS NOT NULL
ORDER BY rank LIMIT 10
"""

BUSIEST_DEPARTMENTS_SQL = f"""
WITH {_FACT}, d AS (
  SELECT department, count(DISTINCT order_id) AS order_count, count(product_id) AS line_count
  FROM fact WHERE department IS NOT NULL GROUP BY department)
SELECT CAST(row_number() OVER (ORDER BY order_count DESC, line_count DESC, department) AS INTEGER) AS rank,
       department, order_count, line_count
FROM d ORDER BY rank LIMIT 5
"""

BUSIEST_AISLES_SQL = f"""
WITH {_FACT}, k AS (
  SELECT department, aisle, count(product_id) AS line_count, count(DISTINCT order_id) AS order_count
  FROM fact GROUP BY department, aisle)
SELECT CAST(row_number() OVER (ORDER BY line_count DESC, order_count DESC, department NULLS LAST, aisle) AS INTEGER) AS rank,
       department, aisle, line_count, order_count
FROM k WHERE aisle IS NOT NULL ORDER BY rank LIMIT 10
"""

VOLUME_VS_REORDER_SQL = f"""
WITH kpi AS ({kpi_product_reorder_sql(10)}),
c AS (SELECT corr(CAST(times_ordered AS DOUBLE), reorder_rate) AS correlation FROM kpi WHERE reorder_rate IS NOT NULL)
SELECT CAST(floor(times_ordered / 5) * 5 AS BIGINT) AS band_start, count(*) AS product_count,
       {_half_up("avg(reorder_rate)", 4)} AS mean_rate, any_value(c.correlation) AS correlation
FROM kpi, c GROUP BY 1
"""

SEARCH_PRODUCTS_SQL = """
SELECT * FROM products WHERE contains(lower(product_name), lower('organic'))
"""

CONFLICTING_LINE_FLAGS_SQL = """
WITH l AS (SELECT * FROM order_lines_prior WHERE product_id IS NOT NULL),
k AS (SELECT order_id, product_id, reordered AS kept_reordered FROM (
        SELECT *, row_number() OVER (PARTITION BY order_id, product_id ORDER BY add_to_cart_order, reordered NULLS LAST) AS rn
        FROM l) WHERE rn = 1),
g AS (SELECT order_id, product_id, count(*) AS line_count,
             coalesce(bool_or(reordered = 0) AND bool_or(reordered = 1), false) AS has_conflict
      FROM l GROUP BY ALL HAVING count(*) >= 2)
SELECT g.order_id, g.product_id, line_count, has_conflict, kept_reordered FROM g JOIN k USING (order_id, product_id)
"""

ORDER_LINE_QUARANTINE_SQL = """
WITH r AS (
  SELECT *, row_number() OVER (PARTITION BY order_id, product_id
                               ORDER BY add_to_cart_order, reordered NULLS LAST, ingested_at) AS copy
  FROM order_lines_prior),
q AS (
  SELECT order_id, product_id, add_to_cart_order, reordered, ingested_at,
         CASE WHEN product_id IS NULL THEN 'null_product'
              WHEN copy > 1 THEN 'duplicate_key'
              WHEN order_id NOT IN (SELECT order_id FROM basket_orders) THEN 'orphan_order'
              WHEN product_id NOT IN (SELECT product_id FROM products WHERE product_id IS NOT NULL) THEN 'unknown_product'
              WHEN reordered IS NULL THEN 'null_flag' END AS reason
  FROM r)
SELECT * FROM q WHERE reason IS NOT NULL
"""

PRODUCT_CATALOG_AUDIT_SQL = """
WITH p AS (
  SELECT p.*, a.aisle_id IS NOT NULL AS aisle_ok, d.department_id IS NOT NULL AS dept_ok FROM products p
  LEFT JOIN (SELECT DISTINCT aisle_id FROM aisles) a ON a.aisle_id = p.aisle_id
  LEFT JOIN (SELECT DISTINCT department_id FROM departments) d ON d.department_id = p.department_id),
g AS (
  SELECT product_id, count(*) AS row_count,
         count(DISTINCT (product_name, aisle_id, department_id)) AS variants,
         bool_or(product_name IS NULL) AS missing_name, bool_or(NOT aisle_ok) AS unknown_aisle,
         bool_or(NOT dept_ok) AS unknown_department
  FROM p GROUP BY product_id)
SELECT * FROM g WHERE row_count > 1 OR missing_name OR unknown_aisle OR unknown_department
"""
