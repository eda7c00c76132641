"""Co-purchase mining over the order-line fact: product pairs, association
rules, frequent itemsets, co-purchase clusters and product centrality.

A basket is the set of distinct products (non-NULL) of one order in the
fact; N is the number of non-empty baskets.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from aislewise.operators.graph import connected_components, weighted_pagerank
from aislewise.operators.itemsets import (
    association_rules,
    basket_count,
    default_min_baskets,
    frequent_itemsets,
    item_support,
    pair_counts,
)
from aislewise.operators.lookup import small_side
from aislewise.plans.baskets import ORDER_LINES_ENRICHED_SQL, fact_from
from aislewise.session import cut_lineage


def baskets_of(fact: DataFrame) -> DataFrame:
    """Distinct (basket, item) rows: orders and their non-NULL products."""
    return (
        fact.filter(F.col("product_id").isNotNull())
        .select(F.col("order_id").alias("basket"), F.col("product_id").alias("item"))
        .distinct()
    )


def product_pair_counts(fact: DataFrame, min_orders: int = 20) -> DataFrame:
    """Orders holding each product pair (product_a < product_b), kept when
    at least ``min_orders``."""
    return pair_counts(cut_lineage(baskets_of(fact)), min_orders).select(
        F.col("item_a").alias("product_a"), F.col("item_b").alias("product_b"),
        F.col("pair_baskets").alias("order_count"),
    )


def product_association_rules(fact: DataFrame, min_orders: int = 20, min_confidence: float = 0.1) -> DataFrame:
    return association_rules(baskets_of(fact), min_orders, min_confidence).select(
        "antecedent", "consequent", F.col("pair_baskets").alias("pair_orders"), "support", "confidence", "lift"
    )


def product_itemsets(fact: DataFrame, min_orders: int | None = None) -> DataFrame:
    """Product sets of every size bought together in at least ``min_orders``
    orders (default: 1% of baskets rounded up, at least 2)."""
    baskets = cut_lineage(baskets_of(fact))
    if min_orders is None:
        min_orders = default_min_baskets(basket_count(baskets))
    return frequent_itemsets(baskets, min_orders)


def copurchase_edges(fact: DataFrame, min_orders: int = 20, max_share: float | None = None) -> DataFrame:
    """Links between products bought together in at least ``min_orders``
    orders, optionally leaving out products in more than ``max_share`` of
    all baskets (near-universal products link everything)."""
    baskets = cut_lineage(baskets_of(fact))
    if max_share is not None:
        most = max_share * basket_count(baskets)
        common = cut_lineage(item_support(baskets).filter(F.col("baskets") > F.lit(most)).select("item"))
        # Few products can be in so many baskets, so lines are not shuffled for them.
        baskets = baskets.join(small_side(common), "item", "left_anti")
    return pair_counts(baskets, min_orders).select(
        F.col("item_a").alias("src"), F.col("item_b").alias("dst"), F.col("pair_baskets").alias("weight")
    )


def copurchase_components(fact: DataFrame, min_orders: int = 20, max_share: float = 0.05) -> DataFrame:
    """Clusters of products connected by frequent co-purchase."""
    comps = connected_components(copurchase_edges(fact, min_orders, max_share))
    return comps.select(F.col("node").alias("product_id"), "component", "component_size")


def copurchase_rank(fact: DataFrame, min_orders: int = 20) -> DataFrame:
    """PageRank of products in the co-purchase graph weighted by order count."""
    ranks = weighted_pagerank(copurchase_edges(fact, min_orders))
    return ranks.select(F.col("node").alias("product_id"), "score")


def aisle_affinity(fact: DataFrame, min_orders: int = 20) -> DataFrame:
    """How much more often two aisles share a basket than chance would have
    it: for each pair of aisles (by name) in at least ``min_orders`` baskets,
    the baskets holding both, and lift = both * N / (baskets with a *
    baskets with b). The item-level pair counting, with aisles as items."""
    bought = fact.filter(F.col("product_id").isNotNull())
    bought = cut_lineage(bought.select(F.col("order_id").alias("basket"), F.col("aisle").alias("item")).distinct())
    total = basket_count(bought)
    aisles = bought.filter(F.col("item").isNotNull())
    pairs = pair_counts(aisles, min_orders)
    support = item_support(aisles)
    a = support.select(F.col("item").alias("item_a"), F.col("baskets").alias("_a"))
    b = support.select(F.col("item").alias("item_b"), F.col("baskets").alias("_b"))
    return pairs.join(a, "item_a").join(b, "item_b").select(
        F.col("item_a").alias("aisle_a"), F.col("item_b").alias("aisle_b"),
        F.col("pair_baskets").alias("order_count"),
        (F.col("pair_baskets") * F.lit(float(total)) / (F.col("_a") * F.col("_b"))).alias("lift"),
    )


def aisle_affinity_query(spark: SparkSession, base_dir: str, min_orders: int = 20) -> DataFrame:
    return aisle_affinity(fact_from(spark, base_dir, repeats=True), min_orders)


def product_pair_counts_query(spark: SparkSession, base_dir: str, min_orders: int = 20) -> DataFrame:
    return product_pair_counts(fact_from(spark, base_dir, repeats=True), min_orders)


def association_rules_query(spark: SparkSession, base_dir: str, min_orders: int = 20,
                            min_confidence: float = 0.1) -> DataFrame:
    return product_association_rules(fact_from(spark, base_dir, repeats=True), min_orders, min_confidence)


def frequent_itemsets_query(spark: SparkSession, base_dir: str, min_orders: int | None = None) -> DataFrame:
    return product_itemsets(fact_from(spark, base_dir, repeats=True), min_orders)


def copurchase_components_query(spark: SparkSession, base_dir: str, min_orders: int = 20,
                                max_share: float = 0.05) -> DataFrame:
    return copurchase_components(fact_from(spark, base_dir, repeats=True), min_orders, max_share)


def copurchase_rank_query(spark: SparkSession, base_dir: str, min_orders: int = 20) -> DataFrame:
    return copurchase_rank(fact_from(spark, base_dir, repeats=True), min_orders)


# ---------------------------------------------------------------------------
# Expected results as SQL (DuckDB dialect) over views named after the delivered tables.

_BASKETS = f"""b AS (SELECT DISTINCT order_id AS basket, product_id AS item
              FROM ({ORDER_LINES_ENRICHED_SQL}) WHERE product_id IS NOT NULL)"""

PRODUCT_PAIR_COUNTS_SQL = f"""
WITH {_BASKETS}
SELECT x.item AS product_a, y.item AS product_b, count(*) AS order_count
FROM b x JOIN b y ON x.basket = y.basket AND x.item < y.item
GROUP BY ALL HAVING count(*) >= 20
"""

ASSOCIATION_RULES_SQL = f"""
WITH {_BASKETS},
n AS (SELECT count(DISTINCT basket) AS n FROM b),
s AS (SELECT item, count(*) AS k FROM b GROUP BY item),
p AS (SELECT x.item AS antecedent, y.item AS consequent, count(*) AS pair_orders
      FROM b x JOIN b y ON x.basket = y.basket AND x.item <> y.item GROUP BY ALL HAVING count(*) >= 20)
SELECT antecedent, consequent, pair_orders, pair_orders / n.n AS support, pair_orders / sa.k AS confidence,
       (pair_orders / sa.k) / (sc.k / n.n) AS lift
FROM p, n, s sa, s sc WHERE sa.item = antecedent AND sc.item = consequent AND pair_orders / sa.k >= 0.1
"""

AISLE_AFFINITY_SQL = f"""
WITH {_BASKETS},
f AS ({ORDER_LINES_ENRICHED_SQL}),
a AS (SELECT DISTINCT order_id AS basket, aisle AS item FROM f WHERE product_id IS NOT NULL AND aisle IS NOT NULL),
n AS (SELECT count(DISTINCT basket) AS n FROM b),
s AS (SELECT item, count(*) AS k FROM a GROUP BY item),
p AS (SELECT x.item AS aisle_a, y.item AS aisle_b, count(*) AS order_count
      FROM a x JOIN a y ON x.basket = y.basket AND x.item < y.item GROUP BY ALL HAVING count(*) >= 20)
SELECT aisle_a, aisle_b, order_count, order_count * n.n / (sa.k * sb.k) AS lift
FROM p, n, s sa, s sb WHERE sa.item = aisle_a AND sb.item = aisle_b
"""
