"""Jobs that write tables: ingest of delivered files, the full bronze to
gold refresh, the consistency gate and versioned gold snapshots."""

from __future__ import annotations

import datetime as dt
import uuid
from concurrent.futures import ThreadPoolExecutor

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from aislewise.plans.baskets import by_line_count, enrich_lines, kpi_aisle_orders, kpi_product_reorder
from aislewise.plans.sales import clean_sales, kpi_category_sales
from aislewise.session import cut_lineage, scratch_dir
from aislewise.sources import schemas as S
from aislewise.sources.delimited import read_delimited, stamp_load_time, write_delivery
from aislewise.sources.files import exists, make_folder, make_marker, move_into_place, set_aside
from aislewise.sources.landing import audit_files, file_kind, parse_files
from aislewise.sources.layers import LayerStore, StagedRows
from aislewise.sources.tables import BasketTables, read_source


def _load_time(load_time: dt.datetime | None) -> F.Column:
    """One fixed load time for every row of a write, taken once on the
    driver so that a retried task stamps the same value."""
    at = load_time or dt.datetime.now(dt.timezone.utc)
    return F.lit(at).cast("timestamp")


def bronze_sales_from_files(landing: DataFrame, load_time: dt.datetime | None = None) -> DataFrame:
    """Every data line of every sales file as a typed bronze sales row."""
    return parse_files(landing, "sales").withColumn("ingested_at", _load_time(load_time))


def ingest_sales_files(store: LayerStore, landing: DataFrame, load_time: dt.datetime | None = None) -> int:
    """Replace the bronze sales table with the rows of every sales file."""
    return store.write(bronze_sales_from_files(landing, load_time), "bronze", "sales_raw", S.SALES_RAW)


def ingest_basket_files(store: LayerStore, landing: DataFrame, load_time: dt.datetime | None = None) -> DataFrame:
    """Replace the bronze products, orders (partitioned by eval set) and
    order-line tables from their files, as concurrent Spark jobs; one row
    per table with its written rows."""
    at = _load_time(load_time)
    written = _write_layer(store, "bronze", [
        ("products", parse_files(landing, "products").withColumn("ingested_at", at), S.PRODUCTS_LOADED, ()),
        ("orders", parse_files(landing, "orders").withColumn("ingested_at", at), S.BASKET_ORDERS, ("eval_set",)),
        ("order_lines", parse_files(landing, "lines").withColumn("ingested_at", at), S.ORDER_LINES, ()),
    ])
    return store.spark.createDataFrame([(name, rows) for _, name, rows in written], "table_name string, rows long")


def landing_file_audit(landing: DataFrame) -> DataFrame:
    """Validation of every delivered file before it is loaded."""
    return audit_files(landing)


# Bronze tables of the refresh: name, source table, schema, partition columns.
_BRONZE = (
    ("sales_raw", "sales_records", S.SALES_RAW, ()),
    ("aisles", "aisles", S.AISLES, ()),
    ("departments", "departments", S.DEPARTMENTS, ()),
    ("products", "products", S.PRODUCTS, ()),
    ("orders", "basket_orders", S.BASKET_ORDERS, ("eval_set",)),
    ("order_lines_prior", "order_lines_prior", S.ORDER_LINES, ()),
    ("order_lines_train", "order_lines_train", S.ORDER_LINES, ()),
)
# Where dropped files of each bronze table lie, and their kind.
_DROPPED = {
    "sales_raw": ("sales", "sales"),
    "aisles": ("aisles", "aisles"),
    "departments": ("departments", "departments"),
    "products": ("products", "products"),
    "orders": ("orders", "orders"),
    "order_lines_prior": ("lines_prior", "lines"),
    "order_lines_train": ("lines_train", "lines"),
}


def _stage_layer(store: LayerStore, layer: str, jobs: list[tuple]) -> list[StagedRows]:
    """Stage the independent tables of one layer as concurrent Spark jobs
    (Spark schedules their tasks side by side), in the given order."""
    def one(job):
        name, df, schema, parts = job
        return store.stage(df, layer, name, schema, parts)

    with ThreadPoolExecutor(max_workers=min(4, len(jobs))) as pool:
        return list(pool.map(one, jobs))


def _write_layer(store: LayerStore, layer: str, jobs: list[tuple]) -> list[tuple[str, str, int]]:
    """Write the independent tables of one layer; (layer, table, rows) of each."""
    return _switch_all(store, _stage_layer(store, layer, jobs))


def _switch_all(store: LayerStore, tables: list[StagedRows]) -> list[tuple[str, str, int]]:
    store.switch_all(tables)
    return [(table.layer, table.name, table.rows) for table in tables]


def full_refresh(spark: SparkSession, source_dir: str, store: LayerStore, minimum: int = 10) -> DataFrame:
    """Rebuild all twelve layer tables from delivered Parquet tables; returns
    (layer, table_name, rows) for each table."""
    return refresh_from_tables(store, source_dir, minimum)[0]


def refresh_from_tables(store: LayerStore, source_dir: str, minimum: int = 10) -> tuple[DataFrame, DataFrame]:
    """As ``full_refresh``, with the checks that the gold tables passed."""
    bronze = {name: read_source(store.spark, source_dir, source) for name, source, *_ in _BRONZE}
    return refresh_layers(store, bronze, minimum)


def refresh_from_files(store: LayerStore, folder: str, minimum: int = 10,
                       load_time: dt.datetime | None = None) -> tuple[DataFrame, DataFrame]:
    """Rebuild all twelve layer tables from the delimited files dropped in
    ``folder``, in its subfolders sales, aisles, departments, products, orders,
    lines_prior and lines_train. Returns what ``refresh_layers`` does."""
    at = load_time or dt.datetime.now(dt.timezone.utc)
    bronze = {
        name: stamp_load_time(read_delimited(store.spark, f"{folder.rstrip('/')}/{place}", kind), at)
        for name, (place, kind) in _DROPPED.items()
    }
    return refresh_layers(store, bronze, minimum)


def refresh_layers(store: LayerStore, bronze: dict[str, DataFrame], minimum: int = 10) -> tuple[DataFrame, DataFrame]:
    """Rebuild all twelve layer tables from the rows of the bronze ones.

    Tables of one layer do not depend on each other and are written
    concurrently; every table is read back from its written copy before the
    next layer uses it, so each layer starts from stored data with a short
    lineage. The gold tables are checked before readers see them: if a check
    fails, ConsistencyError is raised and the old gold tables stay. Returns
    (layer, table_name, rows) for each table, and the checks.
    """
    counts = _write_layer(store, "bronze", [(name, bronze[name], schema, parts) for name, _, schema, parts in _BRONZE])
    baskets = BasketTables(
        lines=store.read("bronze", "order_lines_prior"),
        orders=store.read("bronze", "orders"),
        products=store.read("bronze", "products"),
        aisles=store.read("bronze", "aisles"),
        departments=store.read("bronze", "departments"),
    )
    counts += _write_layer(store, "silver", [
        ("sales_clean", clean_sales(store.read("bronze", "sales_raw")), S.SALES_CLEAN, ()),
        ("order_lines_enriched", enrich_lines(baskets), S.ORDER_LINES_ENRICHED, ()),
    ])
    silver_sales = store.read("silver", "sales_clean")
    fact = store.read("silver", "order_lines_enriched")
    gold = _stage_layer(store, "gold", [
        ("kpi_category_sales", kpi_category_sales(silver_sales), S.KPI_CATEGORY_SALES, ()),
        ("kpi_aisle_orders", kpi_aisle_orders(fact), S.KPI_AISLE_ORDERS, ()),
        ("kpi_product_reorder", kpi_product_reorder(fact, minimum), S.KPI_PRODUCT_REORDER, ()),
    ])
    checks = gate_refresh(kpi_consistency_checks(silver_sales, fact, *map(store.read_staged, gold), minimum))
    counts += _switch_all(store, gold)
    return store.spark.createDataFrame(counts, "layer string, table_name string, rows long"), checks


def rebuild_sales(store: LayerStore, sales_raw: DataFrame) -> list[StagedRows]:
    """Replace the bronze sales table by ``sales_raw`` and bring silver and gold in
    line. Readers see the three tables change together, once all are written."""
    raw = store.stage(sales_raw, "bronze", "sales_raw", S.SALES_RAW)
    clean = store.stage(clean_sales(store.read_staged(raw)), "silver", "sales_clean", S.SALES_CLEAN)
    gold = store.stage(kpi_category_sales(store.read_staged(clean)), "gold", "kpi_category_sales", S.KPI_CATEGORY_SALES)
    store.switch_all([raw, clean, gold])
    return [raw, clean, gold]


def rebuild_baskets(store: LayerStore, bronze: dict[str, DataFrame], minimum: int = 10) -> list[StagedRows]:
    """Replace the bronze basket tables named in ``bronze`` by its rows and bring
    silver and gold in line, all together like ``rebuild_sales``."""
    jobs = [(name, bronze[name], schema, parts) for name, _, schema, parts in _BRONZE if name in bronze]
    staged = _stage_layer(store, "bronze", jobs)
    rows = {x.name: store.read_staged(x) for x in staged}
    table = lambda name: rows[name] if name in rows else store.read("bronze", name)
    baskets = BasketTables(*map(table, ("order_lines_prior", "orders", "products", "aisles", "departments")))
    staged.append(store.stage(enrich_lines(baskets), "silver", "order_lines_enriched", S.ORDER_LINES_ENRICHED))
    fact = store.read_staged(staged[-1])
    staged += _stage_layer(store, "gold", [
        ("kpi_aisle_orders", kpi_aisle_orders(fact), S.KPI_AISLE_ORDERS, ()),
        ("kpi_product_reorder", kpi_product_reorder(fact, minimum), S.KPI_PRODUCT_REORDER, ()),
    ])
    store.switch_all(staged)
    return staged


def refresh_sales_from_files(store: LayerStore, folder: str, load_time: dt.datetime | None = None) -> list[StagedRows]:
    """Load the dropped sales files under ``folder`` through bronze and silver to the
    gold category table."""
    return rebuild_sales(store, stamp_load_time(read_delimited(store.spark, folder, "sales"), load_time))


def refresh_baskets_from_files(store: LayerStore, folders: dict[str, str], minimum: int = 10,
                               load_time: dt.datetime | None = None) -> list[StagedRows]:
    """Load a delivery of the six basket tables, each from the folder of its bronze
    table's name, through bronze and silver to the gold basket tables."""
    at = load_time or dt.datetime.now(dt.timezone.utc)
    return rebuild_baskets(store, {
        name: stamp_load_time(read_delimited(store.spark, folder, _DROPPED[name][1]), at) for name, folder in folders.items()
    }, minimum)


def rebuild_silver_extras(store: LayerStore) -> list[StagedRows]:
    """Replace the silver tables that sit beside the two facts, from the stored
    bronze layer: the train-basket fact and the two quarantine tables (rows
    that cleaning drops, merges or degrades, each with its reason)."""
    from aislewise.plans.basket_reports import order_line_quarantine
    from aislewise.plans.sales import sales_quarantine

    bronze = {name: store.read("bronze", name) for name, *_ in _BRONZE}
    train = BasketTables(
        lines=bronze["order_lines_train"], orders=bronze["orders"], products=bronze["products"],
        aisles=bronze["aisles"], departments=bronze["departments"],
    )
    staged = _stage_layer(store, "silver", [
        ("order_lines_train_enriched", enrich_lines(train), S.ORDER_LINES_ENRICHED, ()),
        ("sales_quarantine", sales_quarantine(bronze["sales_raw"]), S.SALES_QUARANTINE, ()),
        ("order_line_quarantine",
         order_line_quarantine(bronze["order_lines_prior"], bronze["orders"], bronze["products"]),
         S.ORDER_LINE_QUARANTINE, ()),
    ])
    store.switch_all(staged)
    return staged


def refresh_silver_extras(store: LayerStore) -> DataFrame:
    """Rows of each table that ``rebuild_silver_extras`` writes."""
    counts = [(x.layer, x.name, x.rows) for x in rebuild_silver_extras(store)]
    return store.spark.createDataFrame(counts, "layer string, table_name string, rows long")


class ConsistencyError(RuntimeError):
    """Raised when a gold table disagrees with silver or breaks its laws."""


def kpi_consistency_checks(sales_clean: DataFrame, fact: DataFrame, category: DataFrame, aisle: DataFrame,
                           reorder: DataFrame, minimum: int = 10) -> DataFrame:
    """One row per named check with whether it passed and its offending rows.

    All checks are aggregates over the small gold tables plus two sums over
    silver, computed in one job each and combined into a five-row result.
    """
    units_gold = category.agg(F.sum("units_sold").alias("v"))
    units_silver = sales_clean.agg(F.sum("units").alias("v"))
    lines_gold = aisle.agg(F.sum("line_count").alias("v"))
    lines_silver = fact.agg(F.count("product_id").alias("v"))
    sums = (
        units_gold.select(F.col("v").alias("units_gold"))
        .join(units_silver.select(F.col("v").alias("units_silver")))
        .join(lines_gold.select(F.col("v").alias("lines_gold")))
        .join(lines_silver.select(F.col("v").alias("lines_silver")))
    )
    rate = reorder.agg(
        F.count(F.when((F.col("reorder_rate") < 0) | (F.col("reorder_rate") > 1), 1)).alias("rate_range"),
        F.count(F.when(F.col("times_ordered") < minimum, 1)).alias("minimum"),
    )
    # A distinct count can never exceed the rows it counts over: products
    # are counted over lines with a product (line_count), orders over all of
    # the pair's fact rows, including lines without a product.
    pair_rows = fact.groupBy("department", "aisle").agg(F.count(F.lit(1)).alias("_rows"))
    keyed = aisle.join(
        pair_rows.withColumnRenamed("department", "_d").withColumnRenamed("aisle", "_a"),
        aisle["department"].eqNullSafe(F.col("_d")) & aisle["aisle"].eqNullSafe(F.col("_a")),
        "left",
    )
    bounds = keyed.agg(
        F.count(
            F.when(
                (F.col("product_count") > F.col("line_count"))
                | (F.col("order_count") > F.coalesce(F.col("_rows"), F.lit(0))),
                1,
            )
        ).alias("distinct_bounds")
    )
    wide = sums.join(rate).join(bounds).select(
        F.when(F.col("units_gold").eqNullSafe(F.col("units_silver")), 0).otherwise(1).alias("category_units"),
        F.when(F.col("lines_gold").eqNullSafe(F.col("lines_silver")), 0).otherwise(1).alias("aisle_lines"),
        "rate_range", "minimum", "distinct_bounds",
    )
    names = ["category_units", "aisle_lines", "rate_range", "minimum", "distinct_bounds"]
    stacked = wide.select(
        F.explode(F.array(*[F.struct(F.lit(n).alias("check_name"), F.col(n).cast("long").alias("bad_rows")) for n in names])).alias("c")
    ).select("c.check_name", "c.bad_rows")
    return stacked.select("check_name", (F.col("bad_rows") == 0).alias("passed"), "bad_rows")


def gate_refresh(checks: DataFrame) -> DataFrame:
    """Fail the refresh when any check did not pass; else return the checks."""
    rows = checks.collect()
    failed = [r.check_name for r in rows if not r.passed]
    if failed:
        raise ConsistencyError(f"gold tables failed checks: {', '.join(failed)}")
    return checks.sparkSession.createDataFrame(rows, checks.schema)


def publish_gold_snapshots(store: LayerStore, target: str, version: int) -> DataFrame:
    """Export the three gold tables as snapshot ``<table>/version=<n>``.

    A snapshot is complete once it holds ``_SUCCESS``, which is written last,
    after its files were moved from a staging folder. A complete version is
    skipped. One without the marker was left by a stopped run: it is set aside
    under a name that readers skip and written anew. Other versions are never
    touched. One publisher at a time may write to a target. Returns
    (table_name, version, rows, written).
    """
    if version < 1:
        raise ValueError("version must be a positive integer")
    spark = store.spark
    out = []
    for name in ("kpi_category_sales", "kpi_aisle_orders", "kpi_product_reorder"):
        folder, run = f"{target.rstrip('/')}/{name}", uuid.uuid4().hex[:12]
        final, staging = f"{folder}/version={version}", f"{folder}/_staging-{version}-{run}"
        written = not exists(spark, f"{final}/_SUCCESS")
        if written:
            rows = store.read("gold", name).write.option("mapreduce.fileoutputcommitter.marksuccessfuljobs", "false")
            rows.mode("errorifexists").parquet(staging)
            if exists(spark, final):
                set_aside(spark, final, f"{folder}/_incomplete-{version}-{run}")
            if not move_into_place(spark, staging, final):
                raise RuntimeError(f"another run is publishing {final}")
            make_marker(spark, f"{final}/_SUCCESS")
        rows = spark.read.parquet(final).count()
        out.append((name, version, rows, written))
    return spark.createDataFrame(out, "table_name string, version int, rows long, written boolean")


# ---------------------------------------------------------------------------
# Queries over a folder of delivered tables. Jobs that write use a fresh
# folder under the shared checkpoint folder of the session.


def ingest_sales_files_query(spark: SparkSession, base_dir: str) -> DataFrame:
    store = LayerStore(spark, scratch_dir(spark, "ingest-sales"), prefix=f"ingest_{uuid.uuid4().hex[:8]}")
    ingest_sales_files(store, read_source(spark, base_dir, "landing_lines"))
    return store.read("bronze", "sales_raw")


def ingest_basket_files_query(spark: SparkSession, base_dir: str) -> DataFrame:
    store = LayerStore(spark, scratch_dir(spark, "ingest-baskets"), prefix=f"ingest_{uuid.uuid4().hex[:8]}")
    return ingest_basket_files(store, read_source(spark, base_dir, "landing_lines"))


def refresh_sales_from_files_query(spark: SparkSession, base_dir: str) -> DataFrame:
    """The gold category table, from the dropped sales files put into storage."""
    root = scratch_dir(spark, "sales-files")
    store = LayerStore(spark, f"{root}/layers", prefix=f"sales_files_{uuid.uuid4().hex[:8]}")
    write_delivery(read_source(spark, base_dir, "landing_lines"), f"{root}/files", F.when(file_kind("path") == "sales", "sales"))
    make_folder(spark, f"{root}/files/place=sales")
    refresh_sales_from_files(store, f"{root}/files/place=sales")
    return store.read("gold", "kpi_category_sales")


def refresh_baskets_from_files_query(spark: SparkSession, base_dir: str) -> DataFrame:
    """The gold aisle table, from a delivery of the basket store put into storage."""
    root = scratch_dir(spark, "basket-files")
    store = LayerStore(spark, f"{root}/layers", prefix=f"basket_files_{uuid.uuid4().hex[:8]}")
    place = F.nullif(F.regexp_extract("path", r"(^|/)raw/([^/]+)/", 2), F.lit(""))
    write_delivery(read_source(spark, base_dir, "basket_files"), f"{root}/files", place)
    folders = {name: f"{root}/files/place={name}" for name in _DROPPED if name != "sales_raw"}
    for folder in folders.values():
        make_folder(spark, folder)
    refresh_baskets_from_files(store, folders)
    return by_line_count(store.read("gold", "kpi_aisle_orders"))


def landing_file_audit_query(spark: SparkSession, base_dir: str) -> DataFrame:
    return landing_file_audit(read_source(spark, base_dir, "landing_lines"))


def full_refresh_query(spark: SparkSession, base_dir: str) -> DataFrame:
    store = LayerStore(spark, scratch_dir(spark, "refresh"), prefix=f"refresh_{uuid.uuid4().hex[:8]}")
    return full_refresh(spark, base_dir, store)


def kpi_consistency_checks_query(spark: SparkSession, base_dir: str) -> DataFrame:
    from aislewise.plans.baskets import fact_from
    from aislewise.plans.sales import sales_clean_from

    # Silver is read by several checks: materialise it once in the shared
    # checkpoint folder, as the refresh does by writing it.
    sales_clean = cut_lineage(sales_clean_from(spark, base_dir))
    fact = cut_lineage(fact_from(spark, base_dir))
    checks = kpi_consistency_checks(
        sales_clean, fact, kpi_category_sales(sales_clean), kpi_aisle_orders(fact), kpi_product_reorder(fact, 10)
    )
    return gate_refresh(checks)


def publish_gold_snapshots_query(spark: SparkSession, base_dir: str, version: int = 1) -> DataFrame:
    root = scratch_dir(spark, "publish")
    store = LayerStore(spark, f"{root}/layers", prefix=f"publish_{uuid.uuid4().hex[:8]}")
    full_refresh(spark, base_dir, store)
    return publish_gold_snapshots(store, f"{root}/share", version)
