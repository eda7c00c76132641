"""Streaming sales: the silver sales table kept current from nightly loads,
daily category sales with a lateness allowance, and file auto-loading."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql import types as T

from aislewise.functions import MONEY, day_first_date, utc_date
from aislewise.plans.sales import SALE_KEY, SALES_CLEAN_SQL, finish_sales, merge_sales, usable_sales
from aislewise.session import scratch_dir
from aislewise.sources import schemas as S
from aislewise.sources.files import read_parts, write_once
from aislewise.sources.landing import parse_files
from aislewise.sources.tables import read_source
from aislewise.streaming.staging import read_loads, stage_by_load_date

MERGED = T.StructType(
    [f for f in S.SALES_RAW.fields if f.name in SALE_KEY or f.name == "ingested_at"]
    + [T.StructField("order_date", T.DateType(), True)]
)
PARTIALS = T.StructType([
    T.StructField("order_date", T.DateType()), T.StructField("category", T.StringType()),
    T.StructField("revenue", T.DecimalType(28, 2)), T.StructField("revenues", T.LongType()),
    T.StructField("units", T.LongType()), T.StructField("sale_count", T.LongType()),
])
LOAD_MAX = T.StructType([T.StructField("load_date", T.DateType()), T.StructField("max_order_date", T.DateType())])
CLOSED = T.StructType([
    T.StructField("order_date", T.DateType()), T.StructField("category", T.StringType()),
    T.StructField("revenue", T.DoubleType()), T.StructField("units", T.LongType()),
    T.StructField("sale_count", T.LongType()),
])


class SalesMerge:
    """The merged sales state, kept as append-only part folders (one per
    micro-batch) with a row for each distinct sale.

    A sale is added only when no equal sale is already stored, or on request
    when all stored ones were loaded later; ``silver`` keeps the earliest load
    time, in whatever order loads arrive. The state is
    read only for the sale dates present in the batch, and each part is
    sorted by sale date so Parquet statistics skip the rest.
    """

    def __init__(self, spark: SparkSession, root: str):
        self.spark = spark
        self.root = root

    def state(self) -> DataFrame:
        return read_parts(self.spark, f"{self.root}/merged", MERGED)

    def new_sales(self, batch: DataFrame, or_loaded_earlier: bool = False) -> DataFrame:
        """Sales of the batch not stored yet, merged within the batch; cached,
        for the caller to release. ``or_loaded_earlier`` adds those that are
        stored with a later load time only."""
        merged = merge_sales(usable_sales(batch)).withColumn("order_date", day_first_date("date_text")).persist()
        stored = self.state()
        dates = [r[0] for r in merged.select("order_date").distinct().collect()]
        known = [d for d in dates if d is not None]
        near = F.col("order_date").isin(known) if known else F.lit(False)
        if None in dates:
            near = near | F.col("order_date").isNull()
        existing = stored.filter(near).select(F.struct(*SALE_KEY).alias("_k"), F.col("ingested_at").alias("_at"))
        known_sale = F.struct(*SALE_KEY) == F.col("_k")
        if or_loaded_earlier:
            known_sale = known_sale & (F.col("_at") <= F.col("ingested_at"))
        new = merged.join(existing, known_sale, "left_anti").persist()
        new.count()
        merged.unpersist()
        return new

    def append(self, new: DataFrame, batch_id: int) -> None:
        write_once(new.select(*MERGED.fieldNames()).sortWithinPartitions("order_date"),
                   f"{self.root}/merged/batch={batch_id:08d}")

    def silver(self) -> DataFrame:
        return finish_sales(merge_sales(self.state().drop("order_date")))


def _run(query_stream, checkpoint: str) -> None:
    q = query_stream.option("checkpointLocation", checkpoint).trigger(availableNow=True).start()
    q.awaitTermination()


def incremental_sales_load(spark: SparkSession, loads_folder: str, state_root: str) -> DataFrame:
    """Merge every nightly sales load into the silver sales table, each load
    once; returns the silver table after all available loads."""
    merge = SalesMerge(spark, state_root)

    def apply(batch: DataFrame, batch_id: int) -> None:
        new = merge.new_sales(batch.drop("load_date"), or_loaded_earlier=True)
        merge.append(new, batch_id)
        new.unpersist()

    stream = read_loads(spark, loads_folder, S.SALES_RAW).writeStream.foreachBatch(apply)
    _run(stream, f"{state_root}/_checkpoint")
    return merge.silver()


def stream_daily_category_sales(spark: SparkSession, loads_folder: str, state_root: str,
                                lateness_days: int = 7) -> DataFrame:
    """Daily revenue, units and sales per category from the sales stream.

    A sale counts in the load of its earliest load time. The watermark of a
    load is the greatest sale date among the sales counted in all earlier
    loads, less ``lateness_days``; sales dated before it (or undated) are
    dropped. Per-day partial sums are appended per micro-batch and summed on
    read. Days before the next load's watermark are final: their totals are
    appended once to ``closed`` (see :func:`closed_days`). Returns the totals
    of every day, closed or still open.
    """
    merge = SalesMerge(spark, state_root)

    def apply(batch: DataFrame, batch_id: int) -> None:
        new = merge.new_sales(batch.drop("load_date"))
        counted = finish_sales(new.drop("order_date")).withColumn("load_date", utc_date("ingested_at"))
        counted = counted.persist()
        loads = read_parts(spark, f"{state_root}/load_max", LOAD_MAX)
        per_load = counted.groupBy("load_date").agg(F.max("order_date").alias("max_order_date"))
        # Watermark of each load: the latest sale date of all earlier loads,
        # stored ones included, less the allowance. One row per load date.
        timeline = loads.unionByName(per_load)
        earlier = Window.orderBy("load_date").rowsBetween(Window.unboundedPreceding, -1)
        marks = timeline.groupBy("load_date").agg(F.max("max_order_date").alias("m")).withColumn(
            "watermark", F.date_sub(F.max("m").over(earlier), lateness_days)
        )
        # One row per nightly load date so far: bounded by the calendar.
        kept = counted.join(F.broadcast(marks.select("load_date", "watermark")), "load_date", "left").filter(
            F.col("order_date").isNotNull()
            & (F.col("watermark").isNull() | (F.col("order_date") >= F.col("watermark")))
        )
        partial = kept.groupBy("order_date", "category").agg(
            F.sum(F.col("revenue").cast(MONEY)).alias("revenue"),
            F.count("revenue").alias("revenues"),
            F.sum("units").cast("long").alias("units"),
            F.count(F.lit(1)).alias("sale_count"),
        )
        write_once(partial, f"{state_root}/partials/batch={batch_id:08d}")
        write_once(per_load, f"{state_root}/load_max/batch={batch_id:08d}")
        merge.append(new, batch_id)
        # Days before the next load's watermark can receive no more sales:
        # emit their totals once, after the days emitted so far.
        latest = read_parts(spark, f"{state_root}/load_max", LOAD_MAX).agg(F.max("max_order_date")).first()[0]
        if latest is not None:
            closing = F.date_sub(F.lit(latest), lateness_days)
            emitted = read_parts(spark, f"{state_root}/closed", CLOSED).agg(F.max("order_date")).first()[0]
            days = read_parts(spark, f"{state_root}/partials", PARTIALS).filter(F.col("order_date") < closing)
            if emitted is not None:
                days = days.filter(F.col("order_date") > F.lit(emitted))
            write_once(daily_category_totals(days), f"{state_root}/closed/batch={batch_id:08d}")
        counted.unpersist()
        new.unpersist()

    stream = read_loads(spark, loads_folder, S.SALES_RAW).writeStream.foreachBatch(apply)
    _run(stream, f"{state_root}/_checkpoint")
    return daily_category_totals(read_parts(spark, f"{state_root}/partials", PARTIALS))


def closed_days(spark: SparkSession, state_root: str) -> DataFrame:
    """Daily category totals emitted so far, each day once, as final."""
    return read_parts(spark, f"{state_root}/closed", CLOSED)


def daily_category_totals(partials: DataFrame) -> DataFrame:
    return partials.groupBy("order_date", "category").agg(
        F.when(F.sum("revenues") > 0, F.round(F.sum("revenue"), 2).cast("double")).alias("revenue"),
        F.sum("units").cast("long").alias("units"),
        F.sum("sale_count").cast("long").alias("sale_count"),
    )


AUTOLOADED = T.StructType(list(S.SALES_RAW.fields) + [T.StructField("source_path", T.StringType(), True)])


def landing_autoload(spark: SparkSession, files_folder: str, state_root: str) -> DataFrame:
    """Ingest sales files as they land, each file once, with its path.

    The stream's checkpoint records which files were taken; a file's rows
    are appended as one part per micro-batch, stamped with the time of the
    run that picked them up.
    """
    def apply(batch: DataFrame, batch_id: int) -> None:
        at = dt.datetime.now(dt.timezone.utc)
        rows = parse_files(batch, "sales", keep_path=True)
        out = rows.withColumn("ingested_at", F.lit(at).cast("timestamp")).withColumnRenamed("path", "source_path")
        write_once(out.select(*AUTOLOADED.fieldNames()), f"{state_root}/bronze/batch={batch_id:08d}")

    schema = T.StructType(list(S.LANDING_LINES.fields) + [T.StructField("file_key", T.StringType(), True)])
    stream = spark.readStream.schema(schema).parquet(files_folder).writeStream.foreachBatch(apply)
    _run(stream, f"{state_root}/_checkpoint")
    return read_parts(spark, f"{state_root}/bronze", AUTOLOADED)


def stage_landing_files(landing: DataFrame, folder: str) -> None:
    """Lay out delivered sales files as one folder per file, as they land."""
    sales_files = landing.filter(F.col("path").rlike(r"(^|/)landing/sales/"))
    keyed = sales_files.withColumn("file_key", F.sha2(F.col("path"), 256))
    keyed.repartition("file_key").write.mode("errorifexists").partitionBy("file_key").parquet(folder)


def _staged(spark: SparkSession, base_dir: str, purpose: str) -> tuple[str, str]:
    root = scratch_dir(spark, purpose)
    stage_by_load_date(read_source(spark, base_dir, "sales_records"), f"{root}/loads")
    return f"{root}/loads", f"{root}/state"


def incremental_sales_load_query(spark: SparkSession, base_dir: str) -> DataFrame:
    loads, state = _staged(spark, base_dir, "incremental-sales")
    return incremental_sales_load(spark, loads, state)


def stream_daily_category_sales_query(spark: SparkSession, base_dir: str, lateness_days: int = 7) -> DataFrame:
    loads, state = _staged(spark, base_dir, "daily-category")
    return stream_daily_category_sales(spark, loads, state, lateness_days)


def landing_autoload_query(spark: SparkSession, base_dir: str) -> DataFrame:
    root = scratch_dir(spark, "autoload")
    stage_landing_files(read_source(spark, base_dir, "landing_lines"), f"{root}/files")
    return landing_autoload(spark, f"{root}/files", f"{root}/state")


# ---------------------------------------------------------------------------
# Expected results as SQL (DuckDB dialect) of the streams' final results.

INCREMENTAL_SALES_LOAD_SQL = SALES_CLEAN_SQL

STREAM_DAILY_CATEGORY_SALES_SQL = f"""
WITH clean AS ({SALES_CLEAN_SQL}),
c AS (SELECT *, CAST(timezone('UTC', ingested_at) AS DATE) AS load_date FROM clean),
per_load AS (SELECT load_date, max(order_date) AS m FROM c GROUP BY load_date),
marks AS (SELECT load_date, max(m) OVER (ORDER BY load_date ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING)
                 - INTERVAL 7 DAY AS watermark FROM per_load),
kept AS (SELECT c.* FROM c JOIN marks USING (load_date)
         WHERE order_date IS NOT NULL AND (watermark IS NULL OR order_date >= watermark))
SELECT order_date, category, CAST(round(sum(CAST(revenue AS DECIMAL(18,2))), 2) AS DOUBLE) AS revenue,
       CAST(sum(units) AS BIGINT) AS units, count(*) AS sale_count
FROM kept GROUP BY order_date, category
"""
