"""Streams stopped after part of the loads and resumed later end equal to
the batch jobs over the whole tables, and a rerun with no new loads changes
nothing."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import functions as F

from aislewise.plans.baskets import fact_from, kpi_product_reorder
from aislewise.plans.sales import SALES_CLEAN_SQL, sales_clean_from
from aislewise.session import scratch_dir
from aislewise.sources import schemas as S
from aislewise.sources.tables import read_source
from aislewise.streaming import sales as sales_streams
from tests.conftest import duck, duck_rows, spark_rows

CUTOFF = dt.datetime(2024, 1, 1, tzinfo=dt.timezone.utc)


def stage_in_two_parts(df, folder):
    staged = df.withColumn("load_date", F.to_date("ingested_at"))
    early = staged.filter(F.col("ingested_at") < F.lit(CUTOFF))
    late = staged.filter(F.col("ingested_at") >= F.lit(CUTOFF))
    early.repartition("load_date").write.partitionBy("load_date").parquet(folder)
    return lambda: late.repartition("load_date").write.mode("append").partitionBy("load_date").parquet(folder)


def same(a, b):
    return a.exceptAll(b).count() == 0 and b.exceptAll(a).count() == 0


def test_sales_merge_resumes(spark, sf001):
    root = scratch_dir(spark, "resume-sales")
    more = stage_in_two_parts(read_source(spark, sf001, "sales_records"), f"{root}/loads")
    partial = sales_streams.incremental_sales_load(spark, f"{root}/loads", f"{root}/state").count()
    more()
    final = sales_streams.incremental_sales_load(spark, f"{root}/loads", f"{root}/state")
    assert partial < final.count()
    assert same(final, sales_clean_from(spark, sf001))
    again = sales_streams.incremental_sales_load(spark, f"{root}/loads", f"{root}/state")
    assert same(again, final)


def test_an_older_load_that_arrives_late_gives_the_load_time(spark):
    root, day = scratch_dir(spark, "late-load"), lambda d: dt.datetime(2024, 3, d, 12)
    cached = spark.sparkContext._jsc.getPersistentRDDs().size()
    for loaded, mode in ((day(5), "errorifexists"), (day(1), "append"), (day(7), "append")):
        load = spark.createDataFrame([("01-02-2024", "Toys", 2.0, None, "New", 1.0, 3, loaded)], S.SALES_RAW)
        load.withColumn("load_date", F.to_date("ingested_at")).write.mode(mode).partitionBy("load_date").parquet(f"{root}/loads")
        silver = sales_streams.incremental_sales_load(spark, f"{root}/loads", f"{root}/state")
    assert [r.ingested_at for r in silver.collect()] == [day(1)]
    assert spark.sparkContext._jsc.getPersistentRDDs().size() == cached


def test_daily_category_stream_resumes(spark, sf001):
    root = scratch_dir(spark, "resume-daily")
    more = stage_in_two_parts(read_source(spark, sf001, "sales_records"), f"{root}/loads")
    sales_streams.stream_daily_category_sales(spark, f"{root}/loads", f"{root}/state")
    more()
    final = sales_streams.stream_daily_category_sales(spark, f"{root}/loads", f"{root}/state")
    cols, got = spark_rows(final)
    want_cols, want = duck_rows(duck(sf001), sales_streams.STREAM_DAILY_CATEGORY_SALES_SQL)
    assert cols == want_cols and got == want
    assert SALES_CLEAN_SQL in sales_streams.STREAM_DAILY_CATEGORY_SALES_SQL
    closed = sales_streams.closed_days(spark, f"{root}/state")
    # every emitted day is emitted once, with its final totals, and is older
    # than the latest sale date by more than the allowance
    assert closed.count() == closed.select("order_date", "category").distinct().count() > 0
    assert closed.exceptAll(final).count() == 0
    latest = final.agg(F.max("order_date")).first()[0]
    assert closed.agg(F.max("order_date")).first()[0] < latest - dt.timedelta(days=7)


def test_autoload_takes_each_file_once(spark, sf001):
    root = scratch_dir(spark, "autoload-test")
    landing = read_source(spark, sf001, "landing_lines")
    sales_streams.stage_landing_files(landing, f"{root}/files")
    first = sales_streams.landing_autoload(spark, f"{root}/files", f"{root}/state")
    again = sales_streams.landing_autoload(spark, f"{root}/files", f"{root}/state")
    from aislewise.sources.landing import parse_files
    want = parse_files(landing, "sales", keep_path=True).withColumnRenamed("path", "source_path")
    cols = [c for c in first.columns if c != "ingested_at"]
    assert first.count() == again.count()
    assert same(first.select(*cols), want.select(*cols))
