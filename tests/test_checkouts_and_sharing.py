"""Predicted orders, shared order lines and faulty catalogue edits."""

from __future__ import annotations

import datetime as dt
import uuid

import pytest
from pyspark.sql import functions as F

from aislewise.plans import checkouts, sharing
from aislewise.plans.baskets import fact_from
from aislewise.session import scratch_dir
from aislewise.sources.tables import read_source

CUTOFF = dt.datetime(2024, 10, 1, tzinfo=dt.timezone.utc)


def test_expected_orders_beat_the_last_period(spark, sf01):
    log = read_source(spark, sf01, "checkouts")
    expected = checkouts.expected_shopper_orders(log, CUTOFF).toPandas().set_index("user_id")["expected_orders"]

    def orders(first_day: int):
        start = CUTOFF + dt.timedelta(days=first_day)
        rows = log.filter((F.col("ordered_at") >= F.lit(start)) & (F.col("ordered_at") < F.lit(start + dt.timedelta(days=90))))
        return rows.groupBy("user_id").agg(F.countDistinct("order_id").alias("n")).toPandas().set_index("user_id")["n"].reindex(expected.index).fillna(0)

    known = log.filter((F.col("ordered_at") < F.lit(CUTOFF)) & F.col("user_id").isNotNull())
    assert len(expected) == known.select("user_id").distinct().count() and expected.index.is_unique and expected.min() >= 0
    actual = orders(0)
    error, plain = ((expected - actual) ** 2).mean(), ((orders(-90) - actual) ** 2).mean()
    print(f"squared error {error:.3f}, of the last period {plain:.3f}")
    assert error <= 0.8 * plain


def test_expected_orders_of_few_and_odd_rows(spark):
    at = dt.datetime(2024, 9, 20, tzinfo=dt.timezone.utc)
    rows = [(1, 5, at, 1), (1, 5, at, 2), (2, 5, at, None), (None, 6, at, 1), (3, None, at, 1), (4, 7, None, 1), (5, 8, CUTOFF, 1)]
    log = spark.createDataFrame(rows, "order_id long, user_id long, ordered_at timestamp, product_id long")
    assert {tuple(x) for x in checkouts.expected_shopper_orders(log, CUTOFF).collect()} == {(5, 2.0), (6, 0.0)}
    assert checkouts.expected_shopper_orders(log.limit(0), CUTOFF).count() == 0


def test_shared_lines_hide_ids_and_keep_baskets(spark, sf001):
    fact = fact_from(spark, sf001)
    share = lambda rows, secret: sharing.share_order_lines(rows, secret, scratch_dir(spark, "shared"))
    # Secrets made up for this test.
    first, part, other = share(fact, "one"), share(fact.filter("order_id % 3 = 0"), "one"), share(fact, "two")
    kept = [x for x in fact.columns if x not in ("order_id", "user_id")]
    assert first.columns == [x.replace("order_id", "order_ref").replace("user_id", "user_ref") for x in fact.columns]
    count = lambda rows, *names: rows.select(*names).distinct().count()
    assert first.select(kept).exceptAll(fact.select(kept)).count() == 0 and first.count() == fact.count()
    assert [count(first, "order_ref"), count(first, "user_ref"), count(first, "order_ref", "user_ref")] == [
        count(fact, "order_id"), count(fact, "user_id"), count(fact, "order_id", "user_id")]
    assert part.exceptAll(first).count() == 0 and part.count() > 0
    assert other.join(first, "user_ref").count() == 0 and other.join(first, "order_ref").count() == 0
    for secret in ("", None):
        with pytest.raises(ValueError):
            share(fact, secret)


def test_shared_lines_of_an_order_stay_together(spark, sf001):
    # Only then do files store an order's long references about once, not for each line.
    spark.conf.set("spark.sql.adaptive.coalescePartitions.enabled", "false")
    try:
        shared = sharing.share_order_lines(fact_from(spark, sf001), "made up for this test", scratch_dir(spark, "shared"))
    finally:
        spark.conf.unset("spark.sql.adaptive.coalescePartitions.enabled")
    files = shared.select("order_ref", F.input_file_name().alias("file")).distinct()
    assert files.select("file").distinct().count() > 1
    assert files.count() == files.select("order_ref").distinct().count()
