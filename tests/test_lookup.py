"""Which tables are small enough to be broadcast."""

from pyspark.sql import functions as F

from aislewise.operators.lookup import fits_broadcast, with_ids


def test_arrays_count_by_what_they_hold(spark):
    numbers = F.sequence(F.lit(1), F.lit(1000))
    plain = spark.range(100)
    for held in (numbers, F.transform(numbers, lambda x: F.struct(x.alias("a"), x.alias("b"))), F.transform(numbers, lambda x: x.cast("string"))):
        table = plain.select("id", held.alias("held"))
        assert not fits_broadcast(table, max_bytes=100_000) and fits_broadcast(table, max_bytes=10_000_000)
    assert fits_broadcast(plain.select("id", F.lit(None).cast("array<long>").alias("held")), max_bytes=100_000)


def test_long_id_lists_leave_the_rows_in_place(spark):
    rows = spark.range(-70_000, 70_000, 7).selectExpr("id", "'text' AS text").unionAll(spark.sql("SELECT CAST(NULL AS LONG), 'none'"))
    ids = spark.range(-69_993, 200_000, 14).unionAll(spark.sql("SELECT CAST(NULL AS LONG)"))
    for listed, how in ((True, "left_semi"), (False, "left_anti")):
        found = with_ids(rows, ids, listed, max_rows=100)
        assert sorted(map(str, found.collect())) == sorted(map(str, rows.join(ids, "id", how).collect()))
        assert found.columns == rows.columns
        assert "hashpartitioning" not in found._jdf.queryExecution().executedPlan().toString()


def test_long_lists_of_texts_are_joined(spark):
    rows, ids = (spark.range(n).selectExpr("CAST(id AS STRING) AS name") for n in (50, 20))
    for listed, count in ((True, 20), (False, 30)):
        assert with_ids(rows, ids, listed, max_rows=10).count() == count
