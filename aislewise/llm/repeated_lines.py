"""Line deduplication: lines that many documents share leave all but one.

Every line's key is exploded and hashed, documents are counted per key, and the
lines of keys over the threshold are dropped. The others are joined again in
their order. Only hashes are shuffled for the counts; texts stay where they are
unless the list of dropped lines is too long to broadcast.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from aislewise.operators.lookup import small_side
from aislewise.session import cut_lineage

MIN_DOCUMENTS = 3
MIN_CHARACTERS = 20
ASCII_SPACE = " \t\n\x0b\x0c\r"
UPPER, LOWER = "ABCDEFGHIJKLMNOPQRSTUVWXYZ", "abcdefghijklmnopqrstuvwxyz"


def text_lines(text: Column) -> Column:
    """The lines of a text; NULL and empty texts have one empty line."""
    return F.split(F.coalesce(text, F.lit("")), "\n", -1)


def line_key(line: Column) -> Column:
    """A line without ASCII white space at its ends and with A-Z in lower case."""
    return F.translate(F.btrim(line, F.lit(ASCII_SPACE)), UPPER, LOWER)


def drop_repeated_lines(docs: DataFrame, min_documents: int = MIN_DOCUMENTS, min_characters: int = MIN_CHARACTERS) -> DataFrame:
    """``docs`` with its texts less their repeated lines, n_lines (before) and
    n_dropped. A line goes if its key has at least ``min_characters`` characters
    and occurs in at least ``min_documents`` documents, unless its document has
    the largest doc_id of those.

    NULL texts become empty. Rows that share a doc_id count as one document.
    Rows without doc_id don't count and keep all lines. Other columns are kept;
    columns named n_lines or n_dropped are replaced.
    """
    lines = docs.filter("doc_id IS NOT NULL").select("doc_id", F.explode(text_lines(F.col("text"))).alias("line"))
    keys = lines.select("doc_id", line_key(F.col("line")).alias("key")).filter(F.char_length("key") >= min_characters)
    hashed = cut_lineage(keys.select("doc_id", F.xxhash64("key").alias("hash"), F.xxhash64(F.lit(1), "key").alias("check")).distinct())
    repeated = (
        hashed.groupBy("hash", "check").agg(F.count(F.lit(1)).alias("documents"), F.max("doc_id").alias("keeper"))
        .filter(F.col("documents") >= min_documents).select("hash", "check", "keeper")
    )
    dropped = (
        hashed.join(small_side(repeated), ["hash", "check"]).filter("doc_id != keeper")
        .groupBy("doc_id").agg(F.collect_list("hash").alias("dropped_hashes"))
    )
    found = docs.drop("n_lines", "n_dropped").join(small_side(cut_lineage(dropped), max_rows=500_000), "doc_id", "left")
    lines = text_lines(F.col("text"))
    stays = lambda line: ~F.array_contains("dropped_hashes", F.xxhash64(line_key(line)))
    kept = found.withColumn("kept_lines", F.when(F.col("dropped_hashes").isNull(), lines).otherwise(F.filter(lines, stays)))
    n_lines = F.char_length(F.coalesce("text", F.lit(""))) - F.char_length(F.translate(F.coalesce("text", F.lit("")), "\n", "")) + 1
    return kept.select(
        *[F.array_join("kept_lines", "\n").alias("text") if c == "text" else F.col(f"`{c}`") for c in docs.columns if c not in ("n_lines", "n_dropped")],
        n_lines.cast("long").alias("n_lines"),
        (n_lines - F.size("kept_lines")).cast("long").alias("n_dropped"),
    )


def repeated_lines_query(spark: SparkSession, folder: str) -> DataFrame:
    """What line deduplication leaves of every one of the ``documents``."""
    cleaned = drop_repeated_lines(spark.read.parquet(f"{folder}/documents.parquet").select("doc_id", "text"))
    return cleaned.select("doc_id", "n_lines", "n_dropped", F.sha2("text", 256).alias("kept_sha256"))


REPEATED_LINES_SQL = """
WITH lines AS (
  SELECT doc_id, generate_subscripts(parts, 1) AS place, unnest(parts) AS line
  FROM (SELECT doc_id, string_split(coalesce(text, ''), chr(10)) AS parts FROM documents)
), keyed AS (
  SELECT *, translate(trim(line, ' ' || chr(9) || chr(10) || chr(11) || chr(12) || chr(13)),
                      'ABCDEFGHIJKLMNOPQRSTUVWXYZ', 'abcdefghijklmnopqrstuvwxyz') AS key
  FROM lines
), repeated AS (
  SELECT key, max(doc_id) AS keeper FROM keyed WHERE length(key) >= 20
  GROUP BY key HAVING count(DISTINCT doc_id) >= 3
), marked AS (
  SELECT k.*, r.key IS NOT NULL AND k.doc_id <> r.keeper AS dropped FROM keyed k LEFT JOIN repeated r USING (key)
)
SELECT doc_id, count(*) AS n_lines, count(*) FILTER (WHERE dropped) AS n_dropped,
       sha256(coalesce(string_agg(line, chr(10) ORDER BY place) FILTER (WHERE NOT dropped), '')) AS kept_sha256
FROM marked GROUP BY doc_id
"""
