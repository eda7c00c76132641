"""Chat formatting of logged conversations, one text per maximal conversation.

A chat service logs a conversation again after each turn, so most records are
prefixes of longer ones. Rolling hashes of every turn prefix find them: a
conversation whose hash equals that of a longer one's prefix is left out by an
anti-join, and of equal conversations one stays. Those left are rendered.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from aislewise.session import cut_lineage


def maximal_conversations(turns: DataFrame) -> DataFrame:
    """conv_id and n_turns of the conversations in ``turns`` (conv_id, turn,
    role, text) that are no prefix of another. Of equal conversations the one
    with the smallest conv_id is returned."""
    said = F.struct(F.col("role").isNull(), "role", F.col("text").isNull(), "text")
    spoken = turns.filter("conv_id IS NOT NULL").select("conv_id", "turn", F.xxhash64(said).alias("a"), F.xxhash64(F.lit(1), said).alias("b")).distinct()
    order = Window.partitionBy("conv_id").orderBy("turn", "a", "b")
    so_far = order.rowsBetween(Window.unboundedPreceding, Window.currentRow)
    placed = spoken.withColumn("place", F.row_number().over(order))
    prefixes = cut_lineage(placed.select(
        "conv_id", F.col("place").alias("n_turns"),
        F.bit_xor(F.xxhash64("place", "a")).over(so_far).alias("prefix_a"),
        F.bit_xor(F.xxhash64("place", "b")).over(so_far).alias("prefix_b"),
        F.lead("place").over(order).isNull().alias("whole"),
    ))
    key = ["n_turns", "prefix_a", "prefix_b"]
    whole = prefixes.filter("whole").groupBy(*key).agg(F.min("conv_id").alias("conv_id"))
    return whole.join(prefixes.filter("NOT whole").select(*key).distinct(), key, "left_anti").select("conv_id", "n_turns")


def format_conversations(turns: DataFrame) -> DataFrame:
    """conv_id, n_turns and text of every maximal conversation. The text has
    each turn as ``<|role|>``, a line feed, what was said and ``<|end|>``, with a
    line feed between turns.

    Turns are ordered by number, then role and text; their numbers may have
    gaps. A repeated row counts once. A NULL role is written as ``unknown`` and
    a NULL text as empty. Rows without conv_id belong to no conversation. Other
    columns are ignored.
    """
    turn = F.concat(F.lit("<|"), F.coalesce("role", F.lit("unknown")), F.lit("|>\n"), F.coalesce("text", F.lit("")), F.lit("<|end|>"))
    kept = turns.select("conv_id", "turn", "role", "text").join(maximal_conversations(turns), "conv_id").distinct()
    said = F.array_sort(F.collect_list(F.struct("turn", "role", "text", turn.alias("written"))))
    return kept.groupBy("conv_id", "n_turns").agg(F.array_join(F.transform(said, lambda x: x["written"]), "\n").alias("text"))


def format_conversations_query(spark: SparkSession, folder: str) -> DataFrame:
    """Training texts of all maximal ``conversations``."""
    return format_conversations(spark.read.parquet(f"{folder}/conversations.parquet"))


FORMATTED_CONVERSATIONS_SQL = """
WITH turns AS (SELECT DISTINCT conv_id, turn, role, text FROM conversations WHERE conv_id IS NOT NULL),
whole AS (
  SELECT conv_id, count(*) AS n_turns, list({'role': role, 'text': text} ORDER BY turn NULLS FIRST, role NULLS FIRST, text NULLS FIRST) AS said,
         string_agg('<|' || coalesce(role, 'unknown') || '|>' || chr(10) || coalesce(text, '') || '<|end|>', chr(10)
                    ORDER BY turn NULLS FIRST, role NULLS FIRST, text NULLS FIRST) AS text
  FROM turns GROUP BY conv_id
), prefixes AS (
  SELECT DISTINCT said[1:k] AS said FROM (SELECT said, unnest(range(1, n_turns)) AS k FROM whole)
)
SELECT min(conv_id) AS conv_id, n_turns, min(text) AS text
FROM whole WHERE said NOT IN (SELECT said FROM prefixes) GROUP BY said, n_turns
"""
