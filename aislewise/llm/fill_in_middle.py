"""Fill-in-the-middle training texts, cut by counted regular expressions.

A model learns to fill a gap when the middle of a text comes last, after what
stands before and behind it. A text is a run of units, by default code points.
Their number and a hash of the document's id give two cuts. One match of a
pattern made for the row then captures the three parts: possessive counted groups
take just so many units each and never step back, so a match needs time in
proportion to the text and no stack, whatever its length.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

CODE_POINT = "."
#: What stands before the prefix, the suffix and the middle.
PREFIX, SUFFIX, MIDDLE = "<P>", "<S>", "<M>"
#: Percentage of texts that are rearranged, and of those the part that starts with the suffix.
REARRANGED, SUFFIX_FIRST = 90, 20
BLOCK = 64


def _units(text: Column, unit: str) -> Column:
    """The number of units in a text. Most are counted in blocks, as each match
    takes an object."""
    block = f"(?s)(?:{unit}){{{BLOCK}}}+"
    rest = F.regexp_extract(text, rf"(?s)\A(?:(?:{unit}){{{BLOCK}}}+)*+(.*+)", 1)
    return BLOCK * F.regexp_count(text, F.lit(block)).cast("long") + F.regexp_count(rest, F.lit(f"(?s){unit}"))


def _drawn(doc_id: Column, seed: int) -> list[Column]:
    """Four numbers below 2^32, fixed by the seed and the document's id."""
    digest = F.sha2(F.concat(F.lit(f"{seed}:"), F.coalesce(doc_id.cast("string"), F.lit(""))), 256)
    return [F.conv(F.substring(digest, 8 * k + 1, 8), 16, 10).cast("long") for k in range(4)]


def fill_in_middle(docs: DataFrame, unit: str = CODE_POINT, seed: int = 1, rearranged: int = REARRANGED, suffix_first: int = SUFFIX_FIRST) -> DataFrame:
    """doc_id, n (units), form, prefix_units, middle_units and output for every row
    of ``docs`` (doc_id, text).

    ``unit`` is a regular expression (a dot matches any character) whose matches,
    one after the other, cover every text; it has no groups that capture. ``form`` is ``psm`` (prefix, suffix,
    middle), ``spm`` (suffix, prefix, middle) or ``plain``, which leaves the text as
    it is. Texts that are NULL (taken as empty), empty or hold one of the marks are
    plain. The same id and text give the same output, so repeated rows are cut
    alike, and rows without an id by their text's length alone. Other columns are
    ignored.
    """
    text = F.coalesce("text", F.lit(""))
    first, second, plain, order = _drawn(F.col("doc_id"), seed)
    marked = F.lit(False)
    for mark in (PREFIX, SUFFIX, MIDDLE):
        marked = marked | F.contains(F.col("text"), F.lit(mark))
    counted = docs.select("doc_id", text.alias("text")).withColumn("n", _units(F.col("text"), unit))
    cut = counted.select(
        "doc_id", "text", "n",
        F.when((F.col("n") == 0) | marked | (plain % 100 >= rearranged), "plain").when(order % 100 < suffix_first, "spm").otherwise("psm").alias("form"),
        F.least(first % (F.col("n") + 1), second % (F.col("n") + 1)).alias("start"),
        F.greatest(first % (F.col("n") + 1), second % (F.col("n") + 1)).alias("end"),
    )
    pattern = F.format_string(rf"(?s)\A((?:{unit}){{%d}}+)((?:{unit}){{%d}}+)(.*+)", F.col("start"), F.col("end") - F.col("start"))
    parts = F.when(F.col("form") == "spm", f"{SUFFIX}$3{PREFIX}$1{MIDDLE}$2").otherwise(f"{PREFIX}$1{SUFFIX}$3{MIDDLE}$2")
    output = F.when(F.col("form") == "plain", F.col("text")).otherwise(F.regexp_replace("text", pattern, parts))
    units = lambda count: F.when(F.col("form") != "plain", count)
    return cut.select("doc_id", "n", "form", units(F.col("start")).alias("prefix_units"), units(F.col("end") - F.col("start")).alias("middle_units"), output.alias("output"))


def restored_text(output: Column, form: Column) -> Column:
    """The text that ``fill_in_middle`` made an output from."""
    psm = F.regexp_replace(output, rf"(?s)\A{PREFIX}(.*?){SUFFIX}(.*?){MIDDLE}(.*+)", "$1$3$2")
    spm = F.regexp_replace(output, rf"(?s)\A{SUFFIX}(.*?){PREFIX}(.*?){MIDDLE}(.*+)", "$2$3$1")
    return F.when(form == "psm", psm).when(form == "spm", spm).otherwise(output)


def fill_in_middle_query(spark: SparkSession, folder: str) -> DataFrame:
    """Digests of the fill-in-the-middle forms of all ``documents`` and of the texts
    restored from them."""
    made = fill_in_middle(spark.read.parquet(f"{folder}/documents.parquet"))
    return made.select(
        "doc_id", "n", "form", F.col("prefix_units").alias("prefix_chars"), F.col("middle_units").alias("middle_chars"),
        F.sha2("output", 256).alias("output_sha256"), F.sha2(restored_text(F.col("output"), F.col("form")), 256).alias("restored_sha256"),
    )
