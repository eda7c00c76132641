"""Line deduplication, URL rules and chat formatting against their SQL and on odd rows."""

import duckdb
import pytest
from pyspark.sql import functions as F

from aislewise.llm import conversations, repeated_lines, url_rules


@pytest.mark.parametrize("query, sql", [
    (repeated_lines.repeated_lines_query, repeated_lines.REPEATED_LINES_SQL),
    (url_rules.judge_urls_query, url_rules.URL_VERDICTS_SQL),
    (conversations.format_conversations_query, conversations.FORMATTED_CONVERSATIONS_SQL),
])
@pytest.mark.parametrize("size", ["sf0.001", "odd"])
def test_query_matches_sql(spark, data_root, query, sql, size):
    folder = f"{data_root}/{size}"
    con = duckdb.connect()
    for table in ("documents", "pages", "conversations"):
        con.sql(f"CREATE VIEW {table} AS SELECT * FROM '{folder}/{table}.parquet'")
    found = sorted((tuple(r) for r in query(spark, folder).collect()), key=repr)
    if query is repeated_lines.repeated_lines_query and size == "odd":
        ids = con.sql("SELECT doc_id FROM documents GROUP BY doc_id HAVING count(*) = 1 AND doc_id IS NOT NULL").fetchall()
        found = [r for r in found if (r[0],) in set(ids)]
        expected = [r for r in con.sql(sql).fetchall() if (r[0],) in set(ids)]
    else:
        expected = con.sql(sql).fetchall()
    assert found == sorted(expected, key=repr)


def test_lines_of_odd_documents(spark):
    long = "A line that many documents share"
    docs = spark.createDataFrame(
        [(1, f" {long.upper()}\t\nown", "k"), (2, f"{long}\n{long}\n", "k"), (3, f"x\n{long}", None), (4, None, "k"), (4, None, "k"), (None, long, "k"), (5, "", "k")],
        "doc_id long, text string, n_lines string",
    )
    rows = sorted((tuple(r) for r in repeated_lines.drop_repeated_lines(docs).collect()), key=repr)
    assert rows == sorted([(1, "own", 2, 1), (2, "", 3, 2), (3, f"x\n{long}", 2, 0), (4, "", 1, 0), (4, "", 1, 0), (None, long, 1, 0), (5, "", 1, 0)], key=repr)
    assert repeated_lines.drop_repeated_lines(docs.limit(0)).collect() == []


def test_long_url_lists_are_exact(spark):
    pages = spark.range(3000).select("id", F.concat(F.lit("http://h"), "id", F.lit(".example.org/a")).alias("url"), F.lit(1).alias("verdict"))
    rules = spark.range(0, 3000, 3).select(
        F.concat(F.lit("H"), "id", F.lit(".example.org/")).alias("rule"), F.when(F.col("id") % 2 == 0, "block").otherwise("allow").alias("verdict")
    )
    for row in url_rules.judge_urls(pages, rules, "none").collect():
        listed = row.id % 3 == 0
        assert row.verdict == (("block" if row.id % 2 == 0 else "allow") if listed else "none")
        assert row.rule == (f"h{row.id}.example.org/" if listed else None)
    odd = spark.createDataFrame([(None,), ("",), ("no scheme",), ("x://H.org?a",), ("x://a.org/fr/://b.net/",)], "url string")
    found = [(r.host, r.path, r.rule) for r in url_rules.judge_urls(odd, spark.createDataFrame(url_rules.RULES, "rule string, verdict string")).collect()]
    assert sorted(found, key=repr) == sorted([("", "", None)] * 3 + [("h.org", "", None), ("a.org", "/fr/://b.net/", "org/fr/")], key=repr)
    assert {r.verdict for r in url_rules.judge_urls(odd, rules.limit(0)).collect()} == {"allow"}


def test_only_maximal_conversations_are_kept(spark):
    # Chat turns made up for the test.
    turns = [(1, 0, "user", "hi"), (2, 0, "user", "hi"), (2, 1, "assistant", "yes"), (3, 0, "user", "hi"), (3, 1, "assistant", "yes"), (3, 1, "assistant", "yes"),
             (4, 0, "user", None), (5, 0, None, "hi"), (None, 0, "user", "lost"), (6, 0, "user", "hi"), (6, 1, "assistant", "no")]
    found = conversations.format_conversations(spark.createDataFrame(turns, "conv_id long, turn long, role string, text string")).collect()
    assert {r.conv_id: r.text for r in found} == {
        2: "<|user|>\nhi<|end|>\n<|assistant|>\nyes<|end|>", 4: "<|user|>\n<|end|>", 5: "<|unknown|>\nhi<|end|>", 6: "<|user|>\nhi<|end|>\n<|assistant|>\nno<|end|>",
    }
