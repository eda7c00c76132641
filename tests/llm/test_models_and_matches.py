"""Toxicity, quality and decontamination: held-out accuracy and brute force."""

import re
from collections import Counter

from pyspark.sql import functions as F

from aislewise.llm.decontamination import drop_contaminated, find_contained_items
from aislewise.llm.quality import judge_quality, judge_quality_query
from aislewise.llm.toxicity import _count_expressions, class_differences, drop_toxic, fit_expressions, score_toxicity, score_toxicity_query

WORD = re.compile(r"[^\x20\x09-\x0D]+")


def test_toxicity_of_unseen_documents(spark, data_root):
    folder = f"{data_root}/sf0.1"
    scores = score_toxicity_query(spark, folder).toPandas()
    labels = spark.read.parquet(f"{folder}/labels.parquet").toPandas()
    unseen = scores[scores["held_out"]].merge(labels, on="doc_id")
    assert len(scores) == spark.read.parquet(f"{folder}/documents.parquet").count()
    assert (unseen["predicted"] == unseen["toxic"]).mean() > 0.95
    assert unseen[unseen["toxic"] == 1]["predicted"].mean() > 0.7


def test_few_toxic_examples_are_enough(spark, data_root):
    folder = f"{data_root}/sf0.01"
    labels = spark.read.parquet(f"{folder}/labels.parquet").toPandas()
    unseen = score_toxicity_query(spark, folder).filter("held_out").toPandas().merge(labels, on="doc_id")
    assert unseen[unseen["toxic"] == 1]["predicted"].mean() > 0.5
    assert unseen[unseen["toxic"] == 0]["predicted"].mean() < 0.05


def test_rare_expressions_count_in_memory_and_joined(spark):
    # Texts made up for the test: "vile" occurs in three toxic texts only.
    rows = [(k, f"word{k % 7} and some more text {k}", 0) for k in range(60)] + [(k, f"so{k} vile text {k}", 1) for k in range(60, 63)]
    texts = spark.createDataFrame([*rows, (70, "a vile one", 0), (70, "a vile one", 0), (71, None, 0), (72, "unseen", 0)], "doc_id long, text string, toxic int")
    expressions = fit_expressions(_count_expressions(texts.filter("doc_id < 70").withColumn("sampled", F.lit(False))))
    in_memory, joined = ([(r.doc_id, round(r.difference, 9), r.n_words) for r in class_differences(texts, expressions, most).orderBy("doc_id").collect()] for most in (1000, 0))
    assert in_memory == joined and len(joined) == 67
    assert joined[63][1] == joined[64][1] > 0 and joined[65:] == [(71, 0, 0), (72, 0, 1)]


def test_toxicity_of_odd_rows(spark):
    docs = spark.createDataFrame([(1, None, 3), (1, None, 3), (2, "", 3), (None, "some text", 3), (4, "word " * 50_000, 3)], "doc_id long, text string, toxic int")
    labels = spark.createDataFrame([(2, 1), (4, 0), (4, None), (None, 1)], "doc_id long, toxic int")
    for known in (labels, labels.limit(0)):
        rows = score_toxicity(docs, known).collect()
        assert len(rows) == 5 and all(0 <= r.score <= 1 for r in rows)
    assert score_toxicity(docs.limit(0), labels).collect() == []
    assert drop_toxic(docs, labels.limit(0)).columns == docs.columns


def test_quality_measures_equal_a_plain_count(spark, data_root):
    folder = f"{data_root}/sf0.01"
    texts = {r.doc_id: r.text or "" for r in spark.read.parquet(f"{folder}/documents.parquet").collect()}
    rows = judge_quality_query(spark, folder).collect()
    for r in rows:
        text, words = texts[r.doc_id], WORD.findall(texts[r.doc_id])
        windows = [tuple(words[k : k + 5]) for k in range(len(words) - 4)]
        count = Counter(windows)
        repeated = {k + j for k, w in enumerate(windows) if count[w] > 1 for j in range(5)}
        lines = [x for x in text.split("\n") if WORD.search(x)]
        assert (r.n_words, r.word_chars, r.n_symbols) == (len(words), sum(map(len, words)), len(re.findall(r"[#*$%&|<>]", text)))
        assert (r.n_dup_lines, r.n_repeat_words) == (len(lines) - len(set(lines)), len(repeated))
        assert r.base_failed == (len(words) < 10 or 100 * len(repeated) > 20 * len(words)) and not (r.base_failed and r.kept)
    labels = {r.doc_id: r.quality for r in spark.read.parquet(f"{folder}/labels.parquet").collect()}
    verdicts = Counter((labels[r.doc_id], r.kept) for r in rows if r.doc_id in labels and not r.base_failed)
    assert verdicts[1, True] > 20 * verdicts[1, False] and verdicts[0, False] > verdicts[0, True]


def test_quality_of_odd_rows(spark):
    docs = spark.createDataFrame([(1, None, 0), (None, "a b", 0), (3, "one two three four five six seven eight nine ten", 0)], "doc_id long, text string, trusted int")
    rows = {r.doc_id: r for r in judge_quality(docs, docs.limit(0)).collect()}
    assert [rows[k].kept for k in (1, None, 3)] == [False, False, True]
    assert judge_quality(docs.limit(0), docs).collect() == []


def test_items_inside_documents(spark):
    item = [f"i{k}" for k in range(30)]
    rest = [f"r{k}" for k in range(2000)]
    edited = item[:3] + ["other"] + item[4:]
    half = item[:15]
    docs = {1: rest[:900] + item + rest[900:], 2: rest + edited, 3: rest + half, 4: ["Short", "ITEM"], 5: rest + ["short", "item"] + rest, 6: []}
    rows = [(k, " ".join(v), 0) for k, v in docs.items()] + [(1, " ".join(docs[1]), 0), (7, None, 0), (None, " ".join(item), 0)]
    table = spark.createDataFrame(rows, "doc_id long, text string, item_id int")
    items = spark.createDataFrame([(10, " ".join(item)), (11, "short  item"), (12, ""), (13, None)], "item_id long, text string")
    found = {(r.doc_id, r.item_id, r.n_found, r.n_shingles) for r in find_contained_items(table, items).collect()}
    assert found == {(1, 10, 26, 26), (2, 10, 22, 26), (4, 11, 1, 1), (5, 11, 1, 1)}
    assert {r.doc_id for r in drop_contaminated(table, items).collect()} == {3, 6, 7, None}
    assert find_contained_items(table, items.limit(0)).collect() == [] == find_contained_items(table.limit(0), items).collect()
