"""Packing, archives and page text: exact round trips and small pages."""

import os
import zlib

import numpy as np
from tokenizers import Tokenizer

import corpus_pipeline
from aislewise.llm import packing
from aislewise.llm.page_text import extract_page_text, page_blocks
from aislewise.llm.warc import read_archives, write_archives
from aislewise.session import scratch_dir


def test_packed_sequences_hold_every_token_once(spark):
    texts = ["", None, "it's  two   spaces \n\n x_y __ ²½ 日本 😀 <|endoftext|>", "one <|endoftext|>  two<|endoftext|><|endoftext", "don't 'S ''ll \r\n\tend  ", "word " * 5000] + [f"text {k} " * (k % 90) for k in range(300)]
    docs = spark.createDataFrame([(k, t, 9) for k, t in enumerate(texts)], "doc_id long, text string, length int").repartition(3)
    pieces = packing.pack_documents(docs, with_ids=True).toPandas()
    tokenizer = Tokenizer.from_file(os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.json"))
    for k, own in pieces.sort_values("start").groupby("doc_id"):
        ids = np.array([*tokenizer.encode(texts[k] or "", add_special_tokens=False).ids, 0], "<u4")
        assert b"".join(own["ids"]) == ids.tobytes() and set(own["doc_tokens"]) == {len(ids)}
        assert list(own["start"]) == list(own["length"].cumsum() - own["length"])
        assert [zlib.crc32(x) for x in own["ids"]] == list(own["ids_crc32"])
    assert pieces["doc_id"].nunique() == len(texts)
    pieces = pieces.sort_values(["sequence_id", "offset"])
    filled = pieces.groupby("sequence_id")["length"]
    assert (filled.cumsum() - pieces["length"] == pieces["offset"]).all() and filled.sum().max() <= 1024
    assert filled.sum().sum() / (1024 * pieces["sequence_id"].nunique()) > 0.9
    assert packing.pack_documents(docs.limit(0)).collect() == []


def test_patterns_hold_the_histogram():
    histogram = {k: 1 + k * 37 % 200 for k in range(1, 129)}
    filled = packing.fill_sequences(histogram, 128)
    assert all(sum(k * n for k, n in pattern.items()) <= 128 for pattern, _ in filled)
    assert {k: sum(p.get(k, 0) * times for p, times in filled) for k in histogram} == histogram
    assert sum(times for _, times in filled) <= 1.02 * sum(k * n for k, n in histogram.items()) / 128 + 1


def test_archives_store_equal_payloads_once(spark):
    body = "<p>é</p>\r\n\r\nWARC/1.1\r\n"
    pages = [(1, "http://a.org/ x\r\n", body), (2, None, body), (5, "http://b.org", body), (6, "u", None), (7, "u", ""), (8, "u", "other"), (None, "u", "other")]
    path = scratch_dir(spark, "test-archives")
    write_archives(spark.createDataFrame(pages, "page_id long, url string, html string").repartition(3), path)
    rows = {r.page_id: r for r in read_archives(spark, path).collect()}
    assert len(rows) == 7
    assert {k: r.refers_to for k, r in rows.items()} == {1: 5, 2: 5, 5: None, 6: 7, 7: None, 8: None, None: None}
    assert bytes(rows[5].payload).decode() == body and rows[1].payload is None and rows[1].url == "http://a.org/%20x%0D%0A"
    assert rows[1].payload_bytes == rows[5].payload_bytes == len(body.encode()) and rows[1].payload_digest == rows[5].payload_digest
    assert rows[7].payload_digest == "3I42H3S6NNFQ2MSVX7XZKYAYSCX5QBYJ"


def test_every_payload_of_a_page_fetched_again_is_stored(spark):
    # Pages made up for the test.
    pages = [(5, "u", "first"), (5, "u", "second"), (9, "v", "first")]
    path = scratch_dir(spark, "test-archives")
    write_archives(spark.createDataFrame(pages, "page_id long, url string, html string"), path)
    rows = {(r.page_id, r.refers_to, r.payload and bytes(r.payload)) for r in read_archives(spark, path).collect()}
    assert rows == {(5, 9, None), (5, None, b"second"), (9, None, b"first")}


def test_corpus_ends_with_token_ids(spark):
    docs = spark.createDataFrame([(1, "some text"), (2, "word " * 3000)], "doc_id long, text string")
    rows = corpus_pipeline.packed(spark, docs, "").collect()
    assert len(rows) > 2 and all(len(r.ids) == 4 * r.length for r in rows)


def test_names_around_an_article_do_not_drop_it():
    # Pages made up for the test.
    story, comment = "<article><p>Story</article>", '<div id="comments"><article class="comment-body">First!</article></div>'
    for around in ("site-content has-sidebar", "no-comments", "header-wrap", "page_with_sidebar"):
        assert page_blocks(f'<body><div class="{around}">{story}</div>{comment}') == [("Story", True)]
    assert page_blocks('<div class="has-sidebar"><p>Loose</p></div><div class="sidebar">Side</div>') == [("Loose", False)]
    assert page_blocks(f'<div class="sidebar"><aside>{story}</aside>Side</div>') == []
    assert page_blocks(f'{story}<div class="related">{story}</div>') == [("Story", True)]


def test_unclosed_head_ends_with_the_first_content():
    for start in ("<body>", "<p>", ""):
        assert page_blocks(f"<html><head><meta charset=utf-8><title>T</title>\n{start}Story</html>") == [("Story", False)]
    assert page_blocks("<head><title>T</title></head><p>Story") == [("Story", False)]


def test_blocks_of_a_page():
    page = """<!doctype html><head><title>T</title></head><body class="has-sidebar"><header>Top</header><nav><a>Menu</a></nav>
    <div class="cookie-notice">We use <b>cookies</b></div><article><header><h1>Head &amp; line</h1></header><p>One <b>tw</b>o&nbsp;&lt;3
    three<br>four<script>var t="</p>";</script><p>Five<!-- no --><form>Mail?</form></article>
    <section id="comments"><p>First!</section><aside>Side</aside><p>Loose<footer>(c)"""
    assert page_blocks(page) == [("Head & line", True), ("One two <3 three", True), ("four", True), ("Five", True), ("Loose", False)]
    assert page_blocks("") == [] and page_blocks("a < b") == [("a < b", False)]


def test_text_that_a_host_repeats_is_left_out(spark):
    # Pages made up for the test; the first block is on all pages of one host.
    shared = "<div>Read all of our terms before you go on</div>"
    rows = [(k, f"http://{host}/{k}", f"{shared}<div>Story number {k} is told only here at {k}</div>") for k, host in ((1, "a.org"), (2, "a.org"), (3, "b.org"))]
    rows += [(4, None, None), (5, "http://a.org/5", f"<article>{shared}</article>")]
    pages = spark.createDataFrame([(*r, "x") for r in rows], "page_id long, url string, html string, text string")
    found = {r.page_id: r.text for r in extract_page_text(pages).collect()}
    terms = "Read all of our terms before you go on"
    assert found == {1: "Story number 1 is told only here at 1", 2: "Story number 2 is told only here at 2", 3: f"{terms} Story number 3 is told only here at 3", 4: "", 5: terms}
    assert extract_page_text(pages.limit(0)).collect() == []


def test_articles_keep_elements_named_after_what_they_say():
    page = (
        "<div class='site-menu'>Home</div><article><p class='share-price'>Shares fell.</p><h2 id='related-work'>Related work</h2>"
        "<section id='comments-on-method'>On the method.</section><p>The <span class='menu'>lunch menu</span> is short.</p>"
        "<div class='header'>By us</div><div class='share-buttons'>Tweet</div><ul class='related-posts list'><li>More</li></ul>"
        "<section id='comments'>First!</section><div class='post ad-slot-2'>Buy</div></article>"
    )
    assert " ".join(x for x, _ in page_blocks(page)) == "Shares fell. Related work On the method. The lunch menu is short. By us"
