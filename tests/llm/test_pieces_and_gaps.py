"""Piece encoding, fill-in-the-middle texts and the filter audit against plain Python."""

import hashlib
import re
from itertools import permutations

import numpy as np
import pytest
from pyspark.sql import functions as F
from sentencepiece import SentencePieceProcessor

from aislewise.llm import fill_in_middle, filter_audit, sentence_pieces

TEXTS = [
    None, "", " ", "  two  spaces ", "line\n\nline\r\tend", "naïve café ﬁ ½", "🎉🎉 中文 𓀀", "<s> </s> <0x0A> <unk>", "▁a▁▁", "a\x00b", "x" * 70 + "y", "ab" * 40_000,
    "The merging of words, " * 300,
]


def _texts(data_root):
    import pyarrow.parquet as pq

    return pq.read_table(f"{data_root}/sf0.001/documents.parquet", columns=["text"])["text"].to_pylist()


def _sha(data) -> str:
    return hashlib.sha256(data if isinstance(data, bytes) else data.encode()).hexdigest()


def test_pieces_equal_those_of_the_library(spark, data_root):
    texts = TEXTS + _texts(data_root)
    docs = spark.createDataFrame([(k, "clash", x) for k, x in enumerate(texts)], "doc_id long, ids string, text string")
    library = SentencePieceProcessor(model_file=sentence_pieces.default_model())
    found = {r.doc_id: r for r in sentence_pieces.encode_pieces(docs).collect()}
    assert len(found) == len(texts)
    for k, text in enumerate(texts):
        ids = library.encode(text or "", add_bos=True, add_eos=True)
        assert (found[k].ids, found[k].n_tokens, found[k].decoded) == (ids, len(ids), library.decode(ids)), text
        assert found[k].ids_sha256 == _sha(np.array(ids, "<u4").tobytes())
    assert sentence_pieces.encode_pieces(docs.limit(0)).collect() == []


def test_short_and_long_agendas_merge_alike():
    with open(sentence_pieces.default_model(), "rb") as file:
        encoder = sentence_pieces.PieceEncoder(file.read())
    words = ["▁tokenization", "▁aaaaaaaaaa", "▁interna\ntional", "▁▁▁▁▁", "▁x𓀀y"]
    assert encoder.merged_words(words) == [encoder.merged(x) for x in words]


def _expected_form(doc_id, text):
    n, digest = len(text), _sha(f"1:{doc_id}")
    h1, h2, h3, h4 = (int(digest[8 * k : 8 * k + 8], 16) for k in range(4))
    a, b = sorted((h1 % (n + 1), h2 % (n + 1)))
    if not text or any(x in text for x in ("<P>", "<S>", "<M>")) or h3 % 100 >= 90:
        return n, "plain", None, None, text
    prefix, middle, suffix = text[:a], text[a:b], text[b:]
    output = f"<S>{suffix}<P>{prefix}<M>{middle}" if h4 % 100 < 20 else f"<P>{prefix}<S>{suffix}<M>{middle}"
    return n, "spm" if h4 % 100 < 20 else "psm", a, b - a, output


def test_middles_are_cut_as_in_plain_python(spark, data_root):
    texts = TEXTS + ["$1 \\ {2}", "<", "<<S", "has <M> inside"] * 5 + _texts(data_root)
    docs = spark.createDataFrame([(k, -1, x) for k, x in enumerate(texts)], "doc_id long, n long, text string")
    made = fill_in_middle.fill_in_middle(docs)
    for row in made.withColumn("restored", fill_in_middle.restored_text(F.col("output"), F.col("form"))).collect():
        text = texts[row.doc_id] or ""
        assert tuple(row)[1:] == (*_expected_form(row.doc_id, text), text)
    assert fill_in_middle.fill_in_middle(docs.limit(0)).collect() == []


def test_middles_of_whole_words_and_rows_without_id(spark):
    docs = spark.createDataFrame([(k, "one two  three\nfour " * 50) for k in range(20)] + [(None, "a b c")] * 2, "doc_id long, text string")
    rows = fill_in_middle.fill_in_middle(docs, unit=r"\s*\S+\s*").collect()
    assert {r.n for r in rows if r.doc_id is not None} == {200}
    assert len({tuple(r) for r in rows if r.doc_id is None}) == 1
    for row in rows:
        if row.form == "psm":
            prefix, middle = re.fullmatch(r"(?s)<P>(.*)<S>.*<M>(.*)", row.output).groups()
            assert (len(prefix.split()), len(middle.split())) == (row.prefix_units, row.middle_units)


def _expected_audit(docs, labels):
    first, failed = {}, []
    for doc_id, _, text in docs:
        first[text or ""] = min(first.get(text or "", doc_id), doc_id)
    for doc_id, _, text in docs:
        text = text or ""
        words = re.findall(r"[^\x20\x09-\x0D]+", text)
        fails = [len(words) < 200, 100 * len(set(words)) < 50 * len(words), 100 * len(re.findall("[A-Z]", text)) > 2 * len(text), bool(re.search(r"[#$%&*|]", text)), first[text] < doc_id]
        failed.append({name for name, x in zip("ABCDE", fails) if x})
    out = {}
    for part in {x[1] or "" for x in docs}:
        rows = [(fails, *labels.get(doc_id, (None, None))) for (doc_id, source, _), fails in zip(docs, failed) if (source or "") == part]
        shapley = dict.fromkeys("ABCDE", 0)
        for order in permutations("ABCDE"):
            left = rows
            for step, name in enumerate(order, 1):
                gone, left = [x for x in left if name in x[0]], [x for x in left if name not in x[0]]
                shapley[name] += len(gone)
                out[part, "".join(order), step] = [
                    len(left), len(gone), sum(name in x[0] for x in rows) - len(gone), sum(x[0] == {name} for x in rows),
                    sum(x[1] == 1 for x in gone), sum(x[2] == 1 for x in gone),
                ]
        for (p, order, step), counts in out.items():
            if p == part:
                counts.append(shapley[order[step - 1]])
    return out


def test_filter_audit_equals_a_plain_count(spark, data_root):
    import pyarrow.parquet as pq

    docs = [tuple(x.values()) for x in pq.read_table(f"{data_root}/sf0.001/documents.parquet", columns=["doc_id", "source", "text"]).to_pylist()]
    docs += [(10_000 + k, [None, "", "odd"][k % 3], x) for k, x in enumerate([None, "", "", "word " * 300, "A" * 50, "é" * 51 + "B", "same #", "same #", " ".join(map(str, range(250)))])]
    labels = {x["doc_id"]: (x["quality"], x["toxic"]) for x in pq.read_table(f"{data_root}/sf0.001/labels.parquet").to_pylist()} | {10_007: (1, None), 10_006: (None, 1)}
    table = spark.createDataFrame([(*x, True) for x in docs], "doc_id long, source string, text string, mask boolean")
    marks = spark.createDataFrame([(k, *x) for k, x in labels.items()], "doc_id long, quality int, toxic int")
    found = {(r.part, r.filter_order, r.step): list(r)[3:] for r in filter_audit.audit_filters(table, marks).collect()}
    assert found == _expected_audit(docs, labels)
    assert filter_audit.audit_filters(table.limit(0), marks).collect() == []


def test_filter_audit_of_repeated_rows_and_missing_ids(spark):
    docs = spark.createDataFrame([(1, "a", "x")] * 3 + [(None, "a", "x"), (None, "b", "x")], "doc_id long, source string, text string")
    labels = spark.createDataFrame([(1, 1, 0), (1, 0, None), (None, 1, 1)], "doc_id long, quality int, toxic int")
    rows = {r.part: r for r in filter_audit.audit_filters(docs, labels).filter("filter_order = 'EABCD' AND step = 1").collect()}
    assert (rows["a"].kept, rows["a"].removed, rows["a"].good_lost) == (1, 3, 2)
    assert (rows["b"].kept, rows["b"].removed, rows["b"].toxic_lost) == (0, 1, 0)


@pytest.mark.parametrize("size", [3, 17, 1 << 18])
def test_long_texts_are_hashed_in_parts(monkeypatch, size):
    from aislewise.llm import hashing

    data = np.frombuffer(b"One longer-word and\nanother  one" * 20, np.uint8)
    offsets = np.array([0, 7, 7, 100, len(data)])
    whole = hashing.placed_hashes(data, offsets)
    monkeypatch.setattr(hashing, "SLICE_BYTES", size)
    parts = hashing.placed_hashes(data, offsets)
    assert (whole[0] == parts[0]).all() and (whole[1] == parts[1]).all()
