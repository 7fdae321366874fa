"""Results of the corpus queries, recomputed in plain Python over made-up documents."""

import hashlib
import os
import re
import zlib

import numpy as np
import pytest
import tiktoken
from tokenizers import Tokenizer

import corpus_pipeline
from depthbook.llm import bytepairs, queries

# Personal data in these texts is made up for the test.
PARTS = ["jo.b@ex-am.org", "a@b", "10.0.0.1", "1.2.3.4.5", "999.1.1.1", "4111 1111 1111 1111", "4111111111111112", "+49 (30) 1234-5678", "+1 2", "word", "Ünï", "漢字", "😀", "\n", "7", "."]


def sha(text):
    return hashlib.sha256(text if isinstance(text, bytes) else text.encode()).hexdigest()


@pytest.fixture(scope="module")
def texts():
    draw = np.random.default_rng(8)
    made = [draw.choice(["", " ", "-"]).join(draw.choice(PARTS, draw.integers(1, 30))) for _ in range(150)]
    return {3 * i + 7: text for i, text in enumerate([None, "", "x", "same text", "same text", "9" * 50_000, *made, "abc"])}


@pytest.fixture(scope="module")
def folder(spark, texts, tmp_path_factory):
    folder = str(tmp_path_factory.mktemp("documents"))
    rows = spark.createDataFrame(sorted(texts.items(), reverse=True), "doc_id long, text string")
    rows.selectExpr("*", "'en' lang", "'web' source", "length(text) n_chars").write.parquet(f"{folder}/documents.parquet")
    return folder


def by_document(df):
    return {row["doc_id"]: row for row in df.collect()}


def test_edited_texts_and_next_documents(spark, folder, texts):
    rows, ids = by_document(queries.document_fingerprints(spark, folder)), sorted(texts)
    assert sorted(rows) == ids
    for own, after in zip(ids, ids[1:] + ids[:1]):
        text, following, row = texts[own] or "", texts[after] or "", rows[own]
        changed = len(text) // 4
        edited = text[: len(text) - changed] + following[:changed]
        assert (row["n_chars"], row["edited_sha256"]) == (len(text), sha(edited))
        assert 0 <= row["near_edited"] <= 1 and 0 <= row["near_next"] <= 1
        assert row["near_next"] == 1 or row["fingerprint"] != rows[after]["fingerprint"]
        assert (row["fingerprint"] == row["edited_fingerprint"]) or edited != text
    assert rows[ids[3]]["fingerprint"] == rows[ids[4]]["fingerprint"] and rows[ids[3]]["near_next"] == 1


def test_byte_pair_digests(spark, folder, texts):
    pieces = bytepairs.load_ranks(os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.tiktoken")).pieces
    library = tiktoken.Encoding("own", pat_str=bytepairs.SPLIT, mergeable_ranks={p: i for i, p in enumerate(pieces)}, special_tokens={})
    rows = by_document(queries.byte_pair_digests(spark, folder))
    assert rows.keys() == texts.keys()
    for doc_id, text in texts.items():
        ids = library.encode_ordinary(text or "")
        assert rows[doc_id][1:] == (len(ids), sha(np.array(ids, "<u4").tobytes()), sha(text or ""))


def test_packed_pieces_hold_the_documents_tokens(spark, folder, texts):
    tokenizer = Tokenizer.from_file(os.path.join(os.environ["TOKENIZER_DIR"], "word_bpe_49k.json"))
    tokenizer.encode_special_tokens = True
    pieces = queries.packed_sequences(spark, folder).toPandas().sort_values(["doc_id", "start"])
    assert set(pieces.doc_id) == set(texts)
    for doc_id, own in pieces.groupby("doc_id"):
        ids = np.array([*tokenizer.encode(texts[doc_id] or "", add_special_tokens=False).ids, 1], "<u4")
        assert own.start.tolist() == [0, *own.length.cumsum()[:-1]] and own.length.sum() == len(ids) and set(own.doc_tokens) == {len(ids)}
        assert own.ids_crc32.tolist() == [zlib.crc32(ids[s : s + n].tobytes()) for s, n in zip(own.start, own.length)]


def luhn(digits):
    return sum(d if i % 2 == 0 else sum(divmod(2 * d, 10)) for i, d in enumerate(map(int, reversed(digits)))) % 10 == 0


def certain_spans(text):
    """The four patterns applied directly, each with its check."""
    found = [(m.start(), 0, "email", m.end()) for m in re.finditer(r"[A-Za-z0-9._%+-]+@[A-Za-z0-9-]+(\.[A-Za-z0-9-]+)+", text)]
    found += [(m.start(), 1, "ip", m.end()) for m in re.finditer(r"[0-9]+(\.[0-9]+)(\.[0-9]+)(\.[0-9]+)", text) if max(map(int, m[0].split("."))) <= 255]
    for rank, kind, pattern, sizes in ((2, "card", r"[0-9]([\x20-]?[0-9])+", range(12, 20)), (3, "phone", r"\+[0-9][\x20().0-9-]+[0-9]", range(9, 16))):
        for m in re.finditer(pattern, text):
            digits = re.sub("[^0-9]", "", m[0])
            if len(digits) in sizes and (kind == "phone" or luhn(digits)):
                found.append((m.start(), rank, kind, m.end()))
    return [f"{kind}:{start}:{end}" for start, _, kind, end in sorted(found)]


def test_the_pipeline_without_documents(spark, folder, tmp_path):
    spark.read.parquet(f"{folder}/documents.parquet").limit(0).write.parquet(f"{tmp_path}/documents.parquet")
    spark.createDataFrame([], "doc_id long, quality int, toxic int").write.parquet(f"{tmp_path}/labels.parquet")
    assert corpus_pipeline.run(spark, str(tmp_path)).count() == 0
