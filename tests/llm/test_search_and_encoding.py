"""Search, piece encoding and whitening against brute force and exact round trips, on made-up rows."""

import math
import os
import re
from collections import Counter

import numpy as np
import pytest
import sentencepiece

from depthbook.llm import conversations, jaccard, quality, search, subwords, whitening
from depthbook.llm.components import linked

TERM = re.compile(r"[^\x00-\x2F\x3A-\x40\x5B-\x60\x7B-\x7F]+")


def terms_of(text):
    return TERM.findall(re.sub("[A-Z]", lambda m: m[0].lower(), text or ""))


def ranking(docs, items, k):
    """Every document scored against every item."""
    counts = {doc: Counter(terms_of(text)) for doc, text in docs if terms_of(text)}
    n, length = len(counts), sum(c.total() for c in counts.values())
    df = Counter(term for c in counts.values() for term in c)
    for item, text in sorted(items):
        scores = []
        for doc, own in counts.items():
            m = 75 + 25 * own.total() * n // length
            scores.append((-sum(math.floor(1000 * math.log((2 * n + 2) / (2 * df[t] + 1))) * (10**9 * own[t] // (1000 * own[t] + 12 * m)) for t in terms_of(text)), doc))
        for rank, (score, doc) in enumerate(sorted(s for s in scores if s[0])[:k], 1):
            yield item, rank, doc, -score


@pytest.mark.parametrize("indexed", [300, search.INDEXED])
def test_search_matches_a_full_scan(spark, monkeypatch, indexed):
    monkeypatch.setattr(search, "INDEXED", indexed)
    draw = np.random.default_rng(3)
    words = np.array([f"Wort{i}" for i in range(300)] + ["漢字", "é", "x" * 3000])
    frequent = 1 / np.arange(1, len(words) + 1)
    text = lambda size: " ".join(draw.choice(words, size, p=frequent / frequent.sum()))
    docs = [(i, text(draw.integers(1, 80))) for i in range(600)]
    docs += [(700, None), (701, ""), (702, "..."), (703, docs[5][1]), (704, docs[5][1]), (705, "wort7-" * 5000)]
    items = [(i, text(12)) for i in range(12)] + [(20, None), (21, "?"), (22, "nowhere"), (23, docs[5][1]), (24, "wort0 wort0 WORT1")]
    table = spark.createDataFrame([(*d, 1, "a") for d in docs], "doc_id long, text string, score int, terms string").repartition(3)
    asked = spark.createDataFrame([(*i, 2) for i in [*items, items[0]]], "item_id long, text string, rank int")
    found = search.search(table, asked, k=7)
    assert sorted(map(tuple, found.collect())) == list(ranking(docs, items, 7))
    assert search.search(table.limit(0), asked).count() == search.search(table, asked.limit(0)).count() == search.search(table, asked.where("item_id = 21")).count() == 0


def test_search_in_blocks_gives_the_same(spark, monkeypatch):
    docs = spark.createDataFrame([(i, f"a b{i % 3} c{i % 5}") for i in range(40)], "doc_id long, text string")
    items = spark.createDataFrame([(i, f"b{i % 3} c{i % 4} a") for i in range(9)], "item_id long, text string")
    whole = sorted(search.search(docs, items, 5).collect())
    monkeypatch.setattr(search, "BLOCK_BYTES", 20)
    assert sorted(search.search(docs, items, 5).collect()) == whole


@pytest.fixture(scope="module")
def piece_path():
    return os.path.join(os.environ["TOKENIZER_DIR"], "piece_bpe_32k.model")


def test_pieces_are_those_of_the_library(spark, piece_path):
    library = sentencepiece.SentencePieceProcessor(model_file=piece_path)
    draw = np.random.default_rng(4)
    signs = np.array([*"  ▁aetoinshr.,漢é①\n\t\0", "the", "   ", "<s>", "<0x41>", "ing"])
    texts = [None, "", " ", "  two  spaces  ", "x" * 20_000, " " * 999 + "a", "ab" * 5000, "a", "a"] + ["".join(draw.choice(signs, draw.integers(1, 60))) for _ in range(1500)]
    docs = spark.createDataFrame([(i, t, "x", 1) for i, t in enumerate(texts)], "doc_id long, text string, ids string, decoded int")
    model = subwords.load_pieces(piece_path)
    rows = subwords.decode(subwords.encode(docs, model), model)
    assert rows.columns == ["doc_id", "text", "ids", "decoded"] and rows.where("false").count() == 0
    for row in rows.collect():
        ids = library.encode(row.text or "")
        assert (row.ids, row.decoded) == (ids, library.decode(ids)), row.text


def test_decoding_of_odd_tokens(spark, piece_path):
    model = subwords.load_pieces(piece_path)
    rows = spark.createDataFrame([(None,), ([],), ([1, model.ids["▁a"], 2],), ([model.byte_ids[0xFF]],)], "ids array<int>").coalesce(1)
    assert [r.decoded for r in subwords.decode(rows, model).collect()] == [None, "", " a", "�"]


def test_whitened_vectors_have_unit_covariance(spark):
    draw = np.random.default_rng(5)
    vectors = (draw.normal(size=(400, 12)) @ draw.normal(size=(12, 12))).astype(np.float32).tolist()
    odd = [(900, None), (901, [1.0, None] * 6), (902, [math.nan] * 12), (903, [math.inf] * 12), (904, []), (905, [1.0])]
    rows = list(enumerate([*vectors, vectors[0], vectors[0]])) + odd
    found = whitening.whiten(spark.createDataFrame([(*r, "x", 1) for r in rows], "vec_id long, embedding array<float>, x string, n int")).toPandas()
    kept = {i: np.floor(256 * np.array([*v, *[0.0] * (12 - len(v))])).astype(int) for i, v in rows if i not in (900, 901, 902, 903)}
    distinct = np.array(sorted(set(map(tuple, kept.values()))))
    n, sums = len(distinct), distinct.sum(axis=0)
    values, components = np.linalg.eigh(np.cov(distinct.T, bias=True))
    assert set(found.vec_id) == set(kept) and len(found) == 4 * len(kept) and (found.n == n).all()
    for number, own in found.groupby("component"):
        own = own.set_index("vec_id")
        expected = np.array([(kept[i] - sums / n) @ components[:, -number] for i in own.index]) / np.sqrt(values[-number])
        assert np.abs(np.abs(own.whitened) - np.abs(expected)).max() < 1e-9
        assert np.allclose(own.explained, values[-number] / values.sum(), rtol=1e-9)
        assert own.deviation.to_dict() == {i: int(((n * x - sums) ** 2).sum()) for i, x in kept.items()}
    assert found.identity_error.max() < 1e-9


def test_sums_of_whole_vectors_are_exact_over_many_tasks(spark):
    vectors = np.random.default_rng(9).integers(-150, 150, (500, 64))
    n, sums, spread = whitening.covariance(spark.createDataFrame([(v,) for v in vectors.tolist()], "x array<long>").repartition(30), "x")
    assert n == 500 and sums.tolist() == vectors.sum(axis=0).tolist()
    assert np.allclose(spread, np.cov(vectors.T, bias=True), rtol=0, atol=1e-9)


def test_whitening_without_variance_gives_no_rows(spark):
    rows = spark.createDataFrame([(1, [1.0, 2.0]), (2, [1.0, 2.0])], "vec_id long, embedding array<double>")
    assert whitening.whiten(rows).count() == whitening.whiten(rows.limit(0)).count() == 0
    line = spark.createDataFrame([(i, [float(i), 2.0 * i, 0.0]) for i in range(5)], "vec_id long, embedding array<double>")
    assert {r.component for r in whitening.whiten(line).collect()} == {1}


@pytest.mark.parametrize("values", [[5, 5, 5, 1], [4, 3, 2, 1, 1, 1], [1e-3, 1e-9, 0, 0], [0, 0]])
def test_leading_components_of_equal_and_zero_eigenvalues(values):
    turn = np.linalg.qr(np.random.default_rng(6).normal(size=(len(values),) * 2))[0]
    matrix = turn * np.array(values) @ turn.T
    matrix = (matrix + matrix.T) / 2
    found, components = whitening.leading_components(matrix, 4)
    expected = [v for v in sorted(values, reverse=True)[:4] if v]
    assert np.allclose(found, expected, rtol=1e-6) and np.allclose(components @ matrix @ components.T, np.diag(found), atol=1e-12)


@pytest.mark.parametrize("block", [40, jaccard.BLOCK])
def test_a_large_family_of_near_copies_is_grouped_without_listing_its_pairs(spark, monkeypatch, block):
    monkeypatch.setattr(jaccard, "BLOCK", block)
    listed, verified = [], jaccard.verified
    monkeypatch.setattr(jaccard, "verified", lambda pairs, *rest: listed.append(pairs.count()) or verified(pairs, *rest))
    draw = np.random.default_rng(7)
    base, texts = [f"w{i}" for i in range(200)], []
    for _ in range(300):
        words = list(base)
        for at in draw.choice(200, draw.integers(1, 6), replace=False):
            words[at] = f"new{draw.integers(10**9)}"
        texts.append(" ".join(words))
    found = jaccard.document_groups(spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string"), 4, 85)
    sets = [{tuple(w[i : i + 4]) for i in range(197)} for w in map(str.split, texts)]
    near = np.array([[100 * len(a & b) >= 85 * len(a | b) for b in sets] for a in sets])
    assert [r.component_id for r in found.sort("doc_id").collect()] == linked(near).tolist()
    assert sum(listed) <= len(texts) < near.sum() / 10


def test_overlaps_in_parts(monkeypatch):
    draw = np.random.default_rng(8)
    sets = [np.unique(draw.integers(0, 90, n)) for n in (0, 1, 50, 50, 80)]
    monkeypatch.setattr(jaccard, "SHINGLES", 7)
    both = jaccard.overlaps(sets)
    assert all(both[i, j] == len({*a} & {*b}) for i, a in enumerate(sets) for j, b in enumerate(sets) if i != j)


def test_the_calibrated_curve_rises():
    places, shares = quality.isotonic(np.arange(3.0), np.array([5.0, 990, 1]), np.array([1000.0, 1000, 1]))
    assert (np.diff(places) > 0).all() and (np.diff(shares) > 0).all() and shares[0] < 0.01 < 0.98 < shares[-1]


def test_chats_that_differ_in_what_is_null_stay_apart(spark):
    """Made-up turns: the first conversation is no beginning of the second."""
    turns = [(1, 0, None, "user"), (2, 0, "user", None), (2, 1, "assistant", "yes")]
    rows = conversations.render_chats(spark.createDataFrame(turns, "conv_id long, turn int, role string, text string"))
    assert {r.conv_id for r in rows.collect()} == {1, 2}
