"""Corpus operators against brute force, exact round trips and held-out accuracy, on made-up rows."""

import os
import re
import tracemalloc

import numpy as np
import pyarrow as pa
import pytest
from pyspark.sql import functions as F

import corpus_pipeline
from depthbook.llm import bytepairs, components, conversations, embeddings, fingerprints, jaccard, packing, quality, queries, sharding, toxicity

DOCS = "doc_id long, text string, ids int, score double, token string"
WORDS = [f"w{i}" for i in range(400)]


def documents(spark, texts):
    """Made-up documents with extra columns whose names clash with the operators' own."""
    return spark.createDataFrame([(i, t, 1, 0.5, "x") for i, t in enumerate(texts)], DOCS)


ODD = [None, "", " \n\t", "one", "a b c", "a b c", "Ünï don't 漢字 12 ab's\x1c", "x" * 5000, " ".join(WORDS) * 5]


def test_packing_keeps_every_token_once(spark):
    path = os.path.join(os.environ["TOKENIZER_DIR"], "word_bpe_49k.json")
    rows = packing.pack(documents(spark, ODD), path, capacity=256).toPandas()
    tokenizer = packing.Tokenizer.from_file(path)
    tokenizer.encode_special_tokens = True
    for i, text in enumerate(ODD):
        own = rows[rows.doc_id == i].sort_values("start")
        assert np.frombuffer(b"".join(own.ids), "<u4").tolist() == [*tokenizer.encode(text or "", add_special_tokens=False).ids, 1]
    for _, pieces in rows.groupby("sequence_id"):
        pieces, total = pieces.sort_values("offset"), pieces.length.sum()
        assert pieces.offset.tolist() == [0, *pieces.length.cumsum()[:-1]]
        assert total == 256 or total & (total - 1) == 0
    assert packing.pack(documents(spark, ODD).limit(0), path).count() == 0


def test_byte_pairs_match_the_reference_encoder(spark):
    import tiktoken

    path = os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.tiktoken")
    vocabulary = bytepairs.load_ranks(path)
    letters = "".join(np.random.default_rng(5).choice(list("abcdefghij"), 100_000))
    texts = ODD + ["aaaaaaaaaaaaaaa -------- \x01b\x02", "  two  spaces ", "=" * 777 + "ab" * 300, letters]
    docs = documents(spark, texts)
    rows = bytepairs.encode(docs, vocabulary).select("doc_id", "ids", vocabulary.decode(F.col("ids")).alias("bytes")).toPandas().set_index("doc_id")
    own = tiktoken.Encoding("own", pat_str=bytepairs.SPLIT, mergeable_ranks={p: i for i, p in enumerate(vocabulary.pieces)}, special_tokens={})
    for i, text in enumerate(texts):
        assert list(rows.ids[i]) == own.encode_ordinary(text or "")
        assert bytes(rows.bytes[i]) == (text or "").encode()
    assert bytepairs.encode(docs.limit(0), vocabulary).count() == 0


def test_document_groups_match_brute_force(spark):
    draw = np.random.default_rng(1)
    base = [list(draw.choice(WORDS, 60)) for _ in range(12)]
    texts = list(ODD)
    for words in base:
        for edits in (0, 0, 1, 2, 3, 6):
            copy = list(words)
            for at in draw.integers(0, 60, edits):
                copy[at] = f"new{draw.integers(1_000_000)}"
            texts.append(" ".join(copy))
    found = jaccard.document_groups(documents(spark, texts), 3, 70).toPandas().set_index("doc_id").sort_index()
    lists = [re.findall(r"[^\x20\x09-\x0D]+", t or "") for t in texts]
    sets = [{tuple(w[i : i + 3]) for i in range(max(1, len(w) - 2))} if w else set() for w in lists]
    group = list(range(len(texts)))
    for a in range(len(texts)):
        for b in range(a):
            if sets[a] and sets[b] and 100 * len(sets[a] & sets[b]) >= 70 * len(sets[a] | sets[b]) and group[a] != group[b]:
                low, high = sorted((group[a], group[b]))
                group = [low if g == high else g for g in group]
    assert found.n_shingles.tolist() == [len(s) for s in sets]
    assert found.component_id.tolist() == group
    assert jaccard.document_groups(documents(spark, texts).limit(0)).count() == 0


def test_near_vectors_match_brute_force(spark):
    draw = np.random.default_rng(2)
    centres = draw.normal(size=(20, 16))
    vectors = [list(map(float, c + draw.normal(size=16) * 0.25)) for c in centres for _ in range(8)]
    rows = [(i, i // 8 % 2, v) for i, v in enumerate([*vectors, vectors[0], vectors[0]])]
    odd = [(900, None, vectors[0]), (901, 0, None), (902, 0, [0.0] * 16), (903, 0, [float("nan")] * 16), (904, 0, []), (905, 0, [1.0])]
    found = embeddings.near_vectors(spark.createDataFrame(rows + odd, "vec_id long, label int, embedding array<double>")).toPandas().set_index("vec_id")
    unit = np.array([v for *_, v in rows])
    unit /= np.linalg.norm(unit, axis=1, keepdims=True)
    label = np.array([l for _, l, _ in rows])
    near = (unit @ unit.T >= 0.93) & (label[:, None] == label)
    assert found.n_links.sort_index()[: len(rows)].tolist() == (near.sum(1) - 1).tolist()
    assert found.loc[[i for i, *_ in odd], "n_links"].sum() == 0 and found.loc[[i for i, *_ in odd], "kept"].all()


def test_components_of_a_long_chain_and_a_star(spark):
    edges = [(i, i + 1) for i in range(200)] + [(1000, i) for i in range(1001, 1100)]
    found = {r.node: r.component for r in components.connected_components(spark.createDataFrame(edges, "a long, b long")).collect()}
    assert found == {i: 0 for i in range(201)} | {i: 1000 for i in range(1000, 1100)}


def test_shards_stay_within_their_limit(spark):
    texts = ["x" * (i % 90) for i in range(2000)] + ["y" * 9000, None]
    rows = sharding.shard(documents(spark, texts), 4000).toPandas()
    assert sorted(rows.doc_id) == list(range(len(texts)))
    sizes = rows.groupby("shard").agg(total=("n_bytes", "sum"), stated=("shard_bytes", "first"), docs=("doc_id", "size"))
    assert (sizes.total == sizes.stated).all() and ((sizes.total <= 4000) | (sizes.docs == 1)).all()
    names = sorted(sizes.index)
    assert not any(b.startswith(a) for a, b in zip(names, names[1:]))
    assert sharding.shard(documents(spark, []), 10).count() == 0


@pytest.mark.parametrize("texts", [["x" * 10] * 401 + ["y" * 8000] * 2, ["x" * (i % 90) for i in range(910)], ["x" * 100] * 30])
def test_only_shards_over_their_limit_are_split(spark, texts):
    rows = sharding.shard(documents(spark, texts), 4000).toPandas()
    assert sorted(rows.doc_id) == list(range(len(texts)))
    for parent in {name[:-1] for name in rows.shard if name}:
        assert rows.n_bytes[rows.shard.str.startswith(parent)].sum() > 4000


def test_only_the_longest_snapshot_of_a_chat_is_rendered(spark):
    chat = [("user", "hi"), ("assistant", "hello"), ("user", None), (None, "bye")]
    logged = {1: chat[:2], 2: chat[:3], 3: chat, 4: chat, 5: [("user", "hi"), ("assistant", "no")]}
    turns = [(c, i, r, t) for c, lines in logged.items() for i, (r, t) in enumerate(lines)] + [(3, 0, "user", "hi"), (None, 0, "user", "lost")]
    rows = conversations.render_chats(spark.createDataFrame(turns, "conv_id long, turn int, role string, text string")).toPandas().set_index("conv_id")
    assert sorted(rows.index) == [3, 5] and rows.copies[3] == 2 and rows.n_turns[3] == 4
    assert rows.text[3] == "".join(f"<|im_start|>{r or 'user'}\n{t or ''}<|im_end|>\n" for r, t in chat)


def test_fingerprints_estimate_similarity(spark):
    draw = np.random.default_rng(3)
    first = [list(draw.choice(WORDS, 300)) for _ in range(20)]
    pairs = [(" ".join(w), " ".join(w[: 300 - 12 * i] + list(draw.choice(WORDS, 12 * i)))) for i, w in enumerate(first)] + [("a b", "A b"), (None, ""), ("", "a")]
    prints = [fingerprints.fingerprint(F.col(c)).alias(c) for c in "ab"]
    near = [r[0] for r in spark.createDataFrame(pairs, "a string, b string").select(*prints).select(fingerprints.likeness(F.col("a"), F.col("b"))).collect()]
    shingles = lambda t: {tuple(t.split()[i : i + 5]) for i in range(len(t.split()) - 4)}
    true = [len(shingles(a) & shingles(b)) / len(shingles(a) | shingles(b)) for a, b in pairs[:20]]
    assert np.abs(np.array(near[:20]) - true).max() < 0.15 and near[20:22] == [1, 1] and near[22] < 0.1


@pytest.mark.parametrize("query, label, least", [(queries.quality_scores, "quality", 0.98), (queries.toxicity_scores, "toxic", 0.9)])
def test_scores_separate_held_out_documents(spark, data_root, query, label, least):
    folder = f"{data_root}/sf0.1"
    rows = query(spark, folder).join(spark.read.parquet(f"{folder}/labels.parquet"), "doc_id").where("held_out").toPandas()
    one, rank = rows[label].to_numpy() == 1, rows.score.rank().to_numpy()
    area = (rank[one].sum() - one.sum() * (one.sum() + 1) / 2) / (one.sum() * (~one).sum())
    assert area >= least and rows.score.between(0, 1).all()


def test_toxicity_sees_whole_texts_in_every_script():
    slots = lambda text: set(toxicity.word_slots(pa.array([text]))[0])
    assert len(slots("今天天气很好")) == 6 and slots("今天天气很好") & slots("很好") == slots("很好")
    assert slots("วันนี้อากาศดี") != slots("วันนี้อากาศร้อน") and len(slots("かな") | slots("かな漢")) == 4
    assert slots("переводчик") == slots("переводы") != slots("перерыв")
    assert slots("người") == slots("Người") and len(slots("người")) == 1
    assert slots("running, runninh") == slots("runnin") and len(slots("a漢b")) == 3
    rows = toxicity.word_slots(pa.array(["漢", "字", None, "漢字"]))
    assert rows[1].tolist() == [0, 1, 3, 3] and rows[0][1] in rows[0][2:]


def test_toxicity_needs_little_memory_for_a_batch_of_many_texts():
    words = [f"{chr(97 + i % 26)}{chr(97 + i // 26)}" for i in range(300)]
    texts = pa.array([None, *[" ".join(words)] * 4998, words[0]])
    model = toxicity.ToxicityModel(np.arange(1 << toxicity.BITS), np.full(1 << toxicity.BITS, 0.01), -1.0)
    tracemalloc.start()
    try:
        scores, slots = model.probabilities(texts), toxicity.slots_by_text(texts)
        peak = tracemalloc.get_traced_memory()[1]
    finally:
        tracemalloc.stop()
    distinct = len(toxicity.word_slots(texts[1:2])[0])
    assert [*map(len, slots)] == [0, *[distinct] * 4998, 1]
    assert np.allclose(scores, 1 / (1 + np.exp(1 - 0.01 * np.array([*map(len, slots)]))))
    assert peak < 40e6  # all words of the batch at once take over 60 MB


def test_confirmed_documents_do_not_raise_the_toxic_share(spark):
    draw = np.random.default_rng(4)
    toxic = draw.random(4000) < 0.3
    marks = draw.random((4000, 12)) < np.where(toxic, 0.5, 0.2)[:, None]
    docs = documents(spark, [" ".join(f"{chr(97 + k)}mark" for k in np.flatnonzero(m)) for m in marks])  # made-up words
    labels = spark.createDataFrame([(i, int(t)) for i, t in enumerate(toxic)], "doc_id long, toxic int")
    scores = docs.select(toxicity.fit_toxicity(docs, labels).score(F.col("text")).alias("s")).toPandas().s
    assert abs(scores.mean() - toxic.mean()) < 0.03


def test_models_without_labels_score_every_text(spark):
    docs = documents(spark, ODD)
    labels = spark.createDataFrame([], "doc_id long, toxic int")
    assert docs.select(toxicity.fit_toxicity(docs, labels).score(F.col("text")).alias("s")).where("s < 0.1").count() == len(ODD)
    model = quality.fit_quality(spark.createDataFrame([], "doc_id long, statistics array<double>, quality int"))
    assert docs.select(model.score(quality.statistics_of(F.col("text"))).alias("s")).where("s = 0.5").count() == len(ODD)


@pytest.mark.parametrize("labelled", [[], [(3, 0, 0)], [(i, 0, 0) for i in range(9)]])
def test_quality_stage_keeps_everything_when_nothing_can_be_learnt(spark, scratch, labelled):
    spark.createDataFrame(labelled, "doc_id long, quality int, toxic int").write.parquet(f"{scratch}/labels.parquet")
    assert corpus_pipeline.drop_poor(spark, documents(spark, ODD), scratch).count() == len(ODD)


def test_pipeline_stages_keep_the_columns(spark, data_root):
    folder = f"{data_root}/sf0.01"
    docs = spark.read.parquet(f"{folder}/documents.parquet")
    for _, stage in corpus_pipeline.STAGES[:-1]:
        kept = stage(spark, docs, folder)
        assert kept.columns == docs.columns and 0 < kept.count() <= docs.count()
