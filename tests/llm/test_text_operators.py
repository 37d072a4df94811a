"""Operators that run Python inside Spark tasks, compared with brute-force versions and held-out labels."""

import base64
import os
import random
from itertools import combinations

import numpy as np
import pytest
import tiktoken
from pyspark.sql import functions as F

from callscope.llm import embedding_duplicates as embeddings
from callscope.llm import near_duplicates as near
from callscope.llm.quality_classifier import score_documents, train_quality_model
from callscope.llm.quality_rules import SLACK, quality_verdicts, thresholds
from callscope.llm.tokenizing import SPLIT, coder, decoded, encode_texts, read_ranks
from tests.conftest import tables


def _groups(ids, links):
    """Smallest id reachable from each id."""
    label = {i: i for i in ids}
    moved = True
    while moved:
        moved = False
        for a, b in links:
            low = min(label[a], label[b])
            moved |= (label[a], label[b]) != (low, low)
            label[a] = label[b] = low
    return label


def _varied_texts():
    """Made-up texts: chains of edited copies, exact copies, short ones, and none."""
    draw = random.Random(4)
    vocabulary = [f"w{i}" for i in range(300)]
    texts = [None, "", " \n", "one", "One", "one two", "a b c d e", "A B C D e"]
    for _ in range(12):
        words = [draw.choice(vocabulary) for _ in range(draw.choice([12, 60, 150]))]
        for _ in range(12):
            texts.append(" ".join(words))
            if draw.random() < 0.8:
                words = words.copy()
                words[draw.randrange(len(words))] = draw.choice(vocabulary)
    return texts


@pytest.mark.parametrize("block", [near.BLOCK, 5])
def test_near_duplicates_match_all_pairs(spark, monkeypatch, block):
    monkeypatch.setattr(near, "BLOCK", block)
    texts = dict(enumerate(_varied_texts()))
    sets = {i: set(near.shingle_set(t, 5).tolist()) for i, t in texts.items()}
    links = [(a, b) for a, b in combinations(texts, 2) if sets[a] and 100 * len(sets[a] & sets[b]) >= 80 * len(sets[a] | sets[b])]
    docs = spark.createDataFrame([(i, t, "x") for i, t in texts.items()], "doc_id long, text string, component string")
    got = near.near_duplicates(docs)
    label = _groups(texts, links)
    assert {(r.doc_id, r.n_shingles, r.component_id, r.kept) for r in got.collect()} == {
        (i, len(sets[i]), label[i], label[i] == i) for i in texts
    }
    assert near.without_near_duplicates(docs).count() == len(set(label.values()))


def test_near_duplicates_of_no_documents(spark):
    assert near.near_duplicates(spark.createDataFrame([], "doc_id long, text string")).count() == 0


def test_sketches_fill_every_bin_and_estimate_similarity():
    for size in (1, 2, 30, 3000):
        shared = np.arange(1, size * 4 + 1, dtype=np.uint64)
        a, b = near.mixed(shared), near.mixed(np.append(shared[: size * 4 - size // 2], np.arange(10**6, 10**6 + size // 2, dtype=np.uint64)))
        one, two = near.sketch(a), near.sketch(b)
        assert (one >> np.uint64(32) < 2 * len(one)).all()
        true = len(np.intersect1d(a, b)) / len(np.union1d(a, b))
        assert abs((one == two).mean() - true) < 0.15


def test_tokens_match_the_library(spark):
    path = os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.tiktoken")
    ranks = {base64.b64decode(a): int(b) for a, b in map(bytes.split, open(path, "rb"))}
    library = tiktoken.Encoding("own", pat_str=SPLIT, mergeable_ranks=ranks, special_tokens={})
    draw = random.Random(2)
    texts = [None, "", " ", "a  b \n c ", "it's we'll", "<|endoftext|>", "x" * 30_000, "ab" * 5000, " " * 999 + "z", "日本 😀", "\u00a0 \u2003x \x85"]
    texts += ["".join(draw.choice("abe th\n .é日!1") for _ in range(200)) for _ in range(200)]
    rank_file = read_ranks(path)
    docs = spark.createDataFrame([(i, t, 0) for i, t in enumerate(texts)], "doc_id long, text string, token_ids int")
    got = encode_texts(docs, rank_file).withColumn("back", decoded(F.col("token_ids"), rank_file)).collect()
    for r in got:
        assert r.token_ids == library.encode_ordinary(r.text or "")
        assert bytes(r.back) == (r.text or "").encode()
    own = coder(rank_file)
    for _ in range(3000):
        a, b = draw.randrange(50_000), draw.randrange(50_000)
        assert own.accepts[a << 32 | b] == (own.merged(own.tokens[a] + own.tokens[b]) == [own.tokens[a], own.tokens[b]])


def test_decoding_of_missing_and_unknown_ids(spark):
    rank_file = read_ranks(os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.tiktoken"))
    ids = spark.createDataFrame([(0, None), (1, []), (2, [64, 65])], "n int, ids array<int>")
    back = lambda table: [r.back for r in table.select("n", decoded(F.col("ids"), rank_file).alias("back")).orderBy("n").collect()]
    assert back(ids) == [None, b"", b"ab"] and back(ids.limit(0)) == []
    assert encode_texts(spark.createDataFrame([], "text string"), rank_file).count() == 0
    with pytest.raises(Exception):
        back(spark.createDataFrame([(0, [10**6])], "n int, ids array<int>"))


def test_quality_rules_on_odd_and_plain_documents(spark):
    draw = random.Random(1)
    prose = lambda: " ".join("".join(draw.choice("abcdefgh") for _ in range(5)) for _ in range(80))
    rows = [(i, prose(), "en", "s", 1) for i in range(400)]
    rows += [(1000, None, None, None, 1), (1001, "", "en", "s", 1), (1002, "w " * 50, "en", "s", 1), (1003, prose().replace(" ", "### "), "en", "s", 1),
             (1004, prose().upper(), "en", "s", 1), (1005, prose(), None, "new", 1), (1005, "a\na\n \n \na b", "en", "s", 1)]
    docs = spark.createDataFrame(rows, "doc_id long, text string, lang string, source string, kept int")
    got = quality_verdicts(docs).collect()
    assert len(got) == len(rows)
    assert {r.doc_id for r in got if r.kept} == {*range(400), 1005}
    by_id = {(r.doc_id, r.n_words): r for r in got}
    assert by_id[1005, 4].n_dup_lines == 1 and by_id[1002, 50].n_repeat_words == 50 and by_id[1003, 80].n_symbols == 237
    assert by_id[1003, 80].failed_rules == ["symbol_share"] and by_id[1004, 80].failed_rules == ["shout_share"]
    assert quality_verdicts(docs.limit(0)).count() == 0


@pytest.mark.parametrize("junk", [240, 400])
def test_quality_rules_hold_in_sources_full_of_junk(spark, junk):
    draw = random.Random(2)
    prose = lambda: " ".join("".join(draw.choice("abcdefgh") for _ in range(5)) for _ in range(80))
    # Junk made up for the test: half of it is full of symbols, half is shouted.
    spoilt = lambda i: prose().replace(" ", "### ") if i % 2 else prose().upper()
    rows = [(i, spoilt(i) if i < junk else prose(), "en", "bad") for i in range(400)]
    rows += [(i, prose(), "en", "good") for i in range(400, 800)]
    got = quality_verdicts(spark.createDataFrame(rows, "doc_id long, text string, lang string, source string")).collect()
    assert {r.doc_id for r in got if r.kept} == set(range(junk, 800))


def test_quality_thresholds_move_smoothly_with_the_group(spark):
    limits = []
    for size in (20, 199, 200, 20_000):
        shares = F.when(F.col("id") < size, 0.0).otherwise(F.col("id") % 100 / 500)
        rows = spark.range(size + 40_000).select(
            F.lit("en").alias("lang"), F.when(F.col("id") < size, "calm").otherwise("mixed").alias("source"), *[shares.alias(c) for c in SLACK]
        )
        limits.append(thresholds(rows).where("source = 'calm'").first().limits.shout_share)
    assert limits == sorted(limits, reverse=True) and limits[0] - limits[3] > 0.1
    assert limits[1] - limits[2] < 0.01


def test_classifier_on_held_out_labels(spark):
    docs = spark.read.parquet(tables("sf0.01") + "/documents.parquet")
    labels = spark.read.parquet(tables("sf0.01") + "/labels.parquet")
    held = F.pmod(F.xxhash64("doc_id"), F.lit(3)) == 0
    model = train_quality_model(docs, labels.where(~held))
    judged = score_documents(docs, model).join(labels.where(held), "doc_id")
    right, clean_kept = judged.agg(
        F.avg((F.col("kept") == (F.col("quality") == 1)).cast("int")), F.avg(F.when(F.col("quality") == 1, F.col("kept").cast("int")))
    ).first()
    assert right >= 0.95 and clean_kept >= 0.97


def test_classifier_without_labels_or_texts(spark):
    docs = spark.createDataFrame([(1, None, None, None, 0), (2, "some words", "en", "s", 0)], "doc_id long, text string, lang string, source string, kept int")
    labels = spark.createDataFrame([(1, None)], "doc_id long, quality int")
    with pytest.raises(ValueError, match="labelled documents"):
        train_quality_model(docs, labels)
    model = train_quality_model(docs, labels, needs_labels=False)
    assert model is None
    assert {r.doc_id: r.kept for r in score_documents(docs, model).collect()} == {1: False, 2: True}


def test_classifier_learns_words_and_uses_all_unlabelled_documents(spark):
    draw = random.Random(9)
    # Made-up texts of one length and shape that differ in their words only, and sources that tell them apart almost always; ids are text.
    shared, plain, junk = ([f"{draw.randrange(10**5, 10**6)}" for _ in range(n)] for n in (200, 150, 150))
    bad = lambda i: i % 4 == 0
    prose = lambda own: " ".join(draw.choice(own if draw.random() < 0.12 else shared) for _ in range(60))
    rows = [(f"d{i}", prose(junk if bad(i) else plain), "en", "b" if bad(i) != (i % 197 == 0) else "g") for i in range(6000)]
    docs = spark.createDataFrame([*rows, (None, None, None, None), ("e", "", "en", "s"), rows[0]], "doc_id string, text string, lang string, source string")
    labels = spark.createDataFrame([(f"d{i}", int(not bad(i))) for i in range(200)], "doc_id string, quality int")

    def right_by_text(model):
        judged = score_documents(docs, model).where("length(text) > 0").select("doc_id", "text_score").collect()
        assert len(judged) == 6001
        return np.mean([(r.text_score < 0.5) == bad(int(r.doc_id[1:])) for r in judged])

    together = right_by_text(train_quality_model(docs, labels, sure=0.85))
    model = train_quality_model(docs, labels, rounds=0)
    alone = right_by_text(model)
    assert together > 0.95 and 1 - together < (1 - alone) / 2
    assert score_documents(docs.limit(0), model).count() == 0


@pytest.mark.parametrize("block", [embeddings.BLOCK, 40])
def test_embedding_links_match_all_pairs(spark, monkeypatch, block):
    monkeypatch.setattr(embeddings, "BLOCK", block)
    monkeypatch.setattr(embeddings, "CLUSTER", 60)
    random_vectors = np.random.default_rng(5)
    base = random_vectors.normal(size=(150, 16))
    close = np.repeat(base[:10], 9, axis=0) + random_vectors.normal(size=(90, 16)) * 0.08
    vectors = np.concatenate([base, close, base[20:30], base[20:30] * 3]).tolist()
    units = np.array(vectors) / np.linalg.norm(vectors, axis=1)[:, None]
    linked = units @ units.T >= 0.95
    np.fill_diagonal(linked, False)
    odd = [None, [], [0.0] * 16, [float("nan")] + [1.0] * 15, [None] + [1.0] * 15, [1.0] * 3]
    rows = [(i, v, 1) for i, v in enumerate(vectors + odd)]
    table = spark.createDataFrame(rows, "vec_id long, embedding array<double>, n_links int")
    label = _groups(range(len(rows)), np.argwhere(linked).tolist())
    counts = [*linked.sum(axis=1).tolist(), *[0] * len(odd)]
    got = {(r.vec_id, r.n_links, r.component_id, r.kept) for r in embeddings.embedding_duplicates(table).collect()}
    assert got == {(i, counts[i], label[i], label[i] == i) for i in range(len(rows))}
    assert embeddings.embedding_duplicates(table.limit(0)).count() == 0


def test_embedding_links_are_found_among_hundreds_of_clusters(spark, monkeypatch):
    monkeypatch.setattr(embeddings, "CLUSTER", 10)
    draw = np.random.default_rng(6)
    units = lambda rows: rows / np.linalg.norm(rows, axis=1)[:, None]
    base = units(draw.normal(size=(2000, 32)))
    aside = draw.normal(size=(1000, 32))
    aside = units(aside - (aside * base[:1000]).sum(axis=1)[:, None] * base[:1000])
    vectors = np.concatenate([base, 0.951 * base[:1000] + (1 - 0.951**2) ** 0.5 * aside])
    true = int((vectors @ vectors.T >= 0.95).sum()) - len(vectors)
    table = spark.createDataFrame(list(enumerate(vectors.tolist())), "vec_id long, embedding array<double>")
    found = embeddings.embedding_duplicates(table, min_recall=0.0).agg(F.sum("n_links")).first()[0]
    assert found == true >= 2000


def test_audit_of_embedding_links_sees_small_groups_beside_a_large_one(spark):
    axes = np.eye(31)
    large = axes[0] + np.random.default_rng(7).normal(size=(60, 31)) * 0.01
    vectors = np.concatenate([large, axes[1:], axes[1:] + 0.1 * axes[0]]).tolist()
    members = spark.createDataFrame([(i, v, 1) for i, v in enumerate(vectors)], "member long, vector array<double>, copies long")
    links = spark.createDataFrame([(i, 59) for i in range(60)], "src long, links long")
    assert embeddings.audited_recall(members, links, 0.95) == pytest.approx(0.5)
