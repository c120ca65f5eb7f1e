"""Sharding, whitening and tokenizer alignment against plain calculations, on small made-up rows."""

from __future__ import annotations

import collections
import hashlib
import os
import random

import numpy as np
import pytest
from pyspark.sql import functions as F

from sellside.llm import alignment, jobs, packing, personal, sharding, singular, whitening

TEXTS = [None, "", " ", "\n\n", "plain words here", "héé 漢字🙂 x", "a ▁b is spoilt", "two  spaces\t<|endoftext|> </s> <unk>",
         "plain words here", "ａｂｃ ﬁ \x00 q", "z" * 20_000, "x" + " " * 9_000 + "y", "word " * 3_000]


def test_one_more_shard_takes_rows_only_into_itself(spark):
    tree = sharding.even_tree(2, 3, 4)
    rows = spark.range(40_000).withColumnRenamed("id", "doc_id")
    got = sharding.place(sharding.place(rows, tree), sharding.grown(tree), "after").toPandas()
    moved = got[got.shard != got.after]
    assert set(moved.after) == {24} and 0.03 < len(moved) / len(got) < 0.05
    assert 0.8 < got.shard.value_counts().min() * 24 / len(got) and got.shard.nunique() == 24
    heavier = [[list(rack) for rack in region] for region in tree]
    heavier[1][2][3] = 3.0
    got = sharding.place(sharding.place(rows, tree), heavier, "after").toPandas()
    moved = got[got.shard != got.after]
    assert not ((moved.shard < 12) & (moved.after < 12)).any() and abs((got.after == 23).mean() - 3 / 26) < 0.01


def test_slots_have_no_gaps(spark):
    docs = spark.range(0, 500, 1, 7).select(F.when(F.col("id") % 3 > 0, F.col("id")).alias("doc_id"), F.lit("x").alias("slot_of"))
    got = sharding.with_slots(sharding.place(docs, [[[1.0, 0.0], [2.0]], [[1.0]]])).toPandas()
    assert len(got) == 500 and 1 not in set(got.shard)
    assert all(sorted(g.slot) == list(range(len(g))) for _, g in got.groupby("shard"))
    assert got[got.doc_id.isna()].shard.nunique() == 1
    assert sharding.with_slots(sharding.place(docs.where("false"), [[[1.0]]])).count() == 0


@pytest.mark.parametrize("name", ["random", "ties", "graded", "deficient", "few", "zero", "one"])
def test_singular_values_and_directions(name):
    rng = np.random.default_rng(3)
    x = {"random": rng.normal(size=(200, 20)), "ties": np.linalg.qr(rng.normal(size=(200, 20)))[0], "few": rng.normal(size=(5, 20)),
         "graded": rng.normal(size=(200, 20)) * 10.0 ** -np.arange(0, 10, 0.5), "zero": np.zeros((20, 20)), "one": rng.normal(size=(9, 1)),
         "deficient": rng.normal(size=(200, 20)) * (np.arange(20) % 5 > 0)}[name]
    r = np.zeros((x.shape[1], x.shape[1]))
    found = np.linalg.qr(x, mode="r")
    r[: len(found)] = found
    values, vectors = singular.right_singular(r)
    expected = np.zeros(len(r))
    expected[: min(x.shape)] = np.linalg.svd(x, compute_uv=False) ** 2
    scale = max(expected[0], 1e-300)
    assert np.abs(values - expected).max() / scale < 1e-13
    assert np.abs(vectors.T @ vectors - np.eye(len(r))).max() < 1e-10
    assert np.abs(r.T @ (r @ vectors) - vectors * values).max() / scale < 1e-12


def test_whitened_rows_match_dense_eigenvectors(spark, tmp_path):
    rng = np.random.default_rng(4)
    x = rng.normal(size=(300, 6)) @ rng.normal(size=(6, 6))
    rows = [(i, v.tolist(), "e") for i, v in enumerate(x)]
    # Made-up faulty vectors, which no row comes from.
    rows += [(900, None, "e"), (901, [1.0] * 5 + [None], "e"), (902, [float("inf")] * 6, "e"), (903, [float("nan")] * 6, "e"), (904, [], "e")]
    spark.createDataFrame(rows, "vec_id long, embedding array<double>, n string").repartition(5).write.parquet(f"{tmp_path}/embeddings.parquet")
    got = jobs.whiten_embeddings(spark, str(tmp_path)).toPandas().sort_values(["vec_id", "component"])
    whole = np.floor(64 * x).astype(int) + 1_000_000
    n, sums = len(x), whole.sum(0)
    centred = (whole * n - sums) / n
    e, u = np.linalg.eigh(centred.T @ centred / n)
    expected = (centred @ u / np.sqrt(e))[:, ::-1]
    assert len(got) == 300 * 6
    np.testing.assert_allclose(np.abs(got.whitened.to_numpy().reshape(300, 6)), np.abs(expected), atol=1e-9)
    np.testing.assert_allclose(got.explained[:6], e[::-1] / e.sum(), rtol=1e-10)
    assert (got.deviation.to_numpy()[::6] == ((whole * n - sums) ** 2).sum(1)).all() and (got.identity_error < 1e-10).all()


def test_whitening_of_unusual_tables(spark):
    some = spark.createDataFrame([(1, [1.0, 2.0]), (1, [1.0, 2.0]), (None, [3.0]), (4, [5.0])], "vec_id long, embedding array<double>")
    rows = whitening.usable(some)
    got = whitening.whiten(rows, whitening.fit_whitening(rows)).toPandas()
    assert sorted(got.n) == [2, 2, 2, 2] and sum(np.isnan(w).all() for w in got.whitened) == 2
    empty = rows.where("false")
    assert whitening.fit_whitening(empty) == {} and whitening.identity_error(whitening.whiten(empty, {})) == 0.0


def _plain_alignment(text: str, aligner: alignment.Aligner):
    """Tokens of the whole text, walked one by one: links and groups."""
    a, b = aligner.a.encode(" " + text, add_special_tokens=False).ids, aligner.b.encode(text)
    parts = [[t[i] for i in ids] for t, ids in ((aligner.bytes_a, a), (aligner.bytes_b, b))]
    if not text or any(b"".join(p) != (" " + text).encode() for p in parts):
        return 0, 0, [], []
    ends = [np.cumsum([len(x) for x in p]) for p in parts]
    links, groups, i, j, first = [], [], 0, 0, (0, 0)
    while i < len(a):
        links.append((a[i], b[j]))
        end_a, end_b = ends[0][i], ends[1][j]
        i, j = i + (end_a <= end_b), j + (end_b <= end_a)
        if end_a == end_b:
            groups.append(",".join(map(str, a[first[0] : i])) + "|" + ",".join(map(str, b[first[1] : j])))
            first = (i, j)
    return len(a), len(b), links, groups


def test_alignment_matches_whole_texts_walked_token_by_token(spark, tmp_path):
    rng = random.Random(6)
    texts = TEXTS + ["".join(rng.choice("ab é\n漢🙂 .,x1") for _ in range(rng.randrange(200))) for _ in range(60)]
    docs = spark.createDataFrame([(i or None, t, 0) for i, t in enumerate(texts)], "doc_id long, text string, block long")
    docs.repartition(3).write.parquet(f"{tmp_path}/documents.parquet")
    aligner = alignment.Aligner(*alignment.read_tokenizers())
    plain = [_plain_alignment(t or "", aligner) for t in texts]
    counts = collections.Counter(p for _, _, links, _ in plain for p in set(links))
    highest: dict[int, int] = {}
    for (a, _), n in counts.items():
        highest[a] = max(highest.get(a, 0), n)
    got = {r.doc_id or 0: tuple(r)[1:] for r in jobs.align_tokenizers(spark, str(tmp_path)).collect()}
    assert len(got) == len(texts) and any(not p[0] and t for p, t in zip(plain, texts))
    for k, (n_a, n_b, links, groups) in enumerate(plain):
        best, total = sum(counts[p] == highest[p[0]] for p in links), sum(counts[p] for p in links)
        digest = hashlib.sha256(";".join(groups).encode()).hexdigest() if groups else ""
        assert got[k] == (n_a, n_b, len(groups), len(links), best, total, digest), texts[k]
    empty = alignment.align_tokens(docs.where("false"), *alignment.read_tokenizers())
    assert alignment.count_links(empty).count() == 0


def test_long_white_space_has_the_ids_of_the_plain_tokenizer():
    from tokenizers import Tokenizer

    plain = Tokenizer.from_file(os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.json"))
    encode = packing.encoder(packing.read_vocabulary())
    for text in ("a" + " " * 1_100_000 + "b c", "x" + "\n" * 1_100_000 + "y", " " * 1_100_000, "q \n" + "\t" * 1_100_000):
        assert encode(text).tolist() == plain.encode(text, add_special_tokens=False).ids


def test_ids_beside_a_null_stay_exact(spark):
    large = (1 << 60) + 1
    docs = spark.createDataFrame([(large, "some words of a text here"), (None, "other words")], "doc_id long, text string").coalesce(1)
    assert {r.doc_id for r in packing.cut_documents(docs, packing.read_vocabulary()).collect()} == {large, None}


def test_personal_data_without_candidates(spark):
    docs = spark.createDataFrame([(1, "nothing here"), (2, None)], "doc_id long, text string")
    assert [len(r.spans) for r in personal.find_personal_data(docs).collect()] == [0, 0]
    assert personal.find_personal_data(docs.where("false")).count() == 0
