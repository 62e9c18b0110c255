"""Whitening, learned quality and hard negatives against plain NumPy versions.
All rows and texts are made up for the tests."""

import numpy as np
import pyarrow as pa
import pytest
from pyspark.sql import functions as F

from labormart.llm import hard_negatives, quality_trees, whitening

VECTORS = "vec_id long, embedding array<float>, label int"


def _vectors(seed, rows, size=6, labels=3):
    rng = np.random.default_rng(seed)
    mixed = rng.integers(-9, 10, (rows, size)) @ rng.integers(-2, 3, (size, size))
    return [(i, [float(x) / 4 for x in v], int(rng.integers(labels))) for i, v in enumerate(mixed)]


ODD = [(900, None, 1), (901, [1.0, None, 0.0, 0.0, 0.0, 0.0], 1), (902, [float("nan")] * 6, 1), (903, [float("inf")] + [0.0] * 5, 1), (904, [1.0], 1)]


def test_whitening_matches_an_eigendecomposition(spark):
    rows = _vectors(1, 400)
    copies = [(1000 + i, rows[3][1], 0) for i in range(200)]
    df = spark.createDataFrame(rows + copies + ODD, VECTORS).withColumn("whitened", F.lit("taken")).withColumn("_grid", F.lit(1))
    model = whitening.fit(df, scale=4)
    x = np.unique(np.floor(np.array([v for _, v, _ in rows]) * 4), axis=0)
    values, turned = np.linalg.eigh(np.cov(x.T, bias=True))
    kept = values > 1e-9 * values.max()
    assert model.rows == len(x)
    np.testing.assert_allclose(model.eigenvalues, values[kept][::-1], rtol=1e-9)
    np.testing.assert_allclose(np.abs(model.components @ turned[:, kept][:, ::-1]), np.eye(kept.sum()), atol=1e-7)
    out = {r["vec_id"]: r for r in whitening.whiten(df, model, 3, scale=4).collect()}
    assert set(out) == {i for i, _, _ in rows + copies}
    for i, v, _ in rows[:20]:
        point = np.floor(np.array(v) * 4)
        assert out[i]["deviation"] == round(float(((len(x) * point - x.sum(0)) ** 2).sum()))
        np.testing.assert_allclose(np.abs(out[i]["whitened"]), np.abs((point - x.mean(0)) @ turned[:, ::-1][:, :3] / np.sqrt(values[::-1][:3])), atol=1e-7)


@pytest.mark.parametrize("size", [1, 2, 7, 16])
def test_columns_become_orthogonal(size):
    a = np.random.default_rng(size).normal(size=(size, size)) * 10.0 ** -np.arange(size)
    factor = whitening.pivoted_cholesky(a @ a.T)
    np.testing.assert_allclose(factor @ factor.T, a @ a.T, atol=1e-12 * np.abs(a @ a.T).max())
    turned = whitening.orthogonalised(factor)
    turned = turned[:, (turned != 0).any(0)]
    turned /= np.sqrt((turned**2).sum(0))
    np.testing.assert_allclose(turned.T @ turned, np.eye(turned.shape[1]), atol=1e-12)


def test_whitening_without_usable_or_differing_vectors(spark):
    for rows in ([], ODD[:4], [(1, [1.0, 2.0], 0), (2, [1.0, 2.0], 0)]):
        df = spark.createDataFrame(rows, VECTORS)
        model = whitening.fit(df)
        assert len(model.eigenvalues) == 0 and model.identity_error(4) == 0
        assert [r["whitened"] for r in whitening.whiten(df, model, 4).collect()] == [[]] * (2 if len(rows) == 2 else 0)


def _mined(rows, anchors, positives=5, negatives=3):
    points = {i: np.floor(np.array(v) * 4).astype(int) for i, v, _ in rows}
    labels = {i: label for i, _, label in rows}
    out = []
    for a in anchors:
        scores = sorted((-int(points[a] @ points[i]), i) for i in points if i != a)
        for s, p in [x for x in scores if labels[x[1]] == labels[a]][:positives]:
            close = [x for x in scores if labels[x[1]] != labels[a] and -50 * s <= -100 * x[0] <= -95 * s][:negatives]
            out += [(a, p, k, n, -s, -ns) for k, (ns, n) in enumerate(close, 1)]
    return sorted(out)


@pytest.mark.parametrize("seed,size,block_rows", [(2, 6, 50), (3, 2, 1000), (4, 1, 7)])
def test_hard_negatives_match_a_full_search(spark, seed, size, block_rows):
    rows = _vectors(seed, 200, size)
    rows += [(300 + i, rows[8][1], i % 3) for i in range(40)] + [(500, [0.0] * size, 1)]  # many ties, and a zero vector
    df = spark.createDataFrame(rows + ODD[:4] + [(905, rows[0][1], None)], VECTORS).withColumn("part", F.lit("x"))
    got = hard_negatives.mine(df, F.col("vec_id") % 20 == 0, scale=4, block_rows=block_rows)
    assert sorted(map(tuple, got.collect())) == _mined(rows, [i for i, _, _ in rows if i % 20 == 0])


def test_hard_negatives_of_repeated_rows_and_empty_tables(spark):
    rows = _vectors(6, 60)
    once = hard_negatives.mine(spark.createDataFrame(rows, VECTORS), F.col("vec_id") == 7, scale=4)
    twice = hard_negatives.mine(spark.createDataFrame(rows + rows, VECTORS), F.col("vec_id") == 7, scale=4)
    assert once.count() and sorted(once.collect()) == sorted(twice.collect())
    assert hard_negatives.mine(spark.createDataFrame([], VECTORS), F.col("vec_id") == 7).count() == 0


def test_trees_walk_like_plain_code_and_learn_a_rule():
    rng = np.random.default_rng(7)
    x = rng.normal(size=(3000, 4)).astype(np.float32)
    label = ((x[:, 0] > 0) ^ (x[:, 2] > 0.5)).astype(int)
    model = quality_trees.grow_trees(x[:2000], label[:2000])
    scores = model.score(x)
    assert ((scores[2000:] > 0.5) == label[2000:]).mean() > 0.95
    for row in range(0, 3000, 500):
        total = model.start
        for t in range(len(model.leaf)):
            node = 0
            while node < model.feature.shape[1]:
                f = model.feature[t, node]
                node = 2 * node + (1 if np.searchsorted(model.edges[f], x[row, f]) <= model.bin[t, node] else 2)
            total += model.leaf[t, node - model.feature.shape[1]]
        assert scores[row] == pytest.approx(1 / (1 + np.exp(-total)))


def test_text_statistics():
    texts = pa.array(["One two two\n!!", None, "", "  ", "ä " * 50_000])
    got = [dict(zip(quality_trees.STATISTICS, row)) for row in quality_trees.text_statistics(texts)]
    assert got[0]["words"] == pytest.approx(np.log(5)) and got[0]["repeated_words"] == 0.25 and got[0]["distinct_words"] == 0.75
    assert got[0]["upper"] == pytest.approx(1 / 14) and got[0]["exclamations"] == pytest.approx(2 / 14)
    assert got[1]["words"] == got[2]["words"] == got[3]["words"] == 0
    assert got[4]["other_bytes"] == pytest.approx(2 / 3) and got[4]["distinct_words"] == pytest.approx(1 / 50_000)


def test_quality_of_held_out_documents(spark, data_dir):
    docs = spark.read.parquet(f"{data_dir}/sf0.01/documents.parquet").withColumn("held_out", F.col("doc_id") % 4 == 0).withColumn("statistics", F.lit(1))
    labels = spark.read.parquet(f"{data_dir}/sf0.01/labels.parquet")
    odd = spark.createDataFrame([(None, None, None), (-5, "", False), (-5, "", False)], "doc_id long, text string, held_out boolean")
    scores = quality_trees.score_quality(docs.unionByName(odd, allowMissingColumns=True), labels)
    assert scores.count() == docs.count() + 3 and scores.where("score is null or score < 0 or score > 1").count() == 0
    tried = scores.join(labels, "doc_id").where("held_out")
    assert tried.where((F.col("score") >= 0.5) == (F.col("quality") == 1)).count() > 0.95 * tried.count()


def test_quality_without_labels_or_documents(spark):
    docs = spark.createDataFrame([(1, "some text", False)], "doc_id long, text string, held_out boolean")
    labels = spark.createDataFrame([], "doc_id long, quality int")
    assert [tuple(r) for r in quality_trees.score_quality(docs, labels).collect()] == [(1, False, pytest.approx(0.5))]
    assert quality_trees.score_quality(docs.limit(0), labels).count() == 0
