"""Whitening, exact search and the Merkle manifest on small rows made up here, against plain calculations."""

import hashlib
from itertools import groupby

import numpy as np
import pytest
from pyspark.sql import functions as F

from msgpulse.llm import merkle, topk, whitening


def sha(*parts):
    return hashlib.sha256("".join(parts).encode()).hexdigest()


def plain_root(nodes):
    while len(nodes) > 1:
        nodes = [sha(*nodes[i:i + 2]) for i in range(0, len(nodes), 2)]
    return nodes[0]


@pytest.mark.parametrize("size", [1, 2, 7, 150])
def test_eigenvectors_match_numpy(size):
    rng = np.random.default_rng(size)
    turn = np.linalg.qr(rng.normal(size=(size, size)))[0]
    for values in (rng.uniform(1, 9, size), np.repeat([4.0, 4.0 + 1e-13, 1.0], size)[:size], np.zeros(size)):
        matrix, k = turn * values @ turn.T, min(size, 8)
        found, vectors = whitening.eigenvectors((matrix + matrix.T) / 2, k)
        assert np.allclose(found, np.sort(values)[::-1][:k], atol=1e-11)
        assert np.allclose(vectors.T @ vectors, np.eye(k), atol=1e-12)
        assert np.allclose(matrix @ vectors, vectors * found, atol=1e-10)


def test_whitened_vectors(spark):
    rng = np.random.default_rng(2)
    x = rng.integers(-900, 900, (60, 5)) + 10 ** 5
    x[:, 3], x[:, 4] = x[:, 0], 7  # two components without a spread of their own
    x[1] = x[0]
    table = spark.createDataFrame([(i, r.tolist(), "kept") for i, r in enumerate(x)], "id long, x array<long>, n string").repartition(3)
    model = whitening.fit_whitening(table)
    rows = sorted(whitening.whitened(table, model).collect())
    found = np.array([r.whitened for r in rows])
    assert found.shape == (60, 3) and np.abs(found.T @ found / 60 - np.eye(3)).max() < 1e-9 and {r.n for r in rows} == {"kept"}
    assert [r.deviation for r in rows] == [sum((60 * int(c) - int(s)) ** 2 for c, s in zip(r, x.sum(axis=0), strict=True)) for r in x]
    assert whitening.identity_error(whitening.whitened(table, model)) < 1e-9
    assert whitening.fit_whitening(table.limit(0)) is None
    same = table.where("id < 2")
    assert [list(r.whitened) for r in whitening.whitened(same, whitening.fit_whitening(same)).collect()] == [[], []]


def test_deviation_beyond_64_bits(spark):
    far = spark.createDataFrame([([1 << 40],), ([-(1 << 40)],), ([0],), ([3],)], "x array<long>")
    exact = [(4 * x - 3) ** 2 for x in (1 << 40, -(1 << 40), 0, 3)]
    assert [r.deviation for r in whitening.whitened(far, whitening.fit_whitening(far)).collect()] == [None, None, *exact[2:]]


def test_largest_products_match_plain_search(spark, monkeypatch):
    rng = np.random.default_rng(4)
    vectors = [rng.integers(-3, 4, 6).tolist() for _ in range(300)]  # few values, so many ties
    vectors[5], vectors[6], vectors[7] = [0] * 6, [1 << 40] * 6, [1 << 62] * 6
    odd = [(300, None), (301, [1, None]), (None, [1] * 6), (302, [2, 3]), (303, [])]
    table = spark.createDataFrame([*enumerate(vectors), *odd], "vec_id long, vector array<long>").repartition(5)
    monkeypatch.setattr(topk, "SENT", 100)  # so the queries need several passes
    rows = topk.largest_products(table.where("vec_id % 5 = 0 or vec_id in (6, 7, 302)"), table).collect()
    bound = (1 << 63) - 1
    want = set()
    for i in [*range(0, 300, 5), 6, 7]:
        scores = [(-max(-bound - 1, min(bound, sum(a * b for a, b in zip(vectors[i], v, strict=True)))), j) for j, v in enumerate(vectors) if j != i]
        want |= {(i, rank + 1, j, -score) for rank, (score, j) in enumerate(sorted(scores)[:5])}
    assert set(map(tuple, rows)) == want and len(rows) == len(want)
    assert topk.largest_products(table.limit(0), table).count() == topk.largest_products(table, table.limit(0)).count() == 0


@pytest.mark.parametrize("few", [0, 1 << 13])
def test_manifest_and_proofs(spark, monkeypatch, few):
    monkeypatch.setattr(merkle, "LEVELS", 2)  # so a tree needs several blocks
    monkeypatch.setattr(merkle, "FEW", few)
    rows = [(i, lang, f"text {i}", "root") for lang, n in ((None, 3), ("de", 1), ("en", 37), ("ü", 16)) for i in range(n)]
    rows += [(5, "en", "text 5", "root"), (5, "en", "another", "root"), (None, "en", None, None)]
    table = spark.createDataFrame(rows, "doc_id long, lang string, text string, root string").withColumn("leaf", merkle.row_digest(F.col("doc_id"), F.col("text")))
    found = merkle.manifest(table.repartition(4)).withColumns({"folded": merkle.fold(F.col("leaf"), F.col("proof")), "siblings": merkle.proof_digest(F.col("proof"))}).collect()

    def leaf(doc_id, text):
        return sha(*("-" if v is None else f"{len(str(v).encode())}:{v}" for v in (doc_id, text)))

    order = sorted(((r[1] is not None, r[1] or ""), (r[0] is not None, r[0] or 0), leaf(r[0], r[2])) for r in rows)
    roots = [plain_root([r[2] for r in group]) for _, group in groupby(order, key=lambda r: r[0])]
    assert len(found) == len(rows) and {r.root for r in found} == {r.folded for r in found} == {plain_root(roots)}
    assert {r.lang: r.subroot for r in found} == dict(zip([None, "de", "en", "ü"], roots, strict=True))
    one = next(r for r in found if r.lang == "de")
    assert [tuple(s) for s in one.proof] == [(roots[0], ""), ("", sha(roots[2], roots[3]))] and one.siblings == sha(roots[0], sha(roots[2], roots[3]))


def test_manifest_of_one_row_and_of_none(spark):
    table = spark.createDataFrame([(1, "en", "a" * 64)], "doc_id long, lang string, leaf string")
    row = merkle.manifest(table).first()
    assert (row.subroot, row.root, row.proof) == ("a" * 64, "a" * 64, [])
    assert merkle.manifest(table.limit(0)).count() == 0
