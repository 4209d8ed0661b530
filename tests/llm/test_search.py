"""Vector and text searches and whitening against plain versions, on rows made up for each test."""

import math
import re
from collections import Counter

import numpy as np
import pytest
from pyspark.sql import functions as F

from fundmart.llm import lexical_search, neighbours, whitening

VECTORS = "vec_id long, embedding array<double>, score int"
NOT_USABLE = [(9001, None), (9002, [float("nan")] * 5), (9003, [None] * 5), (9004, []), (9005, [float("inf")] + [0.0] * 4)]


def table(spark, numbers, more=()):
    rows = [(i, v.tolist(), -1) for i, v in enumerate(numbers)] + [(i, v, -1) for i, v in more]
    return spark.createDataFrame(rows, VECTORS)


@pytest.fixture(scope="module")
def clustered():
    rng = np.random.default_rng(5)
    numbers = rng.normal(size=(8, 5))[rng.integers(0, 8, 1500)] * 3 + rng.normal(size=(1500, 5))
    numbers[200:600] = numbers[199]  # many copies of one vector
    return numbers


def test_neighbours_are_nearly_all_true_ones(spark, clustered):
    rows = table(spark, clustered, [*NOT_USABLE, (9006, [0.0] * 5), (9007, [1.0, 2.0])])
    found = neighbours.nearest_neighbours(rows, F.col("vec_id") % 25 == 0, leaf_sample=40, block_rows=100).collect()
    hits = {}
    for r in found:
        hits.setdefault(r.query_id, []).append((r["rank"], r.score, r.vec_id))
    assert len(hits) == 60
    right = 0
    for q, best in hits.items():
        far = np.sqrt(((clustered - clustered[q]) ** 2).sum(1))
        true = sorted((d, i) for i, d in enumerate(far) if i != q)[:10]
        best.sort()
        assert [rank for rank, _, _ in best] == list(range(1, 11))
        assert [(s, i) for _, s, i in best] == sorted((s, i) for _, s, i in best)
        assert all(abs(far[i] - s) < 1e-12 and i != q for _, s, i in best)
        right += len({i for _, i in true} & {i for _, _, i in best})
    assert right >= 0.9 * 600


def test_few_vectors_return_all_others(spark):
    rows = table(spark, np.array([[1.0, 0.0], [1.0, 0.0], [4.0, 4.0]]))
    found = neighbours.nearest_neighbours(rows.union(rows.limit(1)), F.col("vec_id") == 0).collect()
    assert [(r.query_id, r["rank"], r.vec_id, r.score) for r in sorted(found, key=lambda r: r["rank"])] == [
        (0, 1, 1, 0.0), (0, 2, 2, 5.0)]
    assert neighbours.nearest_neighbours(rows.limit(0), F.col("vec_id") == 0).collect() == []


def test_whitened_vectors_have_unit_covariance(spark, clustered):
    found = whitening.whiten(table(spark, clustered, NOT_USABLE)).toPandas()
    whole = np.floor(clustered * 256).astype(int)
    fit = np.unique(whole, axis=0)
    n, sums = len(fit), fit.sum(0)
    assert set(found.n) == {n} and len(found) == 4 * len(whole)
    values, vectors = np.linalg.eigh(np.cov(fit.T, bias=True))
    for k in range(1, 5):
        mine = found[found.component == k].set_index("vec_id").sort_index()
        want = (whole - sums / n) @ vectors[:, -k] / np.sqrt(values[-k])
        sign = np.sign(want @ mine.whitened)
        assert np.allclose(mine.whitened * sign, want, atol=1e-9)
        assert np.allclose(mine.explained, values[-k] / values.sum(), rtol=1e-9)
        assert mine.deviation.tolist() == ((n * whole - sums) ** 2).sum(1).tolist()
    assert found.identity_error.max() < 1e-9


def test_whitening_of_tables_without_variance(spark):
    assert whitening.whiten(table(spark, np.empty((0, 2)))).collect() == []
    assert whitening.whiten(table(spark, np.ones((3, 2)))).collect() == []
    line = whitening.whiten(table(spark, np.array([[0.0, 0.0], [1.0, 1.0]]))).collect()
    assert sorted((r.component, abs(round(r.whitened, 9))) for r in line) == [(1, 1.0), (1, 1.0)]


@pytest.mark.parametrize("values", [[5, 4, 3, 2, 1], [7, 7, 7, 1, 0], [3, 3 - 1e-9, 2, 2, 2], [1e-12, 0, 0, 0, 0], [2] * 5])
def test_spectrum_slicing_finds_equal_and_close_eigenvalues(values):
    turn, _ = np.linalg.qr(np.random.default_rng(2).normal(size=(5, 5)))
    matrix = turn @ np.diag(values) @ turn.T
    matrix = (matrix + matrix.T) / 2
    found, vectors = whitening.leading_components(matrix, 4)
    want = [v for v in values if v > 0][:4]
    assert np.allclose(found, want, rtol=1e-12, atol=1e-14)
    assert np.allclose(vectors @ vectors.T, np.eye(len(want)), atol=1e-12)
    assert np.allclose(matrix @ vectors.T, vectors.T * found, atol=1e-13 * max(values))


def plain_search(docs, items, k):
    """The ranking stated term by term."""
    terms = lambda text: re.findall(r"[^\x00-\x2F\x3A-\x40\x5B-\x60\x7B-\x7F]+",
                                    re.sub("[A-Z]", lambda m: m[0].lower(), text or ""))
    counts = {i: Counter(terms(text)) for i, text in docs}
    lengths = {i: sum(c.values()) for i, c in counts.items()}
    n, total = sum(v > 0 for v in lengths.values()), sum(lengths.values())
    out = set()
    for item, text in items:
        scores = []
        for i, count in counts.items():
            score = 0
            for t in set(terms(text)) & set(count):
                weight = math.floor(1000 * math.log((2 * n + 2) / (2 * sum(t in c for c in counts.values()) + 1)))
                score += weight * (1000000000 * count[t] // (1000 * count[t] + 20 * (50 + 50 * lengths[i] * n // total)))
            if score > 0:
                scores.append((-score, i))
        out |= {(item, rank, i, -s) for rank, (s, i) in enumerate(sorted(scores)[:k], 1)}
    return out


def test_lexical_search_matches_all_scores(spark):
    rng = np.random.default_rng(4)
    words = [f"w{i}" for i in range(300)] + ["Été", "ÉTÉ", "x1y", "über"]
    chance = 1 / np.arange(1, len(words) + 1)
    text = lambda n: "-".join(rng.choice(words, n, p=chance / chance.sum()))
    docs = [(i, text(int(rng.integers(1, 80)))) for i in range(600)]
    docs += [(i, docs[3][1]) for i in range(600, 700)]  # copies score alike
    docs += [(700, None), (701, ""), (702, "-- !"), (703, "W1 w1, W1.\tété"), (704, "w2 " * 70000)]
    items = [(i, text(12).upper() if i % 2 else text(12)) for i in range(20)] + [(20, docs[3][1]), (21, None), (22, "?"), (23, "zzz")]
    rows = spark.createDataFrame(docs, "doc_id long, text string").withColumn("score", F.lit("x")).repartition(5)
    asked = spark.createDataFrame(items, "item_id long, text string")
    want = plain_search(docs, items, 10)
    for chars in (1_000_000, 900):
        found = lexical_search.search(rows, asked, k=10, block_chars=chars).collect()
        assert {tuple(r) for r in found} == want and len(found) == len(want)
    assert lexical_search.search(rows.limit(0), asked).collect() == []
    assert lexical_search.search(rows, asked.limit(0)).collect() == []
