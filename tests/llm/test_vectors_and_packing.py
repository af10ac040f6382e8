"""Clusters, whitening and packing against plain versions, on small rows with odd ones among them:
nulls, values that are no numbers, repeated rows, other columns with names used inside, a long text."""

from __future__ import annotations

import math
import os
import random
from collections import defaultdict
from pathlib import Path

import numpy as np
import pytest
from tokenizers import Tokenizer

from tallyspark.llm import centroids, packing, whitening

SCHEMA = "vec_id long, embedding array<float>, id string, x int, cluster int"
DIMENSIONS = 24


def _vectors() -> list[tuple]:
    pick = np.random.default_rng(3)
    middles = pick.normal(0, 0.5, (4, DIMENSIONS))
    rows = [(i, (middles[i % 4] + pick.normal(0, 0.1 + i % 3 / 10, DIMENSIONS)).astype(np.float32).tolist(), "a", 1, 2) for i in range(300)]
    odd = [None, [], [0.5] * (DIMENSIONS - 1), [math.nan, *[0.5] * (DIMENSIONS - 1)], [math.inf, *[0.5] * (DIMENSIONS - 1)], [None, *[0.5] * (DIMENSIONS - 1)], [1e30] * DIMENSIONS]
    return [*rows, rows[0], (None, rows[1][1], None, None, None), *((1000 + i, v, "b", 3, 4) for i, v in enumerate(odd))]


@pytest.fixture(scope="module")
def usable() -> tuple[list, np.ndarray]:
    rows = _vectors()[:302]
    return [r[0] for r in rows], np.floor(64 * np.array([r[1] for r in rows], np.float64)).astype(np.int64)


@pytest.fixture(scope="module")
def vectors(spark):
    return spark.createDataFrame(_vectors(), SCHEMA).repartition(5).cache()


def test_clusters(spark, vectors, usable):
    ids, x = usable
    first = centroids.first_centroids(spark.createDataFrame([(i, v.tolist()) for i, v in zip(ids, x)], "id long, x array<int>"), 6, "1")
    centres = [list(map(int, c)) for c in first]

    def nearest(v):
        return min((sum((a - b) ** 2 for a, b in zip(v, c)), k) for k, c in enumerate(centres))

    for _ in range(3):
        own = defaultdict(list)
        for v in x.tolist():
            own[nearest(v)[1]].append(v)
        centres = [[sum(a) // len(own[k]) for a in zip(*own[k])] if k in own else c for k, c in enumerate(centres)]
    last = [nearest(v) for v in x.tolist()]
    expected = sorted((-1 if i is None else i, k, d, sum(e for e, j in last if j == k), sum(e for e, _ in last), tuple(centres[k])) for i, (d, k) in zip(ids, last))
    got = centroids.cluster(vectors, 6, 3, DIMENSIONS).collect()
    assert sorted((-1 if r.vec_id is None else r.vec_id, *r[1:5], tuple(r.centroid)) for r in got) == expected


def test_few_vectors_and_none(spark, vectors):
    few = centroids.cluster(vectors.where("vec_id in (1, 2)"), 6, 3, DIMENSIONS).collect()
    assert sorted((r.vec_id, r.distance) for r in few) == [(1, 0), (2, 0)]
    for table in (vectors.limit(0), vectors.where("vec_id >= 1000")):
        assert centroids.cluster(table, 6, 3, DIMENSIONS).count() == 0
        assert whitening.whiten(table, 3, DIMENSIONS).count() == 0


def test_whitening(vectors, usable):
    ids, x = usable
    n, total = len(x), x.sum(0)
    centred = x - total / n
    covariance = centred.T @ centred / n
    values, axes = np.linalg.eigh(covariance)
    values, axes = values[::-1], axes[:, ::-1]
    got = whitening.whiten(vectors, 5, DIMENSIONS).collect()
    key = lambda i, d: (-1 if i is None else i, int(d))
    rows = {key(r.vec_id, r.deviation): r for r in got}
    expected = {key(i, d): w for i, d, w in zip(ids, ((n * x - total) ** 2).sum(1), centred @ axes[:, :5] / np.sqrt(values[:5]))}
    assert len(got) == n and rows.keys() == expected.keys()
    found = np.array([rows[k].whitened for k in expected])
    wanted = np.array(list(expected.values()))
    assert np.allclose(found * np.sign((found * wanted).sum(0)), wanted, atol=1e-9)
    assert np.allclose(got[0].explained, values[:5] / values.sum(), rtol=1e-9)
    assert got[0].n == n and got[0].identity_error < 1e-9


def test_whitening_without_variance(spark):
    rows = [(i, [0.5, float(i % 2), 0.25]) for i in range(10)]
    got = whitening.whiten(spark.createDataFrame(rows, "vec_id long, embedding array<double>"), 3, 3).collect()
    assert all(np.allclose(np.abs(r.whitened), [1]) for r in got) and len(got) == 10
    same = whitening.whiten(spark.createDataFrame(rows[:1] * 4, "vec_id long, embedding array<double>"), 3, 3).collect()
    assert [(r.whitened, r.deviation) for r in same] == [([], 0)] * 4


@pytest.mark.parametrize("dimensions", [40, 90])
def test_eigenvectors_of_flat_and_steep_spectra(dimensions):
    pick = np.random.default_rng(dimensions)
    axes = np.linalg.qr(pick.normal(size=(dimensions, dimensions)))[0]
    for values in (np.linspace(1.1, 1, dimensions), 10.0 ** -np.arange(dimensions), np.r_[1e6, np.linspace(2, 1, dimensions - 1)]):
        matrix = axes * values @ axes.T
        found, vectors = whitening.leading_eigenvectors(lambda q: matrix @ q, dimensions, 8)
        assert np.allclose(found, values[:8], atol=1e-12 * values[0])
        assert np.abs(matrix @ vectors - vectors * found).max() < 1e-9 * values[0]


@pytest.fixture(scope="module")
def tokenizer() -> str:
    return Path(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.json").read_text(encoding="utf-8")


def test_token_ids_are_the_tokenizers(tokenizer):
    plain, encode, pick = Tokenizer.from_str(tokenizer), packing.encoder(tokenizer), random.Random(1)
    texts = ["".join(pick.choices("ab eE'stre\n\t \r  .,é한🙂0 1\x1c\x85\xa0", k=pick.randint(0, 60))) for _ in range(2000)]
    texts += ["It's <|endoftext|> text<|endoftext|>", "x" * 50_000, " " * 50_000, *(f" a{chr(c)}1 {chr(c)}" for c in range(0x80, 0x3000, 7))]
    for text in texts:
        assert encode(text).tolist() == plain.encode(text, add_special_tokens=False).ids
    with pytest.raises(ValueError):
        packing.encoder(tokenizer.replace('"add_prefix_space":false', '"add_prefix_space":true').replace('"add_prefix_space": false', '"add_prefix_space": true'))


def test_packing(spark, tokenizer):
    pick = random.Random(2)
    texts = [" ".join(pick.choices(["one", "fjord", "étude", "x1"], k=pick.choice([1, 5, 30, 90]))) for _ in range(200)] + [None, "", "long " * 3000]
    rows = [(i, t, 7, "s") for i, t in enumerate(texts)]
    docs = spark.createDataFrame(rows, "doc_id long, text string, length int, ids string").repartition(4)
    plain, size = Tokenizer.from_str(tokenizer), 64
    pieces, sequences = defaultdict(list), defaultdict(list)
    for r in packing.pack(docs, tokenizer, size, most_open=3).collect():
        pieces[r.doc_id].append(r)
        sequences[r.sequence_id].append(r)
    for i, text in enumerate(texts):
        expected = np.array([*plain.encode(text or "", add_special_tokens=False).ids, 0], "<u4").tobytes()
        own = sorted(pieces[i], key=lambda r: r.start)
        assert b"".join(bytes(r.ids) for r in own) == expected
        assert [r.start for r in own] == [sum(q.length for q in own[:k]) for k in range(len(own))]
        assert {r.doc_tokens for r in own} == {len(expected) // 4}
    lengths = []
    for own in sequences.values():
        own.sort(key=lambda r: r.offset)
        assert [r.offset for r in own] == [sum(q.length for q in own[:k]) for k in range(len(own))]
        lengths.append(sum(r.length for r in own))
    short = [n for n in lengths if n != size]
    assert len(short) == len(set(short)) and all(n < size and n & (n - 1) == 0 for n in short)
    fitting = [own for own in pieces.values() if own[0].doc_tokens <= size]
    assert sum(len(own) == 1 for own in fitting) > 0.7 * len(fitting)  # most stay whole
    assert packing.pack(docs.limit(0), tokenizer, size).count() == 0


def test_repeated_rows_are_packed_each_time(spark, tokenizer):
    docs = spark.createDataFrame([(1, "a b"), (1, "a b"), (None, "a b")], "doc_id long, text string")
    got = packing.pack(docs, tokenizer, 16).collect()
    assert sum(r.length for r in got) == 9 and {r.doc_id for r in got} == {1, None}
