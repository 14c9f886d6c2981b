"""Whitening, vector codes and fingerprint groups against plain versions, on small made-up rows."""

from __future__ import annotations

import random
from itertools import combinations

import numpy as np
import pytest
import xxhash
from pyspark.sql import functions as F

from starling.llm.codes import compress, exact_product, limbs, with_group_error
from starling.llm.simhash import fingerprint, fingerprint_links, similar_fingerprints, tree_links
from starling.llm.whitening import leading_eigenpairs, minres, whiten

SCHEMA = ("vec_id bigint, embedding array<float>, label int, n string, component string, "
          "error string, block string")


def vectors(spark, rows):
    """Embeddings with columns whose names the operators use inside."""
    return spark.createDataFrame([(i, v, label, "x", "x", "x", "x") for i, v, label in rows], SCHEMA)


@pytest.fixture(scope="module")
def rows():
    """Correlated vectors, repeats and ones that can't be used; made up for the test."""
    rng = np.random.default_rng(3)
    data = (rng.standard_normal((300, 16)) @ rng.standard_normal((16, 16)) / 4).astype(np.float32)
    data[40:60] = data[0]
    out = [(i, v.tolist(), [None, 1, 2][i % 3]) for i, v in enumerate(data)]
    odd = [None, [None] + [0.5] * 15, [float("nan")] * 16, [float("-inf")] + [0.5] * 15, [0.5], []]
    return out + [(1000 + i, v, 1) for i, v in enumerate(odd)] + [out[5]]


def kept(rows):
    return [r for r in rows if r[0] < 1000]


def test_whitening(spark, rows):
    good = kept(rows)
    x = np.floor(64 * np.array([v for _, v, _ in good], np.float64))
    spread = x - x.mean(axis=0)
    values, axes = np.linalg.eigh(spread.T @ spread / len(x))
    values, axes = values[::-1], axes[:, ::-1]
    found = whiten(vectors(spark, rows), count=5).toPandas()
    assert len(found) == 5 * len(good) and set(found.n) == {len(good)}
    assert found.identity_error.max() < 1e-9
    whole = x.astype(np.int64) * len(x) - x.sum(axis=0).astype(np.int64)
    deviation = {i: int(d) for (i, _, _), d in zip(good, np.square(whole).sum(axis=1), strict=True)}
    assert {(r.vec_id, r.deviation) for r in found.itertuples()} == set(deviation.items())
    for k in range(5):
        one = found[found.component == k + 1].drop_duplicates("vec_id").set_index("vec_id")
        expected = spread @ axes[:, k] / np.sqrt(values[k])
        at = one.loc[[i for i, _, _ in good], "whitened"].to_numpy()
        assert np.allclose(at * np.sign(at @ expected), expected, atol=1e-9)
        assert np.allclose(one.explained, values[k] / values.sum(), rtol=1e-10)


def test_whitening_without_spread(spark):
    assert whiten(vectors(spark, [])).count() == 0
    assert whiten(vectors(spark, [(1, [0.5, 1.0], 1)])).count() == 0
    flat = [(i, [float(i), 2.0 * i, 1.0], 1) for i in range(9)]
    found = whiten(vectors(spark, flat)).toPandas()
    assert set(found.component) == {1} and np.allclose(found.explained, 1)


@pytest.mark.parametrize("size", [1, 7, 90, 400])
def test_eigenpairs(size):
    rng = np.random.default_rng(size)
    values = np.sort(rng.uniform(0, 10, size))[::-1]
    values[1:3] = values[1] if size > 2 else values[1:3]
    axes = np.linalg.qr(rng.standard_normal((size, size)))[0]
    matrix = (axes * values) @ axes.T
    found, at = leading_eigenpairs(lambda x: matrix @ x, size, 8)
    assert np.allclose(found, values[:8], atol=1e-11)
    assert np.linalg.norm(matrix @ at - at * found) < 1e-11
    assert np.allclose(at.T @ at, np.eye(at.shape[1]), atol=1e-12)


def test_minres_solves_each_column():
    rng = np.random.default_rng(1)
    matrix = rng.standard_normal((12, 12))
    matrix += matrix.T
    right = rng.standard_normal((12, 3))
    assert np.allclose(matrix @ minres(lambda x: matrix @ x, right, 12), right, atol=1e-8)


def plain_codes(data, parts, entries, rounds):
    """Codes and errors by the definition, in Python's integers."""
    size = len(data[0]) // parts
    cut = [[v[p * size:(p + 1) * size] for v in data] for p in range(parts)]
    books = [points[:entries] for points in cut]

    def near(point, book):
        return min((sum((a - b) ** 2 for a, b in zip(point, e, strict=True)), k)
                   for k, e in enumerate(book))
    for _ in range(rounds):
        for part, points in enumerate(cut):
            mine = [near(p, books[part])[1] for p in points]
            books[part] = [[sum(c) // len(c) for c in zip(*own, strict=True)]
                           if (own := [p for p, m in zip(points, mine, strict=True) if m == k])
                           else e for k, e in enumerate(books[part])]
    best = [[near(p, books[part]) for part, p in enumerate(ps)] for ps in zip(*cut, strict=True)]
    return books, [([k for _, k in b], sum(d for d, _ in b)) for b in best]


@pytest.mark.parametrize("scale", [1, 10_000])
def test_codes(spark, rows, scale):
    rows = [(i, v and [x and x * scale for x in v], label) for i, v, label in rows]
    good = sorted(kept(rows), key=lambda r: r[0])
    data = np.floor(4096 * np.array([v for _, v, _ in good], np.float32).astype(np.float64))
    books, expected = plain_codes([[int(x) for x in v] for v in data], 4, 6, 3)
    codes, found_books = compress(vectors(spark, rows), parts=4, entries=6, rounds=3)
    assert found_books.tolist() == books
    found = with_group_error(codes).collect()
    assert sorted((r.vec_id, r.code, r.error) for r in found) == [
        (i, code, error) for (i, _, _), (code, error) in zip(good, expected, strict=True)]
    by_label = {}
    for (_, _, label), (_, error) in zip(good, expected, strict=True):
        by_label[label] = by_label.get(label, 0) + error
    assert all(r.label_error == by_label[r.label] for r in found)


def test_few_vectors_have_short_codebooks(spark):
    codes, books = compress(vectors(spark, []))
    assert codes.count() == 0 and books.size == 0
    codes, books = compress(vectors(spark, [(1, [0.5] * 8, 1), (2, [0.5] * 8, None)]))
    assert books.shape == (8, 2, 1)
    assert {(tuple(r.code), r.error) for r in codes.collect()} == {((0,) * 8, 0)}


def test_exact_products():
    rng = np.random.default_rng(5)
    for top in (10, 2**20, 2**29):
        a, b = rng.integers(-top, top, (20, 8)), rng.integers(-top, top, (8, 9))
        a[0, :2] = -top, top - 1
        expected = a.astype(object) @ b.astype(object)
        assert (exact_product(a, b).astype(object) == expected).all()
    parts = limbs(np.array([-2**40, 2**40 + 3]), 20)
    assert sum(p.astype(int) << 20 * i for i, p in enumerate(parts)).tolist() == [-2**40, 2**40 + 3]


def test_fingerprints(spark):
    shingles = ["a b c", "b c a", "c a b", "a b c"]
    hashes = [r.h & (1 << 64) - 1 for s in shingles
              for r in spark.range(1).select(F.xxhash64(F.lit(s)).alias("h")).collect()]
    assert hashes[0] == xxhash.xxh64_intdigest("a b c", 42)
    expected = sum(1 << k for k in range(64) if sum(h >> k & 1 for h in hashes) > 2)
    assert fingerprint(b"A b\tc\n a B c ") == expected
    assert fingerprint(b" \n") == fingerprint(b"") == 0
    assert fingerprint("Ä b".encode()) == xxhash.xxh64_intdigest("Ä b", 42)


def test_fingerprint_of_long_text():
    words = [f"w{k % 1013}" for k in range(400_000)]
    hashes = np.array([xxhash.xxh64_intdigest(" ".join(words[k:k + 3]), 42)
                       for k in range(len(words) - 2)], np.uint64)
    expected = sum(1 << k for k in range(64)
                   if 2 * int((hashes >> np.uint64(k) & np.uint64(1)).sum()) > len(hashes))
    assert fingerprint(" ".join(words).encode()) == expected


def plain_groups(values, radius):
    group = {v: v for v in values}
    for a, b in combinations(values, 2):
        if (a ^ b).bit_count() <= radius and group[a] != group[b]:
            old, new = group[b], group[a]
            group = {v: new if g == old else g for v, g in group.items()}
    return {frozenset(v for v, h in group.items() if h == g) for g in group.values()}


@pytest.fixture(scope="module")
def near_values():
    """Chains of values a few bits apart and lone ones; made up for the test."""
    rng = random.Random(4)
    out = {0, (1 << 64) - 1} | {k << 30 for k in range(100)}
    for _ in range(12):
        value = rng.getrandbits(64)
        for _ in range(12):
            out.add(value)
            for _ in range(rng.randrange(1, 6)):
                value ^= 1 << rng.randrange(64)
    return sorted(out)


def test_tree_links(near_values):
    links = tree_links(near_values, 3)
    assert all((a ^ b).bit_count() <= 3 for a, b in links)
    assert len(links) == len(near_values) - len(plain_groups(near_values, 3))


@pytest.mark.parametrize("crowd", [16, 1000])
def test_crowded_shards_lose_no_link(spark, near_values, crowd):
    signed = [(v - (1 << 64) if v >> 63 else v,) for v in near_values]
    found = fingerprint_links(spark.createDataFrame(signed, "fingerprint bigint"), 3, crowd)
    pairs = {(r.a & (1 << 64) - 1, r.b & (1 << 64) - 1) for r in found.collect()}
    assert all((a ^ b).bit_count() <= 3 for a, b in pairs)
    group = {v: {v} for v in near_values}
    for a, b in pairs:
        joined = group[a] | group[b]
        group.update({v: joined for v in joined})
    assert {frozenset(g) for g in group.values()} == plain_groups(near_values, 3)


def test_similar_fingerprints(spark):
    rng = random.Random(9)
    base = [f"w{rng.randrange(500)}" for _ in range(300)]
    texts = [None, "", " ", "one", "one two", " ".join(base), " ".join(base).upper()]
    texts += [" ".join(base[:k] + ["edit"] + base[k:]) for k in range(0, 300, 12)]
    texts += [" ".join(f"w{rng.randrange(500)}" for _ in range(80)) for _ in range(20)]
    rows = [(i, t, "x", "x") for i, t in enumerate(texts)] + [(3, "one", "x", "x"), (None, "", "x", "x")]
    docs = spark.createDataFrame(rows, "doc_id bigint, text string, fingerprint string, id string")
    prints = [(i, fingerprint((t or "").encode())) for i, t, _, _ in rows]
    groups = plain_groups(sorted({p for _, p in prints}), 3)
    smallest = {p: min(i for i, q in prints if q in g and i is not None) for g in groups for p in g}
    found = similar_fingerprints(docs).collect()
    assert sorted((r.doc_id is None, r.doc_id, r.fingerprint & (1 << 64) - 1, r.component_id)
                  for r in found) == sorted((i is None, i, p, smallest[p]) for i, p in prints)
    assert similar_fingerprints(docs.limit(0)).count() == 0
