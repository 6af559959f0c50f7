"""Clusters, near-duplicates and spelling variants against brute-force versions, on small made-up rows."""

from __future__ import annotations

import hashlib
import re
from collections import Counter

import numpy as np
import pytest
from pyspark.sql import functions as F

from tagfleet.llm import clustering, minhash, spelling

WORD = re.compile(r"[^\x20\x09-\x0D]+")


def lloyd(points: np.ndarray, centroids: np.ndarray, rounds: int) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    for _ in range(rounds):
        nearest = ((points[:, None] - centroids) ** 2).sum(axis=2).argmin(axis=1)
        centroids = np.array([points[nearest == j].sum(axis=0) // max(1, (nearest == j).sum()) if (nearest == j).any() else c for j, c in enumerate(centroids)])
    distance = ((points[:, None] - centroids) ** 2).sum(axis=2)
    return distance.argmin(axis=1), distance.min(axis=1), centroids


@pytest.mark.parametrize("spread", [0.02, 0.5, 1e6])
def test_clusters_match_plain_k_means(spark, spread):
    rng = np.random.default_rng(5)
    vectors = rng.normal(0, 1, (12, 6))[rng.integers(0, 12, 400)] + rng.normal(0, spread, (400, 6))
    vectors[300:] = vectors[:100]  # repeated points, so distances tie
    odd = [(900, None), (901, [1.0] * 5), (902, [1.0] * 5 + [None]), (903, [1.0] * 5 + [float("nan")]), (904, [float("inf")] * 6)]
    table = spark.createDataFrame([(i, v) for i, v in enumerate(vectors.tolist())] + odd, "id long, v array<double>").repartition(5)
    points = clustering.grid_points(table.withColumn("point", F.lit("clash")), "id", "v", 6)
    found = sorted(clustering.cluster_points(points, clustering.seeded_centroids(points, 9), rounds=6).collect())
    whole = np.floor(vectors * 64).astype(int)
    first = sorted(range(400), key=lambda i: hashlib.sha256(f"1:{i}".encode()).hexdigest())[:9]
    cluster, distance, centroids = lloyd(whole, whole[first], 6)
    assert [(r.id, r.cluster, r.distance) for r in found] == list(zip(range(400), cluster, distance))
    for r in found:
        assert (r.cluster_inertia, r.inertia) == (distance[cluster == r.cluster].sum(), distance.sum())
        assert r.centroid_sha256 == hashlib.sha256(",".join(map(str, centroids[r.cluster])).encode()).hexdigest()


def test_few_points_and_none(spark):
    table = spark.createDataFrame([(1, [0.5, 0.5]), (None, [0.5, 0.5])], "id long, v array<float>")
    points = clustering.grid_points(table, "id", "v", 2)
    assert {(r.id, r.cluster, r.distance) for r in clustering.cluster_points(points, clustering.seeded_centroids(points, 3), 2).collect()} == {(1, 0, 0), (None, 0, 0)}
    none = points.filter("false")
    assert clustering.cluster_points(none, clustering.seeded_centroids(none, 3), 2).count() == 0


def shingles(text: str | None, size: int) -> frozenset[str]:
    words = [w.lower() for w in WORD.findall(text or "")]
    return frozenset(" ".join(words[i : i + size]) for i in range(max(1, len(words) - size + 1))) if words else frozenset()


def groups_by_comparing_all(sets: list[frozenset], percent: int) -> list[int]:
    group = list(range(len(sets)))
    alike = lambda a, b: a and b and 100 * len(a & b) >= percent * len(a | b)
    near = [[j for j, b in enumerate(sets) if i == j or alike(a, b)] for i, a in enumerate(sets)]
    for _ in sets:
        group = [min(group[j] for j in near[i]) for i in range(len(sets))]
    return group


@pytest.fixture(scope="module")
def similar_texts() -> list[str | None]:
    """Made-up texts: copies with more and more words changed, so that likeness spans the threshold."""
    rng = np.random.default_rng(8)
    texts = [None, "", " \n ", "one", "One", "two words", "two  words", "three words here", "a b a b a b a b", "A b a b a b"]
    for _ in range(6):
        words = [f"w{n}" for n in rng.integers(0, 5000, 150)]
        for changes in range(14):
            new = words.copy()
            for at in rng.integers(0, 150, changes):
                new[at] = f"x{rng.integers(0, 5000)}"
            texts.append(" ".join(new))
        texts.append(" ".join(words))
    return texts


@pytest.mark.parametrize(("size", "percent", "block"), [(3, 85, 4096), (5, 80, 4096), (3, 85, 4)])
def test_near_duplicates_match_comparing_all(spark, monkeypatch, similar_texts, size, percent, block):
    monkeypatch.setattr(minhash, "BAND_BLOCK", block)
    monkeypatch.setattr(minhash, "FAMILY_BLOCK", 64 * block)
    table = spark.createDataFrame(list(enumerate(similar_texts)), "doc_id long, text string").withColumn("node", F.lit(1)).repartition(4)
    found = {r.doc_id: (r.n_shingles, r.component_id, r.kept) for r in minhash.near_duplicates(table, size=size, percent=percent).collect()}
    sets = [shingles(t, size) for t in similar_texts]
    group = groups_by_comparing_all(sets, percent)
    assert found == {i: (len(s), g, g == i) for i, (s, g) in enumerate(zip(sets, group))}
    assert len(set(group)) < len(group) - 10


def test_near_duplicates_without_ids_or_rows(spark):
    rows = [(7, "a b c d"), (7, "a b c d"), (None, "A b c d"), (None, "e f g h"), (None, None), (9, "")]
    table = spark.createDataFrame(rows, "doc_id long, text string")
    found = sorted(((r.doc_id, r.component_id, r.kept) for r in minhash.near_duplicates(table).collect()), key=str)
    assert found == sorted([(7, 7, True), (7, 7, True), (None, 7, False), (None, None, False), (None, None, False), (9, 9, True)], key=str)
    assert minhash.near_duplicates(table.filter("false")).count() == 0


def test_packed_bits_estimate_similarity():
    rng = np.random.default_rng(1)
    for shared in (0.0, 0.5, 0.9):
        both = rng.integers(0, 1 << 63, int(4000 * shared), np.uint64)
        rest = rng.integers(0, 1 << 63, (2, 4000 - len(both)), np.uint64)
        _, bits = minhash.signatures(np.concatenate([both, rest[0], both, rest[1]]), np.array([0, 4000, 8000]))
        [estimate] = minhash.estimated_similarity(bits.view(np.uint64)[0], bits.view(np.uint64)[1:])
        assert abs(estimate - len(both) / (8000 - len(both))) < minhash.ESTIMATE_ROOM


def one_letter_apart(a: str, b: str) -> bool:
    if len(a) > len(b):
        a, b = b, a
    if len(a) == len(b):
        return sum(x != y for x, y in zip(a, b)) == 1
    return len(b) == len(a) + 1 and any(b[:i] + b[i + 1 :] == a for i in range(len(b)))


def test_spelling_variants_match_comparing_all(spark):
    rng = np.random.default_rng(6)
    parts = ["ba", "na", "tion", "é", "er", "s", "st", "ing", "o"]
    counts = {"".join(rng.choice(parts, rng.integers(2, 6))): int(10 ** rng.uniform(0.7, 4)) for _ in range(900)}
    counts = {w: n for w, n in counts.items() if len(w) >= 6} | {"z" * 200: 9, "z" * 201: 90, "ÿ" * 30: 5, "ÿ" * 29 + "z": 25}
    near = {w: [v for v in counts if one_letter_apart(w, v)] for w in counts}
    form = {}
    for w, n in counts.items():
        best = min(near[w], key=lambda v: (-counts[v], v), default=None)
        if best and counts[best] >= 5 * n:
            form[w] = best

    def root(word: str) -> str:
        return root(form[word]) if word in form else word

    table = spark.createDataFrame(list(counts.items()), "word string, n long").repartition(3)
    found = {tuple(r) for r in spelling.spelling_variants(table).collect()}
    assert found == {(w, form.get(w), root(w), n, len(near[w]), counts[form[w]] if w in form else None) for w, n in counts.items()}
    assert any(form.get(f) for f in form.values())
    assert spelling.spelling_variants(table.filter("false")).count() == 0


def test_words_are_counted_over_whole_texts(spark):
    texts = [(1, "Straße, STRASSE ÉCOLE école"), (2, None), (None, "strasse x9strasse"), (3, "")]
    words = spelling.words_of(spark.createDataFrame(texts, "doc_id long, text string"))
    assert Counter(r.word for r in words.collect()) == {"straße": 1, "strasse": 3, "École": 1, "école": 1, "x": 1}
    assert [tuple(r) for r in spelling.count_words(words, 6, 2).collect()] == [("strasse", 3)]
