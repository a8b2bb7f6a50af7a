"""Vector and exact-duplicate operators against plain recomputations, on small rows that the tests build."""

from __future__ import annotations

import hashlib
import math
import random
import re

import numpy as np
import pytest

from wattline.llm import exact_duplicates, vector_clusters, vector_codes
from wattline.llm.vectors import products

SCHEMA = "vec_id long, embedding array<float>, label int, x string, cluster string"


def _row(i, vector, label=0):
    return (i, vector, label, "extra", "extra")


@pytest.fixture(scope="module")
def vectors():
    """Loose groups with repeated vectors, ties, and rows that cannot be used."""
    rng = np.random.default_rng(5)
    centres = rng.normal(0, 0.3, (7, 64))
    rows = [_row(i, [float(v) for v in np.float32(centres[i % 7] + rng.normal(0, 0.1, 64))], i % 3 or None) for i in range(400)]
    rows += [_row(1000 + i, rows[0][1], 1) for i in range(150)]
    rows += [_row(2000, None), _row(2001, []), _row(2002, [0.5] * 63), _row(2003, [None, *[0.5] * 63])]
    rows += [_row(2004, [math.nan, *[0.5] * 63]), _row(2005, [-math.inf, *[0.5] * 63]), _row(None, [0.25] * 64), _row(3, [0.125] * 64)]
    return rows


def _usable(rows, scale):
    good = [(r[0], r[2], r[1]) for r in rows if r[1] and len(r[1]) == 64 and all(v is not None and math.isfinite(v) for v in r[1])]
    return [(i, label, [math.floor(v * scale) for v in vector]) for i, label, vector in good]


def _distance(a, b):
    return sum((x - y) ** 2 for x, y in zip(a, b, strict=True))


def _nearest(vector, entries):
    return min(range(len(entries)), key=lambda j: (_distance(vector, entries[j]), j))


def _lloyd(points, entries, rounds):
    """Entries after the rounds, recomputing every distance each time."""
    for _ in range(rounds):
        members = [[] for _ in entries]
        for point in points:
            members[_nearest(point, entries)].append(point)
        entries = [[sum(c) // len(m) for c in zip(*m, strict=True)] if m else e for m, e in zip(members, entries, strict=True)]
    return entries


def test_clusters_equal_a_full_recomputation(spark, vectors):
    usable = _usable(vectors, 256)
    starts = sorted((hashlib.sha256(f"2:{i}".encode()).hexdigest(), v) for i, _, v in usable if i is not None)[:9]
    centroids = _lloyd([v for _, _, v in usable], [v for _, v in starts], 3)
    expected = []
    for i, _, v in usable:
        cluster = _nearest(v, centroids)
        expected.append((i, cluster, _distance(v, centroids[cluster])))
    found, final = vector_clusters.cluster_vectors(spark.createDataFrame(vectors, SCHEMA).repartition(5), clusters=9, rounds=3)
    assert final.tolist() == centroids
    assert sorted(map(tuple, found.collect()), key=str) == sorted(expected, key=str)


def test_codes_equal_a_full_recomputation(spark, vectors):
    usable = _usable(vectors, 4096)
    starts = sorted((i, v) for i, _, v in usable if i is not None)[:16]
    codebooks = [_lloyd([v[p : p + 8] for _, _, v in usable], [v[p : p + 8] for _, v in starts], 6) for p in range(0, 64, 8)]
    expected = []
    for i, label, v in usable:
        codes = [_nearest(v[8 * p : 8 * p + 8], book) for p, book in enumerate(codebooks)]
        error = sum(_distance(v[8 * p : 8 * p + 8], codebooks[p][c]) for p, c in enumerate(codes))
        expected.append((i, None if label is None else str(label), codes, error))
    found, final = vector_codes.encode_vectors(spark.createDataFrame(vectors, SCHEMA).repartition(5))
    assert final.tolist() == codebooks
    assert sorted(map(tuple, found.collect()), key=str) == sorted(expected, key=str)


def test_bounds_spare_most_comparisons():
    rng = np.random.default_rng(1)
    x = np.concatenate([rng.normal(c, 20, (300, 8)) for c in (0, 500, 1000, 1500)]).astype(np.int64)
    first = x[[0, 300, 600, 900]]
    history = np.stack([first, first + 9, first])
    bounds = {name: np.zeros(len(x), np.int64) for name in ("near", "near_round", "far", "far_round")}
    bounds = {"codes": np.full(len(x), -1)} | bounds
    assert vector_codes.reassign(x, history[:1], bounds) == len(x)
    assert vector_codes.reassign(x, history[:2], bounds) == 0
    # Entries that came back to where a bound was measured did not move at all.
    assert vector_codes.reassign(x, history, bounds) == 0
    assert (bounds["near_round"] == 0).all()


def test_dot_products_follow_changed_components():
    rng = np.random.default_rng(2)
    x, before = rng.integers(-200, 200, (50, 64)), rng.integers(-200, 200, (10, 64))
    change = rng.integers(-2, 3, (10, 64)) * (rng.random((10, 64)) < 0.1)
    assert (vector_clusters.add_changes(x @ before.T, x, change) == x @ (before + change).T).all()


def test_products_of_large_integers_are_exact():
    a = np.array([[(1 << 27) + 1, 3]] * 2)
    assert (products(a, a.T) == ((1 << 27) + 1) ** 2 + 9).all()


def test_vectors_with_huge_components_keep_a_result(spark):
    rows = [_row(0, [3e38] * 64), _row(1, [-3e38] * 64), _row(2, [0.0] * 64)]
    found, _ = vector_clusters.cluster_vectors(spark.createDataFrame(rows, SCHEMA), clusters=1, rounds=1)
    assert {r.vec_id: r.distance > 0 for r in found.collect()} == {0: True, 1: True, 2: False}


def test_no_usable_vectors_give_no_rows(spark):
    for rows in ([], [_row(1, None)]):
        table = spark.createDataFrame(rows, SCHEMA)
        assert vector_clusters.cluster_vectors(table)[0].collect() == []
        assert vector_codes.encode_vectors(table)[0].collect() == []


def test_unequal_parts_are_refused(spark):
    with pytest.raises(ValueError, match="equal parts"):
        vector_codes.encode_vectors(spark.createDataFrame([], SCHEMA), parts=7)


DOCUMENTS = "doc_id long, text string, row string, first string"


def _copies(rows):
    """Expected result by comparing whole normalised texts."""
    groups = {}
    for i, text, *_ in rows:
        groups.setdefault(re.sub("[\x20\x09-\x0d]+", " ", text or ""), []).append(i)
    return {
        text: (min((i for i in ids if i is not None), default=None), len(ids), hashlib.sha256(text.encode()).hexdigest())
        for text, ids in groups.items()
    }


@pytest.mark.parametrize("counters", [4, 4096])
def test_exact_duplicates_equal_a_comparison_of_whole_texts(spark, counters):
    rng = random.Random(4)
    texts = ["same  page", "same\tpage", " same page", "Same page", "", None, " ", "\n\n", "é x", "long " * 50_000]
    rows = [(i, rng.choice([*texts, "hot page", "hot \x0b page", f"own {i % 300}"]), "r", "f") for i in range(2000)]
    rng.shuffle(rows)
    expected = _copies(rows)
    found = exact_duplicates.exact_duplicates(spark.createDataFrame(rows, DOCUMENTS).repartition(7), counters).collect()
    by_id = {i: text for i, text, *_ in rows}
    assert len(found) == len(rows)
    for row in found:
        keep, size, digest = expected[re.sub("[\x20\x09-\x0d]+", " ", by_id[row.doc_id] or "")]
        assert (row.keep_id, row.group_size, row.kept, row.text_sha256) == (keep, size, row.doc_id == keep, digest)


def test_one_row_stays_of_each_text_under_repeated_or_missing_ids(spark):
    rows = [(1, "a", "", ""), (1, "a", "", ""), (None, "a", "", ""), (None, "b", "", ""), (None, "b", "", ""), (1, "c", "", "")]
    found = exact_duplicates.exact_duplicates(spark.createDataFrame(rows, DOCUMENTS)).collect()
    assert sorted((r.doc_id or 0, r.keep_id or 0, r.group_size) for r in found if r.kept) == [(0, 0, 2), (1, 1, 1), (1, 1, 3)]
    assert exact_duplicates.exact_duplicates(spark.createDataFrame([], DOCUMENTS)).collect() == []
