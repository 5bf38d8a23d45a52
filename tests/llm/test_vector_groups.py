"""Clusters and codes of vectors against plain versions that compare everything."""

import hashlib
import math
from collections import defaultdict

import numpy as np
import pytest

from weekcast.llm import clusters, vector_codes, vectors

ROW = "vec_id long, embedding array<float>, label int, cluster string"


def sha(text):
    return hashlib.sha256(text.encode()).hexdigest()


def nearest(point, centres):
    distances = [sum((a - b) ** 2 for a, b in zip(point, c, strict=True)) for c in centres]
    return distances.index(min(distances)), min(distances)


def moved(points, assigned, centres):
    """Every centre at the floor of its points' mean."""
    result = []
    for n, centre in enumerate(centres):
        own = [p for p, (c, _) in zip(points, assigned, strict=True) if c == n]
        result.append([sum(column) // len(own) for column in zip(*own, strict=True)] if own else centre)
    return result


@pytest.fixture(scope="module")
def rows():
    """Made-up vectors in clumps, with copies, and rows that cannot be used."""
    rng = np.random.default_rng(7)
    middles = rng.normal(size=(12, 64)) * 0.2
    found = [(n * 3, (middles[n % 12] + rng.normal(size=64) * 0.03).astype(np.float32).tolist(), n % 4 or None, "x") for n in range(600)]
    found += [(5000 + n, found[7][1], 1, "x") for n in range(90)]
    return found, [(1, None, 1, "x"), (2, [math.nan] * 64, 1, "x"), (4, [math.inf] * 64, 1, "x"), (5, [None] + [0.5] * 63, 1, "x"), (7, [], 1, "x")]


def whole(rows):
    return [[math.floor(1024 * x) for x in r[1]] for r in rows]


def test_clusters_match_plain_rounds(spark, rows):
    good, bad = rows
    points = whole(good)
    order = sorted(range(len(good)), key=lambda n: sha(f"3:{good[n][0]}"))
    centres = [points[n] for n in order[:8]]
    for _ in range(10):
        centres = moved(points, [nearest(p, centres) for p in points], centres)
    expected = {r[0]: nearest(p, centres) for r, p in zip(good, points, strict=True)}
    inertia = defaultdict(int)
    for c, d in expected.values():
        inertia[c] += d
    found = clusters.cluster_embeddings(spark.createDataFrame(good + bad, ROW)).collect()
    assert {r["vec_id"]: (r["cluster"], r["distance"]) for r in found} == expected and len(found) == len(good)
    for r in found:
        assert (r["cluster_inertia"], r["inertia"]) == (inertia[r["cluster"]], sum(inertia.values()))
        assert r["centroid_sha256"] == sha(",".join(map(str, centres[r["cluster"]])))


def test_bounds_spare_comparisons_and_change_nothing(spark, rows):
    points = vectors.whole_numbers(spark.createDataFrame(rows[0], ROW), 1024).select("vec_id", "point")
    _, _, compared = clusters.cluster_vectors(points, clusters.first_centroids(points, 8, 3), 6)
    assert compared[0] == len(rows[0]) and sum(compared[3:]) < len(rows[0])


def test_codes_match_plain_rounds(spark, rows):
    good, bad = rows
    points, first = whole(good), sorted(range(len(good)), key=lambda n: good[n][0])[:32]
    codes, errors, books = [""] * len(good), [0] * len(good), []
    for part in range(4):
        own = [p[16 * part:16 * part + 16] for p in points]
        entries = [own[n] for n in first]
        for _ in range(4):
            entries = moved(own, [nearest(p, entries) for p in own], entries)
        books.append(entries)
        for n, (code, error) in enumerate(nearest(p, entries) for p in own):
            codes[n] += f"{code:02x}"
            errors[n] += error
    coded, codebooks = vector_codes.compress(spark.createDataFrame(good + bad, ROW), entries=32)
    found = {r["vec_id"]: (r["code"], r["error"]) for r in coded.collect()}
    assert codebooks.tolist() == books
    assert found == {r[0]: (c, e) for r, c, e in zip(good, codes, errors, strict=True)}


def test_curve_visits_every_cell_once_in_steps_of_one():
    cells = np.array([(x, y) for x in range(8) for y in range(8)])
    full = np.repeat(cells, 1, axis=0) * (1 << 28)
    keys = vector_codes.hilbert_keys(full, 0, 1 << 31)
    path = cells[np.argsort(keys)]
    assert len(set(keys.tolist())) == 64 and (np.abs(np.diff(path, axis=0)).sum(axis=1) == 1).all()


def test_large_numbers_stay_exact():
    points = np.array([[vectors.LARGEST - 1] * 64, [3] * 64], dtype=np.int32)
    centres = -points.astype(np.int64)
    expected = [[sum((int(a) - int(b)) ** 2 for a, b in zip(p, c, strict=True)) for c in centres] for p in points]
    assert vectors.squared_distances(points, centres).tolist() == expected


def test_odd_tables(spark, rows, tmp_path):
    for name, some in {"empty": [], "unusable": rows[1], "few": [(None, [0.5] * 64, None, "x"), (3, [0.25] * 64, None, "x"), (3, [0.25] * 64, 1, "x")]}.items():
        folder = f"file://{tmp_path}/{name}"
        spark.createDataFrame(some, ROW).write.parquet(f"{folder}/embeddings.parquet")
        assert clusters.embedding_clusters(spark, folder).count() == vector_codes.vector_codes(spark, folder).count() == (3 if name == "few" else 0)
