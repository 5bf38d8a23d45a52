"""Near-duplicate documents and vectors against all pairs, on made-up rows."""

import numpy as np
import pandas as pd

from weekcast.llm import near_duplicates, similar_vectors


def reached(n, linked):
    """The smallest row that each row reaches over links."""
    label = list(range(n))
    for _ in range(n):
        label = [min([label[a], *(label[b] for b in range(n) if linked(a, b))]) for a in range(n)]
    return label


def test_document_classes_match_all_pairs(spark):
    rng = np.random.default_rng(9)
    base = [f"w{n}" for n in range(120)]
    texts = []
    for _ in range(14):
        changed = list(base)
        for at in rng.integers(0, 120, rng.integers(0, 4)):
            changed[at] = "new"
        texts.append(" ".join(changed))
    texts += [texts[3], "short", "short", "la " * 500, "la " * 480, "la " * 200, " ".join(map(str, range(90)))]

    def runs(text):
        _, hashes, counts = near_duplicates.word_runs([text])
        return hashes, counts

    def alike(a, b):
        (ha, ca), (hb, cb) = runs(texts[a]), runs(texts[b])
        return near_duplicates.similarity((ha, hb), (ca, cb)) >= 0.8

    docs = spark.createDataFrame([*enumerate(texts), (90, None), (91, ""), (None, "short")], "doc_id long, text string")
    found = {r["doc_id"]: r["class_id"] for r in near_duplicates.classes(docs).collect()}
    expected = reached(len(texts), alike)
    assert [found[n] for n in range(len(texts))] == expected
    assert (found[90], found[91], found[None]) == (90, 91, None)
    # The row without a doc_id is a copy of another text; the null and the empty text stay.
    assert near_duplicates.keep_one(docs).count() == len(set(expected)) + 2
    assert near_duplicates.classes(docs.limit(0)).count() == 0


def test_signatures_estimate_weighted_similarity():
    texts = [" ".join(map(str, range(80))), " ".join(map(str, range(20, 100))), "la " * 300 + "x", "la " * 200 + "x"]
    signed = near_duplicates.signatures(*near_duplicates.word_runs(texts), len(texts), slots=4096)
    for a, b in ((0, 1), (2, 3)):
        exact = near_duplicates.similarity(*zip(*[near_duplicates.word_runs([texts[n]])[1:] for n in (a, b)], strict=True))
        assert abs((signed[a] == signed[b]).mean() - exact) < 0.04


def test_large_buckets_are_compared_whole_in_small_blocks(spark):
    rng = np.random.default_rng(4)
    texts = []
    for n in range(40):
        runs = np.unique(np.r_[np.arange(10 * (n % 4)), rng.integers(0, 40, 20)])
        texts.append((n, runs.tolist(), rng.integers(1, 3, len(runs)).tolist()))
    table = spark.createDataFrame(texts, "doc_id long, runs array<long>, counts array<int>")
    placed = table.selectExpr("7L as bucket", "doc_id", "doc_id div 8 as group")
    found = near_duplicates._alike_between_groups(placed, table, 0.6, block=3, lane=2).collect()

    def alike(a, b):
        (ra, ca), (rb, cb) = [(np.array(r), np.array(c)) for _, r, c in (texts[a], texts[b])]
        return near_duplicates.similarity((ra, rb), (ca, cb)) >= 0.6

    expected = {(a, b // 8) for a in range(8, 40) for b in range(40) if a // 8 != b // 8 and alike(a, b)}
    assert expected and {(r["a"], r["b"] // 8) for r in found} == expected
    assert all(alike(r["a"], r["b"]) for r in found)


def test_vector_links_match_all_pairs(spark):
    rng = np.random.default_rng(2)
    centres = rng.normal(size=(6, 16))
    vectors = np.concatenate([c + rng.normal(size=(12, 16)) * s for c, s in zip(centres, (0, 0.1, 0.2, 0.25, 0.3, 1))])
    odd = [(200, None), (201, [0.0] * 16), (202, [None] * 16), (203, [float("nan")] * 16), (204, [1.0]), (None, [1.0] * 16)]
    rows = [*((n, v.tolist()) for n, v in enumerate(vectors)), (0, vectors[0].tolist()), *odd]
    table = spark.createDataFrame(rows, "vec_id long, embedding array<double>")
    found = {r["vec_id"]: (r["n_links"], r["component_id"]) for r in similar_vectors.link_vectors(table).collect()}
    units = vectors / np.linalg.norm(vectors, axis=1, keepdims=True)
    linked = units @ units.T >= 0.95
    np.fill_diagonal(linked, False)
    label = reached(len(vectors), lambda a, b: linked[a, b])
    assert [found[n] for n in range(len(vectors))] == [(int(linked[n].sum()), label[n]) for n in range(len(vectors))]
    assert all(found[n] == (0, n) for n in (200, 201, 202, 203, 204)) and found[None] == (0, None)
    assert similar_vectors.link_vectors(table.limit(0)).count() == 0


def test_links_among_vectors_that_all_point_one_way_are_found(spark):
    rng = np.random.default_rng(8)
    # Nearly all pairs have a cosine of about 0.9, and every vector of the second half is a close copy of one in the first.
    spread = rng.normal(size=(2000, 64)) / 8
    near = 0.75 * spread + (1 - 0.75 ** 2) ** 0.5 * rng.normal(size=(2000, 64)) / 8
    vectors = np.eye(64)[0] * 3 + np.concatenate([spread, near])
    units = vectors / np.linalg.norm(vectors, axis=1, keepdims=True)
    linked = units @ units.T >= 0.97
    np.fill_diagonal(linked, False)
    table = spark.createDataFrame(pd.DataFrame({"vec_id": range(4000), "embedding": list(vectors)}))
    found = {r["vec_id"]: r["n_links"] for r in similar_vectors.link_vectors(table, 0.97).collect()}
    assert linked.sum() > 2000
    assert [found[n] for n in range(4000)] == linked.sum(axis=1).tolist()


def test_exact_copies_go_with_a_repeated_or_missing_id(spark):
    one, two, three = (" ".join(f"{w}{n}" for n in range(30)) for w in "abc")
    rows = [(1, one), (1, one), (None, one), (None, two), (None, two), (5, three), (None, three), (6, None), (7, None)]
    docs = spark.createDataFrame(rows, "doc_id long, text string")
    found = sorted(map(tuple, near_duplicates.keep_one(docs).collect()), key=str)
    assert found == sorted([(1, one), (None, two), (5, three), (6, None), (7, None)], key=str)


def test_windows_join_all_close_neighbours_in_sorted_order(spark):
    rng = np.random.default_rng(3)
    vectors = np.repeat(rng.normal(size=(60, 8)), 5, axis=0) + rng.normal(size=(300, 8)) * 0.15
    units = vectors / np.linalg.norm(vectors, axis=1, keepdims=True)
    table = spark.createDataFrame(pd.DataFrame({"vec_id": range(300), "unit": list(units)}))
    named = similar_vectors.name_vectors(table, passes=2)
    links = similar_vectors.window_links(named, table, 0.95, window=7, block=20)
    found = {r["node"]: r["component"] for r in similar_vectors.components(links).collect()}
    joined = np.zeros((300, 300), dtype=bool)
    for _, rows in named.toPandas().sort_values(["pass", "name", "vec_id"]).groupby("pass"):
        order = rows["vec_id"].to_numpy()
        for apart in range(1, 8):
            joined[order[apart:], order[:-apart]] = True
    joined = (joined | joined.T) & (units @ units.T >= 0.95)
    pairs = np.argwhere(joined)
    assert len(pairs) > 100 and all(found[a] == found[b] for a, b in pairs.tolist())
    assert all(units[r["a"]] @ units[r["b"]] > 0.5 for r in links.collect())
