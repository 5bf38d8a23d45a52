"""Repeated passages against a brute-force search of all windows."""

from collections import Counter, defaultdict

import numpy as np
import pytest

from weekcast.llm import repeats

DOC = "doc_id long, text string, spans string"


def brute(texts, length, keep_first):
    """Kept bytes of each text; ``texts`` stand in order of place."""
    places = defaultdict(list)
    for n, text in enumerate(texts):
        for at in range(len(text) - length + 1):
            places[text[at:at + length]].append((n, at))
    remove = [np.zeros(len(text), dtype=bool) for text in texts]
    for found in places.values():
        for n, at in found[keep_first:] if len(found) > 1 else []:
            remove[n][at:at + length] = True
    if keep_first:
        for (n, at), *more in places.values():
            if more:
                remove[n][at:at + length] = False
    return [bytes(np.frombuffer(text, np.uint8)[~gone]) for text, gone in zip(texts, remove, strict=True)]


def corpus():
    """Made-up texts that share passages, repeat themselves or hold one letter only."""
    rng = np.random.default_rng(2)
    words = [f"{w}é " for w in "abcdefgh"] + ["xy ", "\n"]
    passages = ["".join(rng.choice(words, size=n)) for n in (12, 20, 40)]
    texts = ["".join(rng.choice([*words, *passages], size=rng.integers(0, 25))) for _ in range(60)]
    return [*texts, "a" * 90, "b" * 25, "b" * 24, passages[2] * 4, texts[5], ""]


@pytest.mark.parametrize("keep_first", [False, True])
@pytest.mark.parametrize("crowded", [10**9, 0])
def test_removed_bytes_match_brute_force(spark, keep_first, crowded):
    texts = corpus()
    docs = spark.createDataFrame([(n, t, "x") for n, t in enumerate(texts)], DOC)
    found = repeats.remove_repeats(docs, 24, keep_first, anchor=6, crowded=crowded).collect()
    rows = {r["doc_id"]: r for r in found}
    expected = brute([t.encode() for t in texts], 24, keep_first)
    assert len(found) == len(texts) and [bytes(rows[n]["kept"]) for n in range(len(texts))] == expected
    for n, text in enumerate(texts):
        assert rows[n]["n_bytes"] == len(text.encode()) == len(expected[n]) + sum(s["size"] for s in rows[n]["spans"])


def test_odd_rows(spark):
    long = "".join(map(str, range(400)))
    rows = [(None, long, "x"), (1, None, "x"), (2, "", None), (3, "short", "x"), (3, "short", "x"), (4, long + "tail", "x"), (5, long[::-1], "x"), (5, long[::-1], "x")]
    found = repeats.remove_repeats(spark.createDataFrame(rows, DOC), keep_first=False).collect()
    assert Counter((r["doc_id"], bytes(r["kept"])) for r in found) == Counter(
        {(None, b""): 1, (1, b""): 1, (2, b""): 1, (3, b"short"): 2, (4, b"tail"): 1, (5, b""): 2})
    kept = repeats.remove_repeats(spark.createDataFrame(rows, DOC)).collect()
    assert {(r["doc_id"], bytes(r["kept"])) for r in kept if r["doc_id"] in (None, 4)} == {(None, long.encode()), (4, b"tail")}
    assert repeats.remove_repeats(spark.createDataFrame([], DOC)).count() == 0


def test_pieces_of_a_very_long_text_lose_no_window(spark, monkeypatch):
    rng = np.random.default_rng(9)
    text = bytes(rng.integers(97, 123, 5000, dtype=np.uint8))
    whole = list(repeats.cut(text, 400, 128, 273))
    monkeypatch.setattr(repeats, "PIECE", 700)
    pieces = list(repeats.cut(text, 400, 128, 273))
    for runs in (whole, pieces):
        assert sum(size for _, size, _, _ in runs) == 4601
    assert {core for _, _, core, _ in whole} == {core for _, _, core, _ in pieces}


def test_ranks_follow_suffix_order():
    data = b"banana bandana banana band"
    ranks = repeats.prefix_ranks(np.frombuffer(data, np.uint8), 11)
    prefixes = [data[n:n + 11].ljust(11, b"\0") for n in range(len(data))]
    assert [sorted(set(prefixes)).index(p) + 1 for p in prefixes] == ranks.tolist()
