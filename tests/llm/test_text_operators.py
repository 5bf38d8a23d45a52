"""Corpus operators on small rows: brute force, round trips and odd input."""

import hashlib
import os
import re
from collections import Counter
from itertools import product

import numpy as np
import pytest
from pyspark.sql import functions as F

from weekcast.llm import archive, importance, licences, mixing, pieces, quality_rules, records, toxicity

DOC = "doc_id long, text string, lang string, source string, n_words string"
#: Made-up rows: null and empty texts, a repeated row, a null id, and a column named like a result.
ODD = [(1, None, None, None, "x"), (2, "", "en", "a", "x"), (3, "one two", "en", "a", "x"), (3, "one two", "en", "a", "x"),
       (None, "a b c d e f", "xx", None, "x"), (4, "the cat and the dog\n" * 400, "en", "b", "x")]


@pytest.fixture(scope="module")
def odd(spark):
    return spark.createDataFrame(ODD, DOC)


@pytest.fixture(scope="module")
def empty(spark):
    return spark.createDataFrame([], DOC)


def labels(spark, rows):
    return spark.createDataFrame(rows, "doc_id long, quality int, toxic int")


def test_archive_gives_back_exact_records(spark, tmp_path):
    rows = [(5, "u5", "<p>é</p>"), (2, "u\r\n2", "<p>é</p>"), (7, None, None), (8, "u8", ""), (9, "u9", "x\r\n\r\n\r\n\r\ny"), (2, "u\r\n2", "<p>é</p>")]
    archive.write_archive(spark.createDataFrame(rows, "page_id long, url string, html string"), f"file://{tmp_path}/a")
    assert spark.read.parquet(f"file://{tmp_path}/a/payloads").count() == 3
    found = archive.restore(spark, f"file://{tmp_path}/a").collect()
    assert Counter((r["page_id"], r["record_type"], r["refers_to"]) for r in found) == Counter(
        {(2, "response", None): 2, (5, "revisit", 2): 1, (7, "response", None): 1, (8, "revisit", 7): 1, (9, "response", None): 1})
    for r in found:
        head, _, rest = bytes(r["record"]).partition(b"\r\n\r\n")
        length = int(re.search(rb"Content-Length: (\d+)", head)[1])
        assert rest[length:] == b"\r\n\r\n" and r["stated_digest"] == r["payload_digest"]
        assert rest[:length].partition(b"\r\n\r\n")[2] == (dict((a, c) for a, _, c in rows)[r["page_id"]] or "").encode()


def brute_measures(text):
    words = re.findall(r"[^\x20\x09-\x0D]+", text or "")
    windows = [tuple(words[n:n + 8]) for n in range(len(words) - 7)]
    seen = Counter(windows)
    covered = {n + k for n, w in enumerate(windows) if seen[w] > 1 for k in range(8)}
    lines = [x for x in (text or "").split("\n") if re.search(r"[^\x20\x09-\x0D]", x)]
    return (len(words), sum(map(len, words)), len(re.findall(r"[#*$%&|<>]", text or "")), len(lines) - len(set(lines)), len(covered))


def test_quality_measures_match_brute_force(spark, odd, empty):
    rng = np.random.default_rng(3)
    texts = ["".join(rng.choice(["a ", "b ", "é|", "\n", "\t", "C# "], size=n)) for n in rng.integers(0, 80, 60)]
    docs = odd.unionByName(spark.createDataFrame([(n + 10, t, "en", "s", "x") for n, t in enumerate(texts)], DOC))
    names = ["n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words"]
    for r in quality_rules.assess(docs, ["text"]).collect():
        assert tuple(r[n] for n in names) == brute_measures(r["doc"]["text"])
        assert r["kept"] in (True, False) and not (r["kept"] and r["base_failed"])
    assert quality_rules.keep_good(docs).columns == docs.columns
    assert quality_rules.keep_good(empty).count() == 0


def test_marginals_match_enumeration():
    odds, carry = np.array([0.2, 3.0, 0.5, 2.0, 0.1, 4.0, 1e9]), np.array([[1.0, 0.5], [0.7, 2.0]])
    found, pairs = toxicity.chain_marginals(odds, carry, np.array([0, 5, 5, 6, 7]))
    for start, end in ((0, 5), (5, 6), (6, 7)):
        total, ones, both = 0.0, np.zeros(end - start), np.zeros(end - start)
        for states in product((0, 1), repeat=end - start):
            weight = np.prod([odds[start + n] ** s for n, s in enumerate(states)])
            weight *= np.prod([carry[a, b] for a, b in zip(states, states[1:])])
            total, ones = total + weight, ones + weight * np.array(states)
            both += weight * np.array([0, *(a * b for a, b in zip(states, states[1:]))])
        assert np.allclose(found[start:end], ones / total) and np.allclose(pairs[start:end], both / total)


def test_marginals_of_a_very_long_text_match_step_by_step_passes():
    rng = np.random.default_rng(5)
    odds, carry = np.exp(rng.normal(0, 6, 30_011)), np.array([[1.0, 0.2], [0.3, 5.0]])
    forward, backward = [np.array([1.0, odds[0]])], [np.ones(2)]
    for x in odds[1:]:
        forward.append(forward[-1] / forward[-1].sum() @ carry * [1.0, x])
    for x in odds[:0:-1]:
        backward.append(carry @ (backward[-1] / backward[-1].sum() * [1.0, x]))
    both = np.array(forward) * np.array(backward[::-1])
    found, pairs = toxicity.chain_marginals(odds, carry, np.array([len(odds)]))
    assert np.allclose(found, both[:, 1] / both.sum(axis=1)) and (pairs[1:] <= np.minimum(found[1:], found[:-1]) + 1e-9).all()


def test_few_short_texts_teach_offending_words():
    # Made-up insults; 35 words in all.
    field = toxicity.fit(["calm gardens grow"] * 5 + ["you zonker", "zonker there", "what a zonker", "old zonker", "a zonker"] * 2,
                         np.arange(15) >= 5)
    assert [chances.round().tolist() for chances in field.marginals(["zonker", "calm gardens", "", "my zonker"])] == [[1], [0, 0], [], [0, 1]]


def test_toxic_words_are_found_with_their_place(spark, odd, empty):
    # Made-up insults stand for offending words.
    clean = [f"calm text number {n} about gardens" for n in range(60)]
    field = toxicity.fit([*clean, *[f"calm text {n} you zonker about" for n in range(20)]], np.arange(80) >= 60)
    docs = odd.select("doc_id", "text").unionByName(spark.createDataFrame([(99, "about Zonker gardens")], "doc_id long, text string"))
    rows = {r["doc_id"]: r for r in toxicity.score(docs, field).collect()}
    assert [(s["start"], s["end"]) for s in rows[99]["spans"]] == [(6, 12)] and rows[99]["score"] > 0.5
    assert rows[1]["score"] == rows[2]["score"] == 0 and rows[4]["score"] < 0.5
    assert toxicity.score(empty, toxicity.fit([], np.zeros(0, dtype=bool))).count() == 0


def test_mix_meets_targets(spark, odd, empty):
    rng = np.random.default_rng(1)
    rows = [(n, "w " * int(rng.integers(1, 50)), "en", "abc"[min(2, n % 7)], "x") for n in range(700)]
    docs = spark.createDataFrame(rows, DOC)
    first, again = (sorted(map(tuple, mixing.copies(docs).collect())) for _ in range(2))
    assert first == again
    sources = {r[1]: [r[4], r[5], 0] for r in first}
    for r in first:
        sources[r[1]][2] += r[2] * r[6]
        assert 0 <= r[6] <= 2
    total = sum(s[0] for s in sources.values())
    assert np.isclose(sum(s[1] for s in sources.values()), 1.5 * total)
    assert all(abs(taken - target) <= 100 for _, target, taken in sources.values())
    assert mixing.mix(odd).columns == odd.columns and mixing.copies(odd).count() == 5
    assert mixing.mix(empty).count() == 0


def test_records_round_trip(spark, odd, empty, tmp_path):
    # Check values that the checksum's definition publishes, between parts of other sizes.
    parts = [b"123456789", bytes(32), b"\xff" * 32, bytes(range(32)), b"abcd" * 5000, b"a"]
    assert records.crc32c(parts)[[0, 1, 2, 3, 5]].tolist() == [0xE3069283, 0x8A9136AA, 0x62A8AB43, 0x46DD794E, 0xC1D04330]
    framed = records.frame(parts)
    assert records.unframe(framed) == parts
    for damaged in (framed[4][:-1] + b"?", b"?" + framed[4][1:], framed[4][:-30], b""):
        with pytest.raises(ValueError):
            records.unframe([*framed, damaged])
    from tokenizers import Tokenizer
    path = os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.json")
    tokenizer = Tokenizer.from_file(path)
    records.write_records(odd, f"{tmp_path}/r", path, end_id=2)
    rows = sorted(records.read_records(spark, f"{tmp_path}/r").collect(), key=lambda r: r["start"])
    assert [r["doc_id"] for r in rows] == [None, 1, 2, 3, 3, 4]
    texts = {r[0]: r[1] or "" for r in ODD}
    assert [r["n_tokens"] for r in rows] == [len(tokenizer.encode(texts[r["doc_id"]]).ids) + 1 for r in rows]
    records.write_records(empty, f"{tmp_path}/e", path, end_id=2)
    assert records.read_records(spark, f"{tmp_path}/e").count() == 0


def test_chunks_encode_like_the_libraries():
    from sentencepiece import SentencePieceProcessor
    from tokenizers import Tokenizer
    folder = os.environ["TOKENIZER_DIR"]
    model, tokenizer = SentencePieceProcessor(model_file=pieces.default_model()), Tokenizer.from_file(f"{folder}/byte_bpe_50k.json")
    rng = np.random.default_rng(4)
    parts = [" ", "  ", "\t", "\n", "\x1c", "\xa0", "a", "The", "é", "!", "'s", "12", "▁", "<|endoftext|>", "ﬁ", "\x85", "\0", "😀"]
    texts = ["".join(rng.choice(parts, size=rng.integers(0, 9))) for _ in range(3000)]
    pairs = zip(texts, pieces.text_encoder(pieces.default_model())(texts), records.text_encoder(f"{folder}/byte_bpe_50k.json")[0](texts), strict=True)
    for text, by_piece, by_byte in pairs:
        assert np.frombuffer(by_piece, np.int32).tolist() == model.encode(text)
        assert np.frombuffer(by_byte, np.uint16).tolist() == tokenizer.encode(text).ids


def test_chunk_table_stays_under_its_bound():
    table = pieces.text_encoder(pieces.default_model())
    model = pieces.load_model(pieces.default_model())
    table.most_bytes, most = 200_000, 0
    rng = np.random.default_rng(8)
    for _ in range(30):
        # Long texts without blanks, and new short words in each round.
        texts = ["".join(chr(c) for c in rng.integers(0x4E00, 0x9000, 2000)) for _ in range(5)] + [" ".join(map(str, rng.integers(0, 10**9, 200)))]
        assert [np.frombuffer(ids, np.int32).tolist() for ids in table(texts)] == model.encode(texts)
        most = max(most, sum(table.ENTRY + len(k) + len(v) for k, v in table.known.items()))
        assert max(map(len, table.known)) <= table.longest
    assert most <= 400_000


def test_pieces_decode_to_the_text(odd, empty):
    tokens = pieces.tokenize(odd, pieces.default_model(), odd.columns)
    for r in tokens.select("doc.text", "ids", pieces.decode(F.col("ids"), pieces.default_model()).alias("back")).collect():
        assert r["back"] == (r["text"] or "")
    assert pieces.tokenize(empty, pieces.default_model(), ["doc_id"]).count() == 0


def test_resampling_prefers_good_text(spark, odd, empty):
    rows = [(n, "the cat sat on the mat " * 5 if n % 4 else "%% ## zz qq " * 5, "en", "s", "x") for n in range(100, 200)]
    docs = spark.createDataFrame(rows, DOC)
    marks = labels(spark, [(n, int(n % 4 > 0), 0) for n in range(100, 160)])
    kept = {r["doc_id"] for r in importance.keep_sampled(docs, marks).collect()}
    assert len(kept ^ {n for n in range(100, 200) if n % 4}) <= 3
    assert importance.keep_sampled(odd, labels(spark, [])).count() == len(ODD)
    assert importance.keep_sampled(empty, marks).columns == empty.columns


def test_licence_phrases_match_brute_force(spark, odd, empty):
    rng = np.random.default_rng(6)
    scanner = licences.Scanner(licences.PHRASES, licences.TEMPLATES, 4, 12, 0.6)
    words = ["gnu", "GENERAL", "public", "license", "cc", "by", "mit", "apache", "É"]
    for _ in range(500):
        text = " ".join([*rng.choice(words, size=6), rng.choice(list(licences.PHRASES)), *rng.choice(words, size=3)])
        split = licences.WORD.findall(licences.lower_ascii(text))
        starts = [n for p in licences.PHRASES for n in range(len(split)) if split[n:n + len(p.split())] == p.split()]
        found = scanner(text)
        assert (found["n_base"], found["first_word"], found["last_word"]) == (len(starts), min(starts), max(starts))
    for label, text in licences.TEMPLATES:
        assert label in scanner(f"before {text} after")["labels"].split(",")
    assert {r["n_base"] for r in licences.scan(odd).collect()} == {0} and licences.scan(empty).count() == 0


def test_each_template_gets_its_own_longest_runs():
    rng = np.random.default_rng(7)
    for _ in range(300):
        templates = [(str(n), " ".join(rng.choice(list("abc"), size=8))) for n in range(4)]
        scanner = licences.Scanner({}, templates, 3, 2, 0.6)
        text, runs = rng.choice(list("abc"), size=20).tolist(), []
        scanner._scan([scanner.vocabulary.get(w, -1) for w in text], 0, [], runs)
        expected = set()
        for number, (_, template) in enumerate(templates):
            words = template.split()
            for start, place in product(range(8), range(20)):
                size = next((k for k in range(20) if words[start + k:start + k + 1] != text[place + k:place + k + 1] or start + k == 8), 20)
                if size >= 3 and not (start and place and words[start - 1] == text[place - 1]):
                    expected.add((number, start, place, size))
        assert len(runs) == len(expected) and set(runs) == expected


def test_a_template_is_found_where_another_matches_one_word_more():
    templates = [("x", "alpha beta gamma delta epsilon zeta eta theta"), ("y", "one alpha beta gamma delta epsilon zeta two three four")]
    assert licences.Scanner({}, templates, 4, 12, 0.6)("one alpha beta gamma delta epsilon zeta")["labels"] == "x,y"


def test_any_part_of_a_licence_is_found_and_versions_must_match():
    scanner = licences.Scanner(licences.PHRASES, licences.TEMPLATES, 4, 12, 0.6)
    parts = {
        "mit-text": "The software is provided \"as is\", without warranty of any kind, express or implied, including but not "
                    "limited to the warranties of merchantability, fitness for a particular purpose and noninfringement.",
        "bsd-text": "In no event shall the regents or contributors be liable for any direct, indirect, incidental, special, "
                    "exemplary, or consequential damages (including, but not limited to, procurement of substitute goods or "
                    "services; loss of use, data, or profits; or business interruption) however caused and on any theory of liability",
        "mpl-text": "You may distribute Covered Software in Executable Form then: such Covered Software must also be made "
                    "available in Source Code Form, as described in Section 3.1, and You must inform recipients of the "
                    "Executable Form how they can obtain a copy of such Source Code Form by reasonable means in a timely manner",
        "zlib-text": "Altered source versions must be plainly marked as such, and must not be misrepresented as being the original software.",
    }
    for label, text in parts.items():
        found = scanner(f"before {text} after")
        assert label in found["labels"].split(",") and found["score"] >= 0.6, label
    for version in ("2", "3"):
        found = scanner(f"This tool is licensed under the GNU General Public License, version {version}.")
        assert found["labels"] == f"gpl,gpl-{version}"
    assert scanner("It is licensed under the GNU General Public License, version 1.")["labels"] == "gpl"


def test_archive_query_restores_records_and_wrong_headers_fail(spark, tmp_path):
    pages = spark.createDataFrame([(1, "u1", "<p>é</p>"), (2, "u2", "<p>é</p>")], "page_id long, url string, html string")
    pages.write.parquet(f"file://{tmp_path}/pages.parquet")
    digests = {r["page_id"]: r["record_digest"] for r in archive.archive_pages(spark, f"file://{tmp_path}").collect()}
    archive.write_archive(pages, f"file://{tmp_path}/a")
    records = {r["page_id"]: bytes(r["record"]) for r in archive.restore(spark, f"file://{tmp_path}/a").collect()}
    assert digests == {n: hashlib.sha256(record).hexdigest() for n, record in records.items()}
    # Deliberately wrong headers, made up for the test.
    for name, (pattern, wrong) in {"length": (r"Content-Length: \d+", "Content-Length: 7"), "digest": ("sha1:.", "sha1:1")}.items():
        folder = f"file://{tmp_path}/{name}"
        spark.read.parquet(f"file://{tmp_path}/a/payloads").write.parquet(f"{folder}/payloads")
        headers = spark.read.option("lineSep", archive.RECORD_GAP).text(f"file://{tmp_path}/a/headers")
        headers.select(F.regexp_replace("value", pattern, wrong)).write.option("lineSep", archive.RECORD_GAP).text(f"{folder}/headers")
        with pytest.raises(Exception, match="headers do not fit"):
            archive.restore(spark, folder).select("record").collect()
