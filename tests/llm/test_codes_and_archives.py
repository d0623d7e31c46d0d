"""Integer coding, suffix sorting, token encoding, archives and vectors."""

from __future__ import annotations

import base64
import hashlib
import os
import random
from collections import Counter, defaultdict

import numpy as np
import pytest
from tokenizers import Tokenizer

from vendra.llm import induced, pivots, simple8b, warc
from vendra.llm.components import components
from vendra.llm.staging import staging_path
from vendra.llm.tokens import WordEncoder, encoder


def test_simple8b_round_trip():
    rand = np.random.default_rng(1)
    for size in [*range(0, 70), 3000]:
        for top in (1, 9, 50_000, 2**60 - 1, 2**64 - 1):
            values = rand.integers(0, top, size, np.uint64, endpoint=True)
            values[rand.random(size) < 0.5] = rand.integers(0, 3)
            assert (simple8b.decode(*simple8b.encode(values)) == values).all()


def test_suffix_order_and_repeats(monkeypatch):
    rand = random.Random(3)
    for _ in range(200):
        text = "".join(rand.choice(rand.choice(["ab", "abcdef ", "a"])) for _ in range(rand.randint(1, 150))).encode()
        text += text[:rand.randint(0, len(text))]
        symbols, length = np.frombuffer(text, np.uint8), rand.randint(1, 12)
        monkeypatch.setattr(induced, "CHUNK", rand.choice([4, 1 << 16]))
        memory = rand.choice([3, 20, 10_000])  # small ones spill to files and recurse
        assert induced.suffix_order(symbols, 256, memory).tolist() == sorted(range(len(text)), key=lambda i: text[i:])
        counts = Counter(text[i:i + length] for i in range(len(text) - length + 1))
        want = [i + length <= len(text) and counts[text[i:i + length]] > 1 for i in range(len(text))]
        assert induced.repeated_starts(symbols, length, memory).tolist() == want


@pytest.mark.parametrize("name", ["word_bpe_49k.json", "byte_bpe_50k.json"])
def test_cached_encoding_equals_the_tokenizer(name):
    path = os.path.join(os.environ["TOKENIZER_DIR"], name)
    plain, rand = Tokenizer.from_file(path), random.Random(1)
    plain.encode_special_tokens = True
    parts = ["a", "B", "é", "é", " ", "  ", "\n", "\t", "　", ".", "!!", "'s", "'", "23", "ß", "Σ", "İ", "\x1c",
             "\x85", "<", "中", "😀", "don't", "<|endoftext|>", "\0"]
    for _ in range(3000):
        text = "".join(rand.choice(parts) for _ in range(rand.randint(0, 25)))
        assert np.frombuffer(encoder(path).encode(text), np.uint32).tolist() == plain.encode(text, add_special_tokens=False).ids, text


def test_words_beside_line_breaks_are_encoded_once(monkeypatch):
    words = WordEncoder(os.path.join(os.environ["TOKENIZER_DIR"], "word_bpe_49k.json"))
    whole, encoded = words.pieces.whole, []
    monkeypatch.setattr(words.pieces, "whole", lambda text: encoded.append(text) or whole(text))
    words.encode("First line.\nSecond line\nThird line.\nFirst")
    assert sorted(encoded) == ["\n", "."]


def test_components(spark):
    rand = random.Random(4)
    links = [(i, i + 1) for i in range(200)] + [(1000, i) for i in range(1001, 1300)] + [(5000, 5000)]
    rand.shuffle(links)
    rows = components(spark.createDataFrame(links, "a long, b long")).collect()
    assert {r.id: r.component for r in rows} == {i: 0 for i in range(201)} | {i: 1000 for i in range(1000, 1300)}
    assert len(rows) == 501


def test_archives_round_trip(spark):
    # A made-up record inside payloads, which a reader must not take for a real one.
    record = ("WARC/1.1\r\nWARC-Type: response\r\nWARC-Record-ID: <urn:page:77>\r\nContent-Length: 26\r\n\r\n"
              "HTTP/1.1 200 OK\r\n\r\nhello\r\n\r\n")
    pages = [(1, "u", "a" + record), (2, "u", record * 2 + "x"), (3, None, None), (4, "é u", ""), (5, "u", "WARC/1.0"),
             (6, "u", "WARC/1." * 5), (7, "u", record * 3), (8, "u", record * 3), (9, "u", "é中\r\n\r\nx"), (10, "u", record * 40)]
    pages += [(i, "u", "z" * (i % 50)) for i in range(11, 300)]
    path = staging_path(spark)
    warc.write_pages(spark.createDataFrame(pages, "page_id long, url string, html string").repartition(2), path,
                     "2025-01-31T00:00:00Z", least_revisit_bytes=2)
    groups = defaultdict(list)
    for key, _, html in pages:
        groups[(html or "").encode()].append(key)
    want = set()
    for payload, keys in groups.items():
        digest = base64.b32encode(hashlib.sha1(payload).digest()).decode()
        for key in keys:
            first = key == max(keys) or len(payload) < 2
            want.add((key, len(payload), digest, "response" if first else "revisit", None if first else max(keys)))
    rows = warc.read_records(spark, path).collect()
    assert len(rows) == len(pages) and {tuple(r) for r in rows} == want
    path = staging_path(spark)
    warc.write_pages(spark.createDataFrame([], "page_id long, url string, html string"), path, "2025-01-31T00:00:00Z")
    assert warc.read_records(spark, path).count() == 0


def test_vector_links_match_brute_force(spark, monkeypatch):
    rand = np.random.default_rng(2)
    centres = rand.normal(size=(40, 16))
    vectors = np.vstack([c + rand.normal(scale=0.06, size=(n, 16)) for c, n in zip(centres, [300, *[12] * 39])])
    rows = [(i, v.tolist(), 1) for i, v in enumerate(vectors)]
    odd = [None, [], [0.0] * 16, [float("nan")] * 16, [None] * 16, [float("inf")] + [1.0] * 15, [1.0] * 3]
    rows += [(10_000 + i, v, None) for i, v in enumerate(odd)]
    monkeypatch.setattr(pivots, "BLOCK", 64)  # the large group takes several blocks
    got = {r.vec_id: r for r in pivots.near_duplicates(
        spark.createDataFrame(rows, "vec_id long, embedding array<double>, links int")).collect()}
    assert len(got) == len(rows)
    unit = vectors / np.linalg.norm(vectors, axis=1, keepdims=True)
    linked = unit @ unit.T >= 0.95
    np.fill_diagonal(linked, False)
    found = np.array([got[i].n_links for i in range(len(vectors))])
    assert (found <= linked.sum(1)).all() and found.sum() >= 0.9 * linked.sum()
    assert all(got[i].kept and not got[i].n_links for i in range(10_000, 10_000 + len(odd)))
    assert all(got[i].kept == (got[i].component_id == i) for i in got)
    assert pivots.near_duplicates(spark.createDataFrame([], "vec_id long, embedding array<float>")).count() == 0


@pytest.mark.parametrize("typical", [0.8, 0.87, 0.92, 0.97])
def test_vectors_in_a_narrow_cone_are_linked(spark, typical):
    rand = np.random.default_rng(6)
    apart = rand.normal(size=(1500, 64)) / 8
    apart[:, 0] = 0
    vectors = np.sqrt(1 - typical) * apart + np.sqrt(typical) * np.eye(64)[0]
    vectors = np.vstack([vectors, vectors[:700] + rand.normal(scale=0.03, size=(700, 64))])
    unit = vectors / np.linalg.norm(vectors, axis=1, keepdims=True)
    linked = unit @ unit.T >= 0.95
    np.fill_diagonal(linked, False)
    rows = pivots.near_duplicates(spark.createDataFrame(
        [(i, v.tolist()) for i, v in enumerate(vectors)], "vec_id long, embedding array<double>")).collect()
    found = np.array([r.n_links for r in sorted(rows, key=lambda r: r.vec_id)])
    assert (found <= linked.sum(1)).all() and found.sum() >= 0.95 * linked.sum() > 0


@pytest.mark.parametrize("n", [2, 700])
def test_equal_vectors_are_linked(spark, n):
    rows = pivots.near_duplicates(spark.createDataFrame(
        [(i, [1.0, 2.0, 3.0]) for i in range(n)], "vec_id long, embedding array<double>")).collect()
    assert {(r.vec_id, r.n_links, r.component_id, r.kept) for r in rows} == {(i, n - 1, 0, i == 0) for i in range(n)}


def test_payloads_with_records_inside_survive_other_file_splits(spark, monkeypatch):
    inner = "WARC/1.1\r\nWARC-Type: response\r\nContent-Length: 3\r\n\r\nabc\r\n\r\n"
    pages = [(i, "u", f"page {i} {inner * (i % 4)} and WARC/1. again {'x' * (i % 97)}") for i in range(3000)]
    path = staging_path(spark)
    warc.write_pages(spark.createDataFrame(pages, "page_id long, url string, html string").repartition(3), path, "2025-01-31T00:00:00Z")
    reachable = warc._reachable

    def resized(runs):  # stands between the two readings of the files
        spark.conf.set("spark.sql.files.minPartitionNum", "23")
        return reachable(runs)
    monkeypatch.setattr(warc, "_reachable", resized)
    spark.conf.set("spark.sql.files.openCostInBytes", "1k")
    try:
        rows = warc.read_records(spark, path).collect()
    finally:
        for name in ("minPartitionNum", "openCostInBytes"):
            spark.conf.unset(f"spark.sql.files.{name}")
    expected = [(i, len(html), base64.b32encode(hashlib.sha1(html.encode()).digest()).decode()) for i, _, html in pages]
    assert sorted((r.id, r.payload_bytes, r.payload_digest) for r in rows) == expected


def test_pages_without_a_key_are_read_back(spark):
    pages = [(None, "u", "first"), (None, "u", "second"), (None, None, None), (1, "u", "first"), (None, "u", "second")]
    path = staging_path(spark)
    warc.write_pages(spark.createDataFrame(pages, "page_id long, url string, html string"), path, "2025-01-31T00:00:00Z")
    rows = warc.read_records(spark, path).collect()
    assert sorted(((r.id, r.payload_bytes, r.record_type, r.refers_to) for r in rows), key=str) == sorted(
        [(None, 5, "revisit", 1), (None, 6, "response", None), (None, 0, "response", None), (1, 5, "response", None),
         (None, 6, "response", None)], key=str)
