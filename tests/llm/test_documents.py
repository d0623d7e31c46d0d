"""Document operators against brute force, on small tables made for the tests."""

from __future__ import annotations

import hashlib
import math
import os
import random
import re
import zlib
from collections import Counter, defaultdict

import numpy as np
import pytest
import xxhash
from tokenizers import Tokenizer

from vendra.llm import anchors, idfiles, jobs, mixing, packing, quality, repeats, scoring, sharding, simhash
from vendra.llm.staging import staged, staging_path

WORD = re.compile(r"[^\x20\x09-\x0D]+")
SCHEMA = "doc_id long, text string, lang string, source string, _row int, key string, size string"


def made_up_texts() -> list[str | None]:
    """Random words, with copies, shared passages, repeated lines and odd white space."""
    rand = random.Random(5)
    words = ["".join(rand.choice("abcdeéß") for _ in range(rand.randint(1, 7))) for _ in range(400)]
    passage = " ".join(rand.choice(words) for _ in range(60))
    texts: list[str | None] = [None, "", "  \n\t ", "one", "A a,  b\n\nb\x0b c.", "# $ % & *" * 20, "x y z w v " * 9]
    for i in range(60):
        text = " ".join(rand.choice(words) for _ in range(rand.randint(5, 150)))
        texts.append(text + (" " + passage if i % 3 == 0 else "") + ("\nline of text" * 4 if i % 7 == 0 else ""))
    long_text = " ".join(rand.choice(words) for _ in range(9000))
    return [*texts, long_text, texts[10], texts[10], texts[11] + " end", texts[12].upper(), long_text + " more"]


@pytest.fixture(scope="module")
def docs(spark):
    rows = [(i, t, [None, "en", "fr"][i % 3], [None, "a", "b", "B"][i % 4], i, "k", "s")
            for i, t in enumerate(made_up_texts())]
    return staged(spark.createDataFrame([*rows, rows[20]], SCHEMA).repartition(3))


@pytest.fixture(scope="module")
def texts(docs):
    return {r.doc_id: r.text or "" for r in docs.collect()}


@pytest.fixture(scope="module")
def empty(spark):
    return staged(spark.createDataFrame([], SCHEMA))


def test_measures(docs, texts):
    for row in quality.with_measures(docs).collect():
        text = texts[row.doc_id]
        found, windows, inside = WORD.findall(text), defaultdict(list), set()
        for i in range(len(found) - 4):
            windows[tuple(found[i:i + 5])].append(i)
        for places in windows.values():
            if len(places) > 1:
                inside.update(p + k for p in places for k in range(5))
        lines = [x for x in text.split("\n") if WORD.search(x)]
        assert tuple(row[m] for m in quality.MEASURES) == (
            len(found), sum(map(len, found)), sum(c in quality.SYMBOLS for c in text), len(lines) - len(set(lines)), len(inside))
        assert row.key == "k"


def test_quality_verdicts(docs, empty):
    measured = staged(quality.with_measures(docs))
    rows = quality.with_verdicts(measured, quality.group_limits(measured)).collect()
    assert len(rows) == docs.count()
    for row in rows:
        assert row.base_failed == (row.n_words < 10 or 100 * row.n_repeat_words > 20 * row.n_words)
        assert not (row.kept and row.base_failed)
    assert not next(r.kept for r in rows if r.doc_id == 5)
    assert sum(r.kept for r in rows) > 50
    none = staged(quality.with_measures(empty))
    assert quality.with_verdicts(none, quality.group_limits(none)).count() == 0


def test_limits_follow_each_group(spark):
    """Against exact quantiles; made-up measures, with many symbols by nature in one source."""
    rand = random.Random(3)
    rows = []
    for source, usual in (("news", 10), ("code", 150), (None, 40)):
        for i in range(400):
            symbols = 0 if i % 4 == 0 else 5 * usual if i % 40 == 1 else max(1, round(rand.gauss(usual, usual / 10)))
            rows.append((len(rows), "en", source, 200, 1000 + rand.randint(-99, 99), symbols, 0, 0, 20))
    names = "id long, lang string, source string, n_words long, word_chars long, n_symbols long, n_dup_lines long, n_repeat_words long, n_lines long"
    measured = spark.createDataFrame(rows, names)
    limits = {r._k1.v: r.symbol_ratio_high for r in quality.group_limits(measured, wider_rows=0).collect()}
    verdicts = {r.id: r.kept for r in quality.with_verdicts(measured, quality.group_limits(measured, wider_rows=0)).collect()}
    for source in ("news", "code", None):
        ratios = {r[0]: r[5] / r[4] for r in rows if r[2] == source}
        shown = sorted(x for x in ratios.values() if x)
        outer, inner = (shown[math.ceil(q * len(shown)) - 1] for q in (0.05, 0.25))
        assert limits[source] == pytest.approx(inner + quality.REACH * max(inner - outer, 0.05 * inner))
        for i, ratio in ratios.items():
            assert verdicts[i] == (ratio <= limits[source])
        assert sum(not verdicts[i] for i in ratios) == 10
    assert limits["news"] < limits[None] < limits["code"]


def test_limits_change_smoothly_as_a_source_grows(spark):
    def highest(n):
        rows = spark.range(1000 + n).selectExpr(
            "'en' AS lang", f"if(id < {n}, 'code', 'news') AS source", "100L AS n_words", f"if(id < {n}, 1200L, 500L) AS word_chars",
            "0L AS n_symbols", "0L AS n_dup_lines", "0L AS n_repeat_words", "1L AS n_lines")
        return next(r.word_length_high for r in quality.group_limits(rows).collect() if r._k1.v == "code")
    below, above, large = map(highest, (99, 100, 900))
    assert below < above < below + 0.1 and above < large


def smallest_capacity(sizes: list[int], shards: int) -> int:
    def fits(capacity):
        used, left = 1, capacity
        for size in sizes:
            if size > left:
                used, left = used + 1, capacity
            left -= size
        return used <= shards
    return next(c for c in range(max(sizes), sum(sizes) + 1) if fits(c))


def test_sharding_finds_the_smallest_largest_shard(docs, texts, empty):
    rows = sharding.shard_by_bytes(docs, 4).collect()
    groups, slots, totals = defaultdict(set), defaultdict(list), Counter()
    for row in rows:
        assert (row.size, row.text_crc32) == (len(texts[row.doc_id].encode()) + 1, zlib.crc32(texts[row.doc_id].encode()))
        groups[texts[row.doc_id]].add(row.shard)
        slots[row.shard].append(row.slot)
        totals[row.shard] += row["size"]
    assert all(len(s) == 1 for s in groups.values())
    assert all(sorted(s) == list(range(len(s))) for s in slots.values())
    sizes = Counter()
    for row in rows:
        digest = xxhash.xxh64_intdigest(texts[row.doc_id].encode(), 42)
        sizes[digest - (1 << 64 if digest >> 63 else 0)] += row["size"]
    assert max(totals.values()) == smallest_capacity([sizes[k] for k in sorted(sizes)], 4)
    assert sharding.shard_by_bytes(empty, 4).count() == 0


def test_source_targets_share_out_the_excess(spark):
    sizes = {"B": 10, "a": 1000, "b": 500, None: 2000}
    frame = spark.createDataFrame(list(sizes.items()), "source string, source_size long")
    got = {r.source: r.target for r in mixing.source_targets(frame, [5, 2, 1]).collect()}
    weights = dict(zip(["B", "a", "b", None], [5, 2, 1, 5]))
    capped: dict = {}
    while True:
        left, total = sum(sizes.values()) - sum(capped.values()), sum(w for s, w in weights.items() if s not in capped)
        want = {s: left * w / total for s, w in weights.items() if s not in capped}
        above = {s: 3.0 * sizes[s] for s, t in want.items() if t > 3 * sizes[s]}
        if not above:
            break
        capped |= above
    assert got == pytest.approx({**want, **capped})


def test_mix_comes_near_its_targets(spark, docs, empty):
    rows = spark.range(4000).selectExpr(
        "id AS doc_id", "repeat('w ', int(1 + id % 50)) AS text", "element_at(array('a','b',null), int(id % 3) + 1) AS source", "id AS size")
    taken = Counter(r.source for r in mixing.mixed(rows, [5, 2, 1]).collect() for _ in r.text.split())
    sizes = Counter(r.source for r in rows.collect() for _ in r.text.split())
    for source, weight in (("a", 5), ("b", 2), (None, 1)):
        assert taken[source] == pytest.approx(sum(sizes.values()) * weight / 8, rel=0.02)
    first, second = (sorted(r.doc_id for r in mixing.mixed(docs, [5, 2, 1]).collect()) for _ in range(2))
    assert first == second
    assert max(Counter(first).values()) <= 6  # one row is there twice
    assert mixing.mixed(docs, [1]).columns == docs.columns
    assert mixing.mixed(empty, [5, 2]).count() == 0


def test_simhash_groups(docs, texts, empty):
    def fingerprint(text):
        found = WORD.findall(re.sub("[A-Z]", lambda m: m[0].lower(), text))
        parts = [" ".join(found[i:i + 3]) for i in range(max(1, len(found) - 2))] if found else []
        hashes = [xxhash.xxh64_intdigest(p.encode(), 42) for p in parts]
        return sum(1 << b for b in range(64) if 2 * sum(h >> b & 1 for h in hashes) > len(hashes))
    prints = {i: fingerprint(t) for i, t in texts.items()}
    group = {i: i for i in texts}
    for _ in texts:
        group = {i: min(group[j] for j in texts if (prints[i] ^ prints[j]).bit_count() <= 2) for i in texts}
    rows = simhash.near_duplicates(docs).collect()
    assert len(rows) == docs.count()
    assert {r.doc_id: (r.fingerprint, r.component_id) for r in rows} == {i: (f"{prints[i]:016x}", group[i]) for i in texts}
    assert simhash.near_duplicates(empty).count() == 0


def test_close_prints_connect_a_large_group(spark):
    values = [0] + [(1 << a) | (1 << b) for a in range(0, 62, 3) for b in range(a + 1, 62, 5)] + [(1 << 62) - 1]
    rows = simhash.close_prints(spark.createDataFrame([(v,) for v in values], "print long")).collect()
    assert all((r.a ^ r.b).bit_count() <= 2 for r in rows)
    group = {v: v for v in values}
    for _ in range(len(values)):
        for r in rows:
            group[r.a] = group[r.b] = min(group[r.a], group[r.b])
    assert set(group.values()) == {0, (1 << 62) - 1}


@pytest.mark.parametrize("most_runs", [repeats.MOST_RUNS, 1])
def test_repeats_are_removed(docs, texts, empty, most_runs):
    length = 100
    starts = Counter(t[i:i + length] for r in docs.collect() for t in [(r.text or "").encode()] for i in range(len(t) - length + 1))
    rows = repeats.without_repeats(docs, length, most_runs=most_runs).collect()
    assert len(rows) == docs.count() and any(r.n_removed for r in rows)
    for row in rows:
        text = texts[row.doc_id].encode()
        gone = np.zeros(len(text), bool)
        for i in range(len(text) - length + 1):
            if starts[text[i:i + length]] > 1:
                gone[i:i + length] = True
        kept = np.frombuffer(text, np.uint8)[~gone].tobytes()
        assert (bytes(row.kept), row.n_bytes, row.n_removed) == (kept, len(text), int(gone.sum()))
        assert len(row.spans or ()) == int((np.diff(np.concatenate(([0], gone.astype(int)))) == 1).sum())
    assert repeats.without_repeats(empty).count() == 0


@pytest.mark.parametrize("frequent", [scoring.FREQUENT, 100])
def test_language_scores(docs, texts, empty, monkeypatch, frequent):
    monkeypatch.setattr(scoring, "FREQUENT", frequent)
    rows = docs.dropDuplicates(["doc_id"])
    found = {i: [w.lower() for w in WORD.findall(t)] for i, t in texts.items()}
    counts = Counter(tuple(w[i - n + 1:i + 1]) for w in found.values() for n in (1, 2, 3) for i in range(n - 1, len(w)))
    total = sum(map(len, found.values()))

    def score(words, i, n):
        gram = tuple(words[i - n + 1:i + 1])
        if n == 1:
            return (counts[gram] - 1 or 0.5) / (total - 1)
        if n > i + 1:
            return score(words, i, n - 1)
        return (counts[gram] - 1) / (counts[gram[:-1]] - 1) if counts[gram] > 1 else 0.4 * score(words, i, n - 1)
    for row in scoring.scores(rows, 3).collect():
        words = found[row.doc_id]
        assert row.n_words == len(words)
        assert row.log_score == pytest.approx(sum(math.log(score(words, i, 3)) for i in range(len(words))))
    assert scoring.scores(empty).count() == 0


def test_a_chunk_asks_once_for_each_n_gram(spark):
    rows = spark.createDataFrame([(i, [7] * 50) for i in range(20)], "key long, words array<long>").coalesce(1)
    chunks = staged(scoring._chunks(rows, 1000))
    answers = [r for i in range(scoring.SLICES) for r in scoring._counts(chunks, 3, i, 3).collect()]
    assert sorted(total for r in answers for total in r.totals) == [960, 980, 1000]


def test_scrambled_common_pairs_score_lower(spark, tmp_path):
    texts = ["p m q"] * 20 + ["r m s"] * 20 + ["p m s"]
    spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string").write.parquet(str(tmp_path / "documents.parquet"))
    scores = {r.doc_id: r.log_score for r in jobs.language_scores(spark, str(tmp_path)).collect()}
    assert scores[0] - scores[40] > 1


@pytest.fixture(scope="module")
def tokenizer():
    return os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.json")


def plain_ids(path: str, text: str) -> np.ndarray:
    plain = Tokenizer.from_file(path)
    return np.array([*plain.encode(text, add_special_tokens=False).ids, 1], "<u4")


def test_id_files_round_trip(spark, docs, texts, empty, tokenizer):
    path = staging_path(spark)
    idfiles.write_ids(docs, path, tokenizer, 1)
    rows = sorted(idfiles.read_ids(spark, path).collect(), key=lambda r: r.start)
    assert [r.key for r in rows] == sorted(r.doc_id for r in docs.collect())
    at = 0
    for row in rows:
        ids = plain_ids(tokenizer, texts[row.key])
        assert (row.start, row.n_tokens, bytes(row.ids)) == (at, len(ids), ids.tobytes())
        at += len(ids)
    path = staging_path(spark)
    idfiles.write_ids(empty, path, tokenizer, 1)
    assert idfiles.read_ids(spark, path).count() == 0


def test_packing_keeps_every_id_once(docs, texts, empty, tokenizer):
    rows = packing.pack(docs.dropDuplicates(["doc_id"]), tokenizer, 1, 128).collect()
    pieces, sequences = defaultdict(list), defaultdict(list)
    for row in rows:
        pieces[row.doc_id].append((row.start, bytes(row.ids)))
        sequences[row.sequence_id].append((row.offset, row.length, row.padded_length))
    for key, text in texts.items():
        ids = plain_ids(tokenizer, text)
        assert b"".join(x for _, x in sorted(pieces[key])) == ids.tobytes()
        assert [s for s, _ in sorted(pieces[key])] == np.cumsum([0, *(len(x) // 4 for _, x in sorted(pieces[key]))]).tolist()[:-1]
    padding = 0
    for parts in sequences.values():
        at = 0
        for offset, length, padded in sorted(parts):
            assert offset == at
            at += length
        assert at <= padded <= 128 and padded.bit_count() == 1
        padding += padded - at
    assert padding < 0.05 * sum(r.length for r in rows)
    assert packing.pack(empty, tokenizer, 1).count() == 0


def test_best_cuts_cost_least():
    rand = random.Random(2)
    for _ in range(50):
        points = np.cumsum([rand.randint(1, 6) for _ in range(12)])
        penalties = np.array([rand.choice([0.0, 1.0, 5.0]) for _ in points])
        best = {0: 0.0}
        for p, c in zip(points.tolist(), penalties.tolist()):
            best[p] = c + min(v + 10 - (p - q) for q, v in best.items() if p - q <= 10)
        cuts = packing.best_cuts(points, penalties, 10)
        cost = sum(10 - (b - a) + penalties[points.tolist().index(b)] for a, b in zip([0, *cuts], cuts))
        assert cost == pytest.approx(best[int(points[-1])])


def test_long_texts_keep_their_anchors(texts):
    text = max(texts.values(), key=len).encode()
    whole, parts = ({int(w): int(a) for first, last, a in zip(*anchors.window_runs(text, 100, most)[:3])
                     for w in range(first, last + 1)} for most in (1 << 20, 700))
    assert whole == parts and len(whole) == len(text) - 99


def test_kept_digest_is_of_whole_text(docs, texts):
    row = next(r for r in repeats.without_repeats(docs, 200).collect() if r.doc_id == 3)
    assert hashlib.sha256(bytes(row.kept)).digest() == hashlib.sha256(texts[3].encode()).digest()
