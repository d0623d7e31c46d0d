"""Stages of the corpus pipeline on repeated rows, null ids and shared ids."""

from __future__ import annotations

import random
from collections import Counter

import pytest

import corpus_pipeline
from vendra.llm.staging import staged

SCHEMA = "doc_id long, text string, lang string, source string, n_chars long"


def made_up_text(seed: int) -> str:
    rand = random.Random(seed)
    return " ".join("".join(rand.choice("abcdefghij") for _ in range(rand.randint(3, 8))) for _ in range(80))


@pytest.fixture(scope="module")
def stored(spark):
    def store(rows):
        return staged(spark.createDataFrame([(i, t, "en", "a", len(t)) for i, t in rows], SCHEMA).repartition(3))
    return store


def after(spark, docs, *stages):
    for stage in stages:
        docs = staged(stage(spark, docs, ""))
    return sorted(((r.doc_id, r.text) for r in docs.collect()), key=str)


def test_one_row_of_each_text_is_left(spark, stored):
    a, b, c, d, e = map(made_up_text, range(5))
    docs = stored([(1, a), (1, a), (None, b), (None, b), (3, c), (None, c), (4, d), (4, e), (5, d)])
    left = after(spark, docs, corpus_pipeline.keep_good, corpus_pipeline.keep_one_of_near_copies, corpus_pipeline.cut_repeats)
    assert left == sorted([(1, a), (None, b), (3, c), (4, d), (4, e)], key=str)


def test_a_rejected_text_does_not_take_others_with_its_id(spark, stored):
    good, other = made_up_text(6), made_up_text(7)
    docs = stored([(1, good), (1, "too short"), (None, other), (None, "short too")])
    assert after(spark, docs, corpus_pipeline.keep_good) == sorted([(1, good), (None, other)], key=str)


def test_cuts_remove_only_characters_they_go_through(spark, stored):
    # Made-up damage: a replacement character as crawled text may hold it.
    clean, passage = made_up_text(8) + " \ufffd end", made_up_text(9)
    docs = stored([(1, clean), (2, "one \ufffd é" + passage + "éa\ufffd"), (3, "two \ufffd ĩ" + passage + "èb")])
    assert after(spark, docs, corpus_pipeline.cut_repeats) == [(1, clean), (2, "one \ufffd a\ufffd"), (3, "two \ufffd b")]


CLASHING = ("kept", "n_bytes", "n_removed", "spans", "_stored", "row", "doc", "copies", "others", "order")


def test_stages_keep_columns_of_any_name(spark):
    docs = staged(spark.createDataFrame(
        [(i, made_up_text(20 + i // 2), "en", "ab"[i % 2], 1, *CLASHING) for i in range(12)],
        SCHEMA + "".join(f", {c} string" for c in CLASHING)))
    for _, stage in corpus_pipeline.STAGES[:-1]:
        docs = staged(stage(spark, docs, ""))
        assert docs.columns == [c.split()[0] for c in SCHEMA.split(", ")] + list(CLASHING)
        assert {tuple(r[c] for c in CLASHING) for r in docs.collect()} == {CLASHING}
        assert all(r.n_chars in (1, len(r.text)) for r in docs.collect())


def test_mix_and_pack_take_every_copy_and_set_copies_apart(spark):
    rows = [(i, made_up_text(i), "en", "a" if i < 60 else "b", 1) for i in range(400)]
    mix = staged(corpus_pipeline.mix(spark, staged(spark.createDataFrame(rows, SCHEMA)), ""))
    copies = Counter(r.doc_id for r in mix.collect())
    assert max(copies.values()) == 3 and all(copies[i] for i in range(60))
    pieces = corpus_pipeline.pack(spark, mix, "").collect()
    assert Counter(r.doc_id for r in pieces if r.start == 0) == copies
    assert sum(r.length for r in pieces) == sum(r.doc_tokens for r in pieces if r.start == 0)
    starts = Counter((r.sequence_id, r.doc_id) for r in pieces if r.start == 0)
    assert sum(n > 1 for n in starts.values()) < len(starts) / 10
