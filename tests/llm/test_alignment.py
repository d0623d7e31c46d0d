"""Links between the tokens of two tokenizers, against a walk along both."""

from __future__ import annotations

import hashlib
from collections import Counter

import numpy as np
import pytest
from sentencepiece import SentencePieceProcessor
from tokenizers import Tokenizer

from vendra.llm import alignment, jobs
from vendra.llm.tokens import tokenizer_path

TEXTS = [
    None, "", " ", "a", "Hello, world! 12345", "  two  spaces\n\tand a tab ", "naïve café — “quotes” 漢字 🙂🙂",
    "<|endoftext|> and <s> are plain text </s>", "nul \0 byte", "▁ is not a space", "ﬁne ligature é", "x" * 3000,
    "the same words again and again " * 200, "the same words again and again " * 200, "tokenization of internationalization",
]


def walked(text: str, a: Tokenizer, b: SentencePieceProcessor) -> tuple[list, list, list, list] | None:
    """Ids of both, links as pairs of ids, and groups; None where bytes differ."""
    a_ids, b_ids = a.encode(f" {text}", add_special_tokens=False).ids, b.encode(text)
    pieces = [bytes([int(p[3:5], 16)]) if b.is_byte(i) else p.replace("▁", " ").encode()
              for i, p in zip(b_ids, map(b.id_to_piece, b_ids))]
    if b"".join(pieces) != f" {text}".encode():
        return None
    a_ends = np.cumsum([len(a.id_to_token(i)) for i in a_ids])  # a byte-level sign stands for one byte
    b_ends = np.cumsum(list(map(len, pieces)))
    links, groups, i, j, first = [], [], 0, 0, (0, 0)
    while i < len(a_ids):
        links.append((a_ids[i], b_ids[j]))
        x, y = a_ends[i], b_ends[j]
        i, j = i + (x <= y), j + (y <= x)
        if x == y:
            groups.append((a_ids[first[0]:i], b_ids[first[1]:j]))
            first = i, j
    return a_ids, b_ids, links, groups


def test_links_of_all_texts(spark, tmp_path):
    a = Tokenizer.from_file(tokenizer_path("byte_bpe_50k.json"))
    a.encode_special_tokens = True  # their strings in a text are ordinary text
    b = SentencePieceProcessor(model_file=tokenizer_path("piece_bpe_32k.model"))
    expected = [walked(t, a, b) if t else None for t in TEXTS]
    assert sum(e is None for e in expected) < 5
    counts = Counter(link for e in expected if e for link in e[2])
    best = Counter()
    for (_, second), count in counts.items():
        best[second] = max(best[second], count)

    table = spark.createDataFrame([(i, t, 1, "x") for i, t in enumerate(TEXTS)], "doc_id long, text string, chunk int, key string")
    table.repartition(4).write.parquet(str(tmp_path / "documents.parquet"))
    rows = jobs.tokenizer_links(spark, str(tmp_path)).collect()
    assert len(rows) == len(TEXTS)
    for row in rows:
        if expected[row.doc_id] is None:
            assert tuple(row)[1:] == (0, 0, 0, 0, 0, 0, "", 0)
            continue
        a_ids, b_ids, links, groups = expected[row.doc_id]
        text = ";".join("|".join(",".join(map(str, ids)) for ids in group) for group in groups)
        assert tuple(row)[1:] == (
            len(a_ids), len(b_ids), len(groups), len(links), sum(counts[x] == best[x[1]] for x in links),
            sum(counts[x] for x in links), hashlib.sha256(text.encode()).hexdigest(), sum(len(x) * len(y) for x, y in groups))


def test_small_chunks_give_the_same_counts(spark, small_data, monkeypatch):
    expected = sorted(jobs.tokenizer_links(spark, small_data).collect())
    monkeypatch.setattr(alignment, "CHUNK_LINKS", 100)
    assert sorted(jobs.tokenizer_links(spark, small_data).collect()) == expected


def test_empty_table(spark, tmp_path):
    spark.createDataFrame([], "doc_id long, text string").write.parquet(str(tmp_path / "documents.parquet"))
    assert jobs.tokenizer_links(spark, str(tmp_path)).count() == 0


@pytest.mark.parametrize("seed", range(5))
def test_sparse_products(seed):
    rand = np.random.default_rng(seed)
    a, b = rand.random((6, 9)) < 0.4, rand.random((7, 9)) < 0.4

    def sparse(matrix):
        return alignment.Rows(np.concatenate(([0], np.cumsum(matrix.sum(1)))), np.nonzero(matrix)[1])

    product = np.zeros((6, 7), int)
    rows, columns, values = sparse(a).times(sparse(b).transposed(9))
    product[rows, columns] = values
    assert (product == a.astype(int) @ b.T.astype(int)).all()


def test_strings_are_joined_at_once():
    strings = [b"", b"ab", b"c", b"", "é".encode()]
    chosen = np.array([4, 0, 1, 1, 3, 2])
    assert alignment.Strings(strings).joined(chosen) == b"".join(strings[i] for i in chosen)
    assert alignment.Strings(strings).joined(chosen[:0]) == b""
