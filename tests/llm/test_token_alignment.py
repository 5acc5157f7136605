"""Token alignment against comparing every token with every other one."""

from __future__ import annotations

import os
from collections import Counter, defaultdict

import pytest
import sentencepiece
from tokenizers import Tokenizer

from ordermart.llm import token_alignment
from ordermart.llm.token_alignment import align_tokens, with_pair_counts

SCHEMA = "doc_id bigint, text string, groups string, row string"
TEXTS = [
    "the quick brown fox jumps over the lazy dog, unbelievably quickly",
    None,
    "",
    " ",
    "\n\n  tabs\tand   spaces  ",
    "é 🎉 日本語 naïve▁mark",
    "déjà vu 12345 <|endoftext|> <s> </s> <0x41>",
    "mark ▁ is read as a space",
    "the quick brown fox jumps over the lazy dog, unbelievably quickly",
    "x" * 3000,
]


@pytest.fixture(scope="module")
def tokenizers():
    """Token ids and bytes of a text, by the public libraries."""
    folder = os.environ["TOKENIZER_DIR"]
    a = Tokenizer.from_file(os.path.join(folder, "byte_bpe_50k.json"))
    a.encode_special_tokens = True
    b = sentencepiece.SentencePieceProcessor(model_file=os.path.join(folder, "piece_bpe_32k.model"))
    printable = [*range(33, 127), *range(161, 173), *range(174, 256)]
    letters = {chr(x): x for x in printable}
    letters |= {chr(256 + i): x for i, x in enumerate(x for x in range(256) if x not in printable)}

    def encode_a(text):
        found = a.encode(" " + text, add_special_tokens=False)
        return [(i, bytes(letters[c] for c in token)) for i, token in zip(found.ids, found.tokens)]

    def encode_b(text):
        return [
            (i, bytes([int(b.id_to_piece(i)[3:5], 16)]) if b.is_byte(i) else b.id_to_piece(i).replace("▁", " ").encode())
            for i in b.encode(text)
        ]

    return encode_a, encode_b


def spans(tokens):
    end = 0
    for i, spelled in tokens:
        end += len(spelled)
        yield i, end - len(spelled), end


def expected(texts, tokenizers):
    """``n_a, n_b, n_groups, n_links, n_best, count_sum, groups`` of each text."""
    found = []
    for text in texts:
        sides = [encode(text) if text else [] for encode in tokenizers]
        if any(b"".join(x for _, x in side) != (" " + (text or "")).encode() for side in sides):
            sides = [], []
        a, b = (list(spans(side)) for side in sides)
        links = Counter((i, j) for i, s, e in a for j, t, f in b if s < f and t < e)
        groups, start = [], 0
        for end in sorted({e for *_, e in a} & {e for *_, e in b}):
            inside = [",".join(str(i) for i, s, e in side if start <= s and e <= end) for side in (a, b)]
            groups.append("|".join(inside))
            start = end
        found.append((len(a), len(b), links, groups))
    count = Counter(pair for *_, links, _ in found for pair in links)
    highest = defaultdict(int)
    for (i, _), n in count.items():
        highest[i] = max(highest[i], n)
    for n_a, n_b, links, groups in found:
        best = sum(n for pair, n in links.items() if count[pair] == highest[pair[0]])
        total = sum(n * count[pair] for pair, n in links.items())
        yield n_a, n_b, len(groups), links.total(), best, total, ";".join(groups)


def aligned(table):
    rows = with_pair_counts(align_tokens(table)).collect()
    figures = ("n_a", "n_b", "n_groups", "n_links", "n_best", "count_sum", "groups")
    return sorted(((r.doc_id, *(r[c] for c in figures)) for r in rows), key=str)


@pytest.mark.parametrize("block", [1 << 19, 1])
def test_odd_texts_match_all_pairs(spark, tokenizers, monkeypatch, block):
    monkeypatch.setattr(token_alignment, "BLOCK_BYTES", block)
    monkeypatch.setattr(token_alignment, "FREQUENT_PAIRS", 5)
    ids = [*range(len(TEXTS) - 2), None, None]
    table = spark.createDataFrame([(i, text, "x", "y") for i, text in zip(ids, TEXTS)], SCHEMA)
    assert aligned(table) == sorted(((i, *row) for i, row in zip(ids, expected(TEXTS, tokenizers))), key=str)


def test_sample_matches_all_pairs(spark, sf0001, tokenizers):
    table = spark.read.parquet(f"{sf0001}/documents.parquet").where("length(text) < 2000")
    rows = table.collect()
    assert aligned(table) == sorted(((r.doc_id, *row) for r, row in zip(rows, expected([r.text for r in rows], tokenizers))), key=str)


def test_empty_table(spark):
    assert aligned(spark.createDataFrame([], SCHEMA)) == []
