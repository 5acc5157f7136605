"""Byte-pair encoding over a shared prefix trie, and decoding.

Byte-pair encoding has a useful property: the last token of a prefix's
encoding, together with the token before it, fixes the whole encoding.  So the
distinct words of a block of documents are read as a trie, depth first, and
every node keeps only the last token of its prefix.  A word's tokens follow by
walking back from its end, and what words have in common at the start is
computed once.

The trie is never stored: sorted words visit it depth first, and the nodes on
the path to the current word are a stack.

Work is per task, without a shuffle: each task encodes the distinct words it
meets and keeps the recent ones.
"""

from __future__ import annotations

import json
import os
import re
from array import array
from collections.abc import Iterable, Iterator
from functools import lru_cache

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from tokenizers import pre_tokenizers

from ordermart.llm.text import read_documents, text_or_empty

#: How byte-level vocabularies of this family split a text into words: some
#: contractions, then runs of letters, digits, other signs and white space.
WORDS = re.compile(r"'(?:[stmd]|re|ve|ll)| ?[^\W\d_]+| ?\d+| ?(?:[^\s\w]|_)+|\s+(?!\S)|\s+")
#: A character whose class Python and the tokenizer library may see differently;
#: the library itself splits texts with such characters.
UNSETTLED = re.compile(r"[^\x00-\x1b\x20-\xb1\xb4-\xb8\xba\xbb\xbf-৳ -⁯─-❵㋀-ꛥ가-힠]")
#: Words whose tokens a task keeps, and pairs of tokens it remembers to stay apart or not.
KEPT_WORDS, KEPT_PAIRS = 150_000, 200_000
#: Texts that are decoded together.
DECODED_ROWS = 256
#: Characters of text that are encoded together.
BLOCK_CHARS = 1 << 20


def _byte_letters() -> dict[str, int]:
    """The letter that stands for each byte in byte-level vocabulary files.

    Printable Latin-1 characters stand for themselves; the other bytes take
    the characters from 256 on, in order.
    """
    printable = [*range(33, 127), *range(161, 173), *range(174, 256)]
    others = [b for b in range(256) if b not in printable]
    return {chr(b): b for b in printable} | {chr(256 + i): b for i, b in enumerate(others)}


def _spelled(content: dict) -> dict[str, bytes]:
    """The bytes of each token that a vocabulary file spells in letters."""
    letters = _byte_letters()
    return {token: bytes(letters[c] for c in token) for token in content["model"]["vocab"]}


@lru_cache(maxsize=2)
def token_bytes(path: str) -> pa.Array:
    """The bytes of each token by id: all that decoding needs, read once in each Python process."""
    with open(path, encoding="utf-8") as file:
        content = json.load(file)
    spelled = _spelled(content)
    by_id = {i: spelled[token] for token, i in content["model"]["vocab"].items()}
    by_id |= {t["id"]: t["content"].encode() for t in content["added_tokens"]}
    return pa.array([by_id.get(i, b"") for i in range(max(by_id) + 1)], pa.binary())


class Vocabulary:
    """A byte-level BPE vocabulary file of the tokenizers library."""

    def __init__(self, path: str) -> None:
        with open(path, encoding="utf-8") as file:
            content = json.load(file)
        spelled = _spelled(content)
        self.ids = {spelled[token]: i for token, i in content["model"]["vocab"].items()}
        self.longest = max(map(len, self.ids))
        self.added = {t["content"]: t["id"] for t in content["added_tokens"]}
        self.ids = {token: i for token, i in self.ids.items() if i not in self.added.values()}
        self.special = re.compile("|".join(map(re.escape, self.added))) if self.added else None

        #: Rank of the merge of two tokens, and the two tokens merged into one.
        self.rank: dict[tuple[int, int], int] = {}
        self.parts: dict[int, tuple[int, int, int]] = {}
        for rank, merge in enumerate(content["model"]["merges"]):
            left, right = merge if isinstance(merge, list) else merge.split(" ")
            pair = self.ids[spelled[left]], self.ids[spelled[right]]
            self.rank[pair] = rank
            self.parts.setdefault(self.ids[spelled[left] + spelled[right]], (*pair, rank))
        self._edges: tuple[dict, dict] = {}, {}
        self._follows: dict[tuple[int, int], bool] = {}
        self._kept: dict[str, bytes] = {}
        self._library = pre_tokenizers.ByteLevel(add_prefix_space=False)

    def _edge(self, token: int, side: int) -> list[tuple[int, float]]:
        """The tokens at one edge of ``token`` while it is merged, with the rank that absorbs each."""
        if token not in self._edges[side]:
            edge, until, at = [], float("inf"), token
            while True:
                edge.append((at, until))
                if at not in self.parts:
                    break
                until, at = self.parts[at][2], self.parts[at][side]
            self._edges[side][token] = edge
        return self._edges[side][token]

    def follows(self, first: int, second: int) -> bool:
        """Whether the two tokens stay apart when their text is encoded as a whole.

        They do unless some token at the end of the first merges with one at
        the start of the second before either is absorbed on its own side.
        Equal merges run from left to right, so the first side wins a tie.
        """
        pair = first, second
        if pair not in self._follows:
            self._follows[pair] = not any(
                self.rank.get((a, b), float("inf")) < until_a and self.rank[a, b] <= until_b
                for a, until_a in self._edge(first, 1)
                for b, until_b in self._edge(second, 0)
            )
        return self._follows[pair]

    def encode_words(self, words: Iterable[str]) -> Iterator[tuple[str, list[int]]]:
        """The tokens of each word, reading the words as one trie, depth first."""
        path, last = b"", [(0, 0)]  # last token of each prefix on the path, and where that token starts
        ids, known, follows = self.ids, self._follows, self.follows
        for spelled, word in sorted((w.encode(), w) for w in words):
            shared = 0
            for a, b in zip(path, spelled):
                if a != b:
                    break
                shared += 1
            del last[shared + 1 :]
            for end in range(shared + 1, len(spelled) + 1):
                # One token only fits, so the order of trying is free; most tokens are short.
                for start in range(end - 1, max(0, end - self.longest) - 1, -1):
                    token = ids.get(spelled[start:end])
                    if token is None:
                        continue
                    if start:
                        pair = last[start][0], token
                        fits = known.get(pair)
                        if not (follows(*pair) if fits is None else fits):
                            continue
                    last.append((token, start))
                    break
            path = spelled
            tokens, at = [], len(spelled)
            while at:
                token, at = last[at]
                tokens.append(token)
            tokens.reverse()
            yield word, tokens

    def _words(self, text: str) -> list[str]:
        if UNSETTLED.search(text):
            return [text[start:end] for _, (start, end) in self._library.pre_tokenize_str(text)]
        return WORDS.findall(text)

    def _split(self, text: str) -> list[str]:
        if not self.special or not self.special.search(text):
            return self._words(text)
        words, at = [], 0
        for found in self.special.finditer(text):
            words += [*self._words(text[at : found.start()]), found[0]]
            at = found.end()
        return words + self._words(text[at:])

    def forget(self) -> None:
        """Drop what was remembered of earlier texts; idle Python processes keep their memory."""
        self._kept, self._follows = {}, {}

    def encode(self, texts: list[str]) -> list[np.ndarray]:
        """The token ids of each text."""
        split = [self._split(text) for text in texts]
        words = set().union(*split)
        if len(self._kept) > KEPT_WORDS:
            # The words of one block include most of the frequent ones.
            self._kept = {word: self._kept[word] for word in words & self._kept.keys()}
        if len(self._follows) > KEPT_PAIRS:
            self._follows.clear()
        kept = self._kept
        for text, i in self.added.items():
            kept[text] = array("i", [i]).tobytes()
        for word, tokens in self.encode_words(words - kept.keys()):
            kept[word] = array("i", tokens).tobytes()
        return [np.frombuffer(b"".join(map(kept.__getitem__, parts)), np.int32) for parts in split]


@lru_cache(maxsize=2)
def load_vocabulary(path: str) -> Vocabulary:
    """The vocabulary, read once in each Python process."""
    return Vocabulary(path)


def decode(tokens: pa.ListArray, spelled: pa.Array) -> pa.Array:
    """The text of each list of ids; bytes that are no UTF-8 become replacement characters."""
    decoded = []
    for at in range(0, len(tokens), DECODED_ROWS):
        rows = tokens[at : at + DECODED_ROWS]
        offsets = pc.subtract(rows.offsets, rows.offsets[0])
        texts = pc.binary_join(pa.ListArray.from_arrays(offsets, spelled.take(rows.flatten())), b"")
        try:
            decoded.append(texts.cast(pa.string()))
        except pa.ArrowInvalid:
            decoded.append(pa.array([text.decode("utf-8", "replace") for text in texts.to_pylist()], pa.string()))
    return pa.concat_arrays([*decoded, pa.array([], pa.string())])


def default_vocabulary() -> str:
    return os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.json")


def _blocks(texts: pa.Array) -> Iterator[list[str]]:
    block, size = [], 0
    for text in texts:
        block.append(text.as_py())
        size += len(block[-1])
        if size >= BLOCK_CHARS:
            yield block
            block, size = [], 0
    if block:
        yield block


def _encoded(texts: pa.Array, vocabulary: Vocabulary) -> pa.ListArray:
    tokens = [ids for block in _blocks(texts) for ids in vocabulary.encode(block)]
    offsets = np.concatenate(([0], np.cumsum([len(ids) for ids in tokens], dtype=np.int64))).astype(np.int32)
    return pa.ListArray.from_arrays(pa.array(offsets), pa.array(np.concatenate([*tokens, np.empty(0, np.int32)])))


def with_tokens(
    docs: DataFrame, vocabulary: str | None = None, text_col: str = "text", column: str = "token_ids"
) -> DataFrame:
    """``docs`` with the token ids of each whole text as ``array<int>``.

    ``vocabulary`` is a file that every executor can read.  NULL text is read
    as empty, which has no tokens.  Added tokens of the vocabulary are
    recognised in the text, as the tokenizers library does by default.
    """
    path = vocabulary or default_vocabulary()

    @F.arrow_udf("array<int>")
    def encode(texts: pa.Array) -> pa.Array:
        return _encoded(texts, load_vocabulary(path))

    # Spark repeats a deterministic function in each expression that uses its result.
    return docs.withColumn(column, encode.asNondeterministic()(text_or_empty(text_col)))


def with_checked_tokens(
    docs: DataFrame, vocabulary: str | None = None, text_col: str = "text", column: str = "encoded"
) -> DataFrame:
    """``docs`` with the ``token_ids`` of each text and whether they decode to it, ``exact``, as one struct.

    Both steps run in the same Python process, so texts are sent there once.
    Texts are read as in ``with_tokens``.
    """
    path = vocabulary or default_vocabulary()

    @F.arrow_udf("struct<token_ids: array<int>, exact: boolean>")
    def encode(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        for texts in batches:
            tokens = _encoded(texts, load_vocabulary(path))
            exact = pc.equal(decode(tokens, token_bytes(path)), texts.cast(pa.string()))
            yield pa.StructArray.from_arrays([tokens, exact], ["token_ids", "exact"])
        load_vocabulary(path).forget()

    return docs.withColumn(column, encode.asNondeterministic()(text_or_empty(text_col)))


def with_text(
    docs: DataFrame, vocabulary: str | None = None, token_col: str = "token_ids", column: str = "decoded"
) -> DataFrame:
    """``docs`` with the text that each row's token ids stand for; NULL ids give NULL."""
    path = vocabulary or default_vocabulary()

    @F.arrow_udf("string")
    def text_of(tokens: pa.Array) -> pa.Array:
        texts = decode(tokens.fill_null([]), token_bytes(path))
        return pc.if_else(tokens.is_valid(), texts, None)

    return docs.withColumn(column, text_of(F.col(f"`{token_col}`")))


def run_encode_documents(spark: SparkSession, source_dir: str) -> DataFrame:
    """Token count of every document, with digests of its token ids and of the text decoded from them."""
    docs = read_documents(spark, source_dir).select("doc_id", "text")
    return with_text(with_tokens(docs).drop("text")).select(
        "doc_id",
        F.size("token_ids").cast("bigint").alias("n_tokens"),
        F.sha2(F.array_join("token_ids", ","), 256).alias("ids_sha256"),
        F.sha2("decoded", 256).alias("decoded_sha256"),
    )
