"""Which tokens of two tokenizers cover the same text.

Both tokenizers cut a text into byte ranges without gaps.  Two tokens overlap
when one starts inside the other, so every start is looked up among the other
side's tokens: the last one that starts no later covers it.  These searches are
``merge_asof`` joins over the tokens of a block of documents, keyed by document,
one in each direction; together they give all overlaps.  Where tokens of both
sides start at the same byte a new group begins: the smallest stretches of text
that both tokenizers cut out whole.

A pair of tokens that overlaps in many documents is a translation from one
vocabulary to the other.  Each document therefore carries its different pairs,
which are counted over the corpus and looked up again.
"""

from __future__ import annotations

import base64
import os
import uuid
from collections.abc import Iterator
from functools import lru_cache
from itertools import chain

import numpy as np
import pandas as pd
import pyarrow as pa
import pyarrow.compute as pc
import sentencepiece
import tiktoken
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from ordermart.llm.text import read_documents, text_or_empty
from ordermart.session import ensure_checkpoint_dir

#: How byte-level vocabularies of this family split a text into words.
WORDS = r"""'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"""
#: Bytes of text that are aligned together.
BLOCK_BYTES = 1 << 19
#: Pairs whose counts are sent to every task.  Any other pair is in fewer rows than
#: one in so many of all pairs of all rows.
FREQUENT_PAIRS = 100_000
#: Signs after a token in a listed group: within a side, between the sides, between groups, at the end.
SEPARATORS = (",", "|", ";", "")


class Tokenizers:
    """A byte-level vocabulary (A) and a piece vocabulary (B), with the bytes of each token."""

    def __init__(self, ranks_path: str, pieces_path: str) -> None:
        with open(ranks_path, "rb") as file:
            ranks = {base64.b64decode(token): int(rank) for token, rank in map(bytes.split, file)}
        # Without special tokens, their strings in a text are plain text.
        self.a = tiktoken.Encoding("ranks", pat_str=WORDS, mergeable_ranks=ranks, special_tokens={})
        self.b = sentencepiece.SentencePieceProcessor(model_file=pieces_path)
        by_id = {rank: token for token, rank in ranks.items()}
        self.a_bytes = pa.array([by_id.get(i, b"") for i in range(max(by_id) + 1)], pa.binary())
        pieces = [self.b.id_to_piece(i) for i in range(len(self.b))]
        self.b_bytes = pa.array(
            [
                bytes([int(piece[3:5], 16)]) if self.b.is_byte(i) else piece.replace("▁", " ").encode()
                for i, piece in enumerate(pieces)
            ],
            pa.binary(),
        )
        most = max(len(self.a_bytes), len(self.b_bytes))
        self.listed = pa.array([f"{i}{sign}" for i in range(most) for sign in SEPARATORS])


@lru_cache(maxsize=1)
def load_tokenizers(ranks_path: str, pieces_path: str) -> Tokenizers:
    """The tokenizers, read once in each Python process."""
    return Tokenizers(ranks_path, pieces_path)


def default_tokenizers() -> tuple[str, str]:
    folder = os.environ["TOKENIZER_DIR"]
    return os.path.join(folder, "byte_bpe_50k.tiktoken"), os.path.join(folder, "piece_bpe_32k.model")


def _offsets(counts: np.ndarray) -> np.ndarray:
    return np.concatenate(([0], np.cumsum(counts)))


def _joined(tokens: np.ndarray, counts: np.ndarray, spelled: pa.Array) -> pa.Array:
    """The token strings of each document in one."""
    lists = pa.ListArray.from_arrays(pa.array(_offsets(counts), pa.int32()), spelled.take(pa.array(tokens)))
    return pc.binary_join(lists, pa.scalar("", spelled.type))


def _side(tokens: np.ndarray, counts: np.ndarray, spelled: pa.Array, name: str) -> pd.DataFrame:
    """The tokens of one side with their document and the byte where they start, in order."""
    sizes = pc.binary_length(spelled).to_numpy()[tokens]
    start = np.cumsum(sizes) - sizes
    return pd.DataFrame(
        {"doc": np.repeat(np.arange(len(counts)), counts), "start": start, name: tokens, f"{name}_start": start}
    )


def align(texts: list[str], tokenizers: Tokenizers) -> pa.RecordBatch:
    """``n_a, n_b, n_groups, n_links, groups, pairs, pair_links`` of each text; see ``align_tokens``."""
    spaced = [f" {text}" for text in texts]
    a_lists = [tokenizers.a.encode_ordinary(text) if len(text) > 1 else [] for text in spaced]
    b_lists = [tokens if text else [] for text, tokens in zip(texts, tokenizers.b.encode(texts, num_threads=1))]
    sides = []
    for lists, spelled in ((a_lists, tokenizers.a_bytes), (b_lists, tokenizers.b_bytes)):
        counts = np.array([len(tokens) for tokens in lists], np.int64)
        tokens = np.fromiter(chain.from_iterable(lists), np.int64, counts.sum())
        same = pc.equal(_joined(tokens, counts, spelled), pa.array([text.encode() for text in spaced], pa.binary()))
        sides.append((tokens, counts, spelled, same.to_numpy(zero_copy_only=False)))
    whole = sides[0][3] & sides[1][3]
    (a_ids, n_a, a_spelled), (b_ids, n_b, b_spelled) = (
        (tokens[np.repeat(whole, counts)], np.where(whole, counts, 0), spelled) for tokens, counts, spelled, _ in sides
    )
    a, b = _side(a_ids, n_a, a_spelled, "a"), _side(b_ids, n_b, b_spelled, "b")

    # The token of the other side that covers each start.
    from_a = pd.merge_asof(a, b, on="start", by="doc")
    from_b = pd.merge_asof(b, a, on="start", by="doc")
    a_opens = (from_a["b_start"] == from_a["start"]).to_numpy()
    b_opens = (from_b["a_start"] == from_b["start"]).to_numpy()
    # Tokens with the same start find each other in both directions.
    links = pd.concat([from_a[["doc", "a", "b"]], from_b.loc[~b_opens, ["doc", "a", "b"]]])

    code = links["doc"].to_numpy() << 40 | links["a"].to_numpy() << 20 | links["b"].to_numpy()
    different, pair_links = np.unique(code, return_counts=True)
    pair_offsets = np.searchsorted(different, np.arange(len(texts) + 1) << 40)

    # Groups in order, each with its tokens of A, then those of B.
    first_a, first_b = (np.append(np.flatnonzero(opens), len(opens)) for opens in (a_opens, b_opens))
    a_place = np.arange(len(a)) + first_b[np.cumsum(a_opens) - 1]
    b_place = np.arange(len(b)) + first_a[np.cumsum(b_opens)]
    listed = np.empty(len(a) + len(b), np.int64)
    listed[a_place], listed[b_place] = a_ids * len(SEPARATORS), b_ids * len(SEPARATORS)
    listed[a_place[first_a[1:] - 1]] += 1
    listed[b_place[first_b[1:] - 1]] += 2
    listed[(np.cumsum(n_a + n_b) - 1)[whole & (n_a > 0)]] += 1

    count = len(texts)
    return pa.record_batch(
        [
            pa.array(n_a),
            pa.array(n_b),
            pa.array(np.bincount(a["doc"][a_opens], minlength=count)),
            pa.array(np.bincount(links["doc"], minlength=count)),
            _joined(listed, n_a + n_b, tokenizers.listed),
            pa.ListArray.from_arrays(pa.array(pair_offsets, pa.int32()), pa.array(different & (1 << 40) - 1)),
            pa.ListArray.from_arrays(pa.array(pair_offsets, pa.int32()), pa.array(pair_links, pa.int32())),
        ],
        ["n_a", "n_b", "n_groups", "n_links", "groups", "pairs", "pair_links"],
    )


def _blocks(texts: pa.Array) -> Iterator[tuple[int, int]]:
    """First and last place of each run of texts that are aligned together."""
    ends = np.cumsum(pc.binary_length(texts).to_numpy(zero_copy_only=False).astype(np.int64))
    start = 0
    while start < len(texts):
        before = ends[start - 1] if start else 0
        end = max(start + 1, int(np.searchsorted(ends, before + BLOCK_BYTES, "right")))
        yield start, end
        start = end


def align_tokens(
    docs: DataFrame, tokenizers: tuple[str, str] | None = None, id_col: str = "doc_id", text_col: str = "text"
) -> DataFrame:
    """Both tokenizations of every row of ``docs``, aligned.

    Returns ``doc_id``; the numbers of tokens ``n_a`` and ``n_b``, of groups
    ``n_groups`` and of overlapping tokens ``n_links``; the ``groups`` with
    their token ids, as in ``a1,a2|b1;a3|b2,b3``; and the different ``pairs`` of
    overlapping ids, as ``a << 20 | b``, with how often each occurs in
    ``pair_links``.

    A text is encoded with a space before it.  ``tokenizers`` names a file of
    ranks and one of pieces that every executor can read.  Text that is NULL or
    empty, or that the tokens don't spell byte by byte, has none.  Repeated
    rows each get a row, an empty table gives none, and other columns are
    ignored.
    """
    paths = tokenizers or default_tokenizers()

    def align_batches(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            ids, texts = batch.columns
            for start, end in _blocks(texts):
                aligned = align(texts[start:end].to_pylist(), load_tokenizers(*paths))
                yield pa.record_batch([ids[start:end], *aligned.columns], ["doc_id", *aligned.schema.names])

    texts = docs.select(F.col(f"`{id_col}`").alias("doc_id"), text_or_empty(text_col).alias("text"))
    return texts.mapInArrow(
        align_batches,
        f"doc_id {texts.schema['doc_id'].dataType.simpleString()}, n_a bigint, n_b bigint, n_groups bigint, "
        "n_links bigint, groups string, pairs array<bigint>, pair_links array<int>",
    )


def with_pair_counts(aligned: DataFrame) -> DataFrame:
    """``aligned`` with ``n_best`` and ``count_sum`` of each row, from counts over the whole table.

    A pair's count is the number of rows that hold it.  ``n_best`` counts the
    links whose pair no other of the same A token exceeds, and ``count_sum``
    adds up the counts of all links.  Most links are of a few frequent pairs,
    whose counts every task gets; only the other links are shuffled to theirs.
    """
    spark = aligned.sparkSession
    folder = f"{ensure_checkpoint_dir(spark)}/alignment-{uuid.uuid4().hex}"
    aligned.withColumn("row", F.monotonically_increasing_id()).write.parquet(f"{folder}/rows")
    rows = spark.read.parquet(f"{folder}/rows")

    counts = rows.select(F.explode("pairs").alias("pair")).groupBy("pair").agg(F.count(F.lit(1)).alias("rows_with"))
    highest = F.max("rows_with").over(Window.partitionBy(F.shiftright("pair", 20)))
    counts.select("pair", "rows_with", (F.col("rows_with") == highest).alias("best")).write.parquet(f"{folder}/pairs")
    counts = spark.read.parquet(f"{folder}/pairs")
    frequent = F.broadcast(counts.orderBy(F.desc("rows_with"), "pair").limit(FREQUENT_PAIRS).checkpoint())

    links = rows.select("row", F.explode(F.arrays_zip("pairs", "pair_links")).alias("link")).select(
        "row", F.col("link.pairs").alias("pair"), F.col("link.pair_links").alias("links")
    )
    sums = None
    for counted in (links.join(frequent, "pair"), links.join(frequent, "pair", "left_anti").join(counts, "pair")):
        part = counted.groupBy("row").agg(
            F.sum(F.when(F.col("best"), F.col("links")).otherwise(0)).alias("n_best"),
            F.sum(F.col("rows_with") * F.col("links")).alias("count_sum"),
        )
        sums = part if sums is None else sums.unionByName(part)
    sums = sums.groupBy("row").agg(F.sum("n_best").alias("n_best"), F.sum("count_sum").alias("count_sum"))
    return rows.join(sums, "row", "left").select(
        *aligned.columns, *[F.coalesce(c, F.lit(0)).alias(c) for c in ("n_best", "count_sum")]
    )


def run_align_tokens(spark: SparkSession, source_dir: str) -> DataFrame:
    """Alignment figures of every document, with a digest of its groups."""
    digest = F.when(F.col("n_a") > 0, F.sha2("groups", 256)).otherwise("")
    aligned = align_tokens(read_documents(spark, source_dir)).withColumn("groups_sha256", digest).drop("groups")
    return with_pair_counts(aligned).select(
        "doc_id", "n_a", "n_b", "n_groups", "n_links", "n_best", "count_sum", "groups_sha256"
    )
