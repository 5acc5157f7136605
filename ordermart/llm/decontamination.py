"""Benchmark items in documents, found by the share of their own words.

Benchmark items are a stated query set: they are taken in blocks of bounded
size, and each block is held against every document.

1. One pass over the texts counts in how many documents each word of the
   items occurs.  Common words weigh little, but none is left out, so items
   that share a passage, or are equal, keep all their words.
2. A second pass adds up, for every document and then for each of its
   passages, how much of each item's weight the words there cover.  Other text
   in the passage, such as further items, takes nothing away from that share.
   Passages are a few times as long as the item itself, whatever the length of
   the other items.
3. An item is found if the heaviest common subsequence of its words and the
   passage has most of the item's weight, and if the item's answer, where one
   is known, is there too.  Reworded or interrupted copies pass; texts on the same subject don't.

The subsequence can't weigh more than the words that the passage covers, so
the second step never loses an item that the third would find.
"""

from __future__ import annotations

from collections import Counter
from collections.abc import Callable, Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from ordermart.llm.text import read_documents, text_or_empty

#: Items of a block, which bounds the table of weights that every task holds.
BLOCK_ITEMS = 256
#: Least share of the item's weight found in order, and of the answer's weight.
LEAST_OVERLAP, LEAST_ANSWER = 0.8, 0.5
#: Distinct words that an item needs.
LEAST_WORDS = 3
#: Shortest step between passages, in words; longer items have longer steps.
LEAST_STEP = 64
#: Steps that a passage is long.  A copy of up to two steps lies whole in one passage.
PASSAGE_STEPS = 3
#: Room for rounding when sums of weights are compared.
ROUNDING = 1e-4

#: ASCII upper case becomes lower case, and ASCII signs become spaces.
_WORD_BYTES = bytes(b if chr(b).isalnum() or b >= 128 else 32 for b in range(128)).lower() + bytes(range(128, 256))


def _words(text: str) -> list[bytes]:
    return text.encode("utf-8", "replace").translate(_WORD_BYTES).split()


@dataclass
class Block:
    """Distinct items as word sequences, with the identifiers that share each and what their answers hold."""

    ids: list[list]
    terms: dict[bytes, int]
    sequences: list[np.ndarray]
    answers: list[np.ndarray]


def make_block(items: list[tuple]) -> Block:
    """``items`` are ``(id, text, answer)``; without a known answer the text alone decides."""
    terms: dict[bytes, int] = {}

    def numbers(words: list[bytes]) -> tuple[int, ...]:
        return tuple(terms.setdefault(w, len(terms)) for w in words)

    merged: dict[tuple, list] = {}
    for item_id, text, answer in items:
        words = _words(text)
        if len(set(words)) >= LEAST_WORDS:
            merged.setdefault((numbers(words), numbers(sorted(set(_words(answer or ""))))), []).append(item_id)
    return Block(
        list(merged.values()),
        terms,
        [np.array(sequence) for sequence, _ in merged],
        [np.array(answer, np.int64) for _, answer in merged],
    )


def common_weight(item: np.ndarray, found: np.ndarray, weights: np.ndarray) -> float:
    """Weight of the heaviest common subsequence; ``weights`` are those of the item's words."""
    row = np.zeros(len(item) + 1)
    for word in found:
        row[1:] = np.maximum.accumulate(np.maximum(row[1:], (row[:-1] + weights) * (item == word)))
    return float(row[-1])


def _word_weights(texts: DataFrame, block: Block) -> np.ndarray:
    """Inverse document frequency of the block's words over all documents."""
    terms = block.terms

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        seen: Counter = Counter()
        for batch in batches:
            seen[None] += batch.num_rows
            for text in batch.column("text").cast(pa.binary()):
                seen.update(terms.keys() & text.as_py().translate(_WORD_BYTES).split())
        numbers = [-1 if word is None else terms[word] for word in seen]
        yield pa.record_batch([pa.array(numbers, pa.int64()), pa.array(seen.values(), pa.int64())], ["term", "n"])

    seen = np.zeros(len(terms) + 1)
    counts = texts.select("text").mapInArrow(count, "term bigint, n bigint").groupBy("term").agg(F.sum("n").alias("n"))
    for r in counts.collect():
        seen[r["term"]] = r["n"]
    return np.log((seen[-1] + 1) / (seen[:-1] + 1)) + 1


class Search:
    """Finds the items of a block in single texts."""

    def __init__(self, block: Block, weights: np.ndarray) -> None:
        self.block, self.weights = block, weights
        #: Weight of each term in each item, all its places together.
        self.table = np.zeros((len(weights), len(block.ids)), np.float32)
        for i, sequence in enumerate(block.sequences):
            np.add.at(self.table[:, i], sequence, weights[sequence])
        self.least = self.table.sum(axis=0) * (LEAST_OVERLAP - ROUNDING)
        # Items of similar length share their passages.
        self.steps = np.array([max(LEAST_STEP, 1 << (len(s) - 1).bit_length()) for s in block.sequences])

    def find(self, text: bytes) -> dict[int, tuple[float, float]]:
        """Overlap and cosine of each item that the text holds, by the item's place in the block."""
        words = text.translate(_WORD_BYTES).split()
        terms = self.block.terms
        present = [terms[w] for w in terms.keys() & words]
        if len(present) < LEAST_WORDS:
            return {}
        possible = np.flatnonzero(self.table[present].sum(axis=0) >= self.least)
        if not len(possible):
            return {}
        hits = np.fromiter((terms.get(w, -1) for w in words), np.int64, len(words))
        best: dict[int, tuple[float, float]] = {}
        for step in np.unique(self.steps[possible]).tolist():
            items = possible[self.steps[possible] == step]
            table, least = self.table[:, items], self.least[items]
            for start in range(0, max(1, len(hits) - (PASSAGE_STEPS - 1) * step), step):
                passage = hits[start : start + PASSAGE_STEPS * step]
                passage = passage[passage >= 0]
                covered = table[np.unique(passage)].sum(axis=0)
                for item in items[covered >= least].tolist():
                    # The answer may stand just outside the passage.
                    around = hits[max(0, start - step) : start + (PASSAGE_STEPS + 1) * step]
                    match = self._compare(item, passage, around)
                    if match:
                        best[item] = max(best.get(item, match), match)
        return best

    def _compare(self, item: int, passage: np.ndarray, around: np.ndarray) -> tuple[float, float] | None:
        sequence, answer = self.block.sequences[item], self.block.answers[item]
        weights, own = self.weights[sequence], self.table[:, item]
        overlap = common_weight(sequence, passage[own[passage] > 0], weights) / weights.sum()
        known = self.weights[answer[np.isin(answer, around)]].sum()
        if overlap < LEAST_OVERLAP - 1e-9 or known < LEAST_ANSWER * self.weights[answer].sum():
            return None
        found = np.bincount(passage, minlength=len(own)) * self.weights
        return min(overlap, 1.0), float(found @ own / np.linalg.norm(found) / np.linalg.norm(own))


def _searches(texts: DataFrame, benchmark: DataFrame) -> Iterator[Search]:
    """One search for each block of the benchmark."""
    answer = F.col("answer").cast("string") if "answer" in benchmark.columns else F.lit(None).cast("string")
    items = benchmark.where("text is not null").select("item_id", "text", answer.alias("answer"))
    blocks = -(-items.count() // BLOCK_ITEMS)
    for number in range(blocks):
        # Equal items fall in one block, where they are merged.
        chosen = items.where(F.pmod(F.xxhash64("text"), F.lit(blocks)) == number).orderBy("item_id")
        block = make_block([tuple(r) for r in chosen.collect()])
        if block.ids:
            yield Search(block, _word_weights(texts, block))


def _holds_none(search: Search) -> Callable[[Column], Column]:
    @F.arrow_udf("boolean")
    def clean(texts: pa.Array) -> pa.Array:
        return pa.array([not search.find(text.as_py()) for text in texts.cast(pa.binary())], pa.bool_())

    return clean


def benchmark_matches(docs: DataFrame, benchmark: DataFrame) -> DataFrame:
    """``doc_id, item_id, overlap, cosine`` of every document that holds a benchmark item.

    ``benchmark`` has ``item_id``, ``text`` and, if known, ``answer``.  Items
    that are NULL or have fewer than three different words match nothing; equal
    items all match.  NULL texts hold no item, repeated rows each give their
    matches, and other columns are ignored.
    """
    texts = docs.select("doc_id", text_or_empty("text").alias("text"))
    schema = f"doc_id {texts.schema['doc_id'].dataType.simpleString()}, item_id bigint, overlap double, cosine double"
    found = docs.sparkSession.createDataFrame([], schema)
    for search in _searches(texts, benchmark):

        def match(batches: Iterator[pa.RecordBatch], search: Search = search) -> Iterator[pa.RecordBatch]:
            for batch in batches:
                matches = [
                    (row, item_id, *figures)
                    for row, text in enumerate(batch.column("text").cast(pa.binary()))
                    for item, figures in search.find(text.as_py()).items()
                    for item_id in search.block.ids[item]
                ]
                rows, ids, overlaps, cosines = zip(*matches) if matches else ((), (), (), ())
                columns = [
                    batch.column("doc_id").take(pa.array(rows, pa.int64())),
                    pa.array(ids, pa.int64()),
                    pa.array(overlaps, pa.float64()),
                    pa.array(cosines, pa.float64()),
                ]
                yield pa.record_batch(columns, ["doc_id", "item_id", "overlap", "cosine"])

        found = found.unionByName(texts.mapInArrow(match, schema))
    return found


def drop_contaminated(docs: DataFrame, benchmark: DataFrame) -> DataFrame:
    """The rows of ``docs`` whose own text holds no benchmark item, with all their columns."""
    texts = docs.select(text_or_empty("text").alias("text"))
    for search in _searches(texts, benchmark):
        docs = docs.where(_holds_none(search)(text_or_empty("text")))
    return docs


def run_benchmark_matches(spark: SparkSession, source_dir: str) -> DataFrame:
    """Benchmark items in all documents."""
    return benchmark_matches(read_documents(spark, source_dir), spark.read.parquet(f"{source_dir}/benchmark.parquet"))
