"""Document likelihood under a unigram model over all subword segmentations.

An existing subword vocabulary gives the pieces.  A word's probability is the
sum over every way to cut it into pieces, found by a forward recursion in log
space; a document's is the product over its words, each read with a leading
word mark, and an end.  Piece probabilities start from the vocabulary's own
scores and are fitted to the training documents by one pass of expected
counts over all segmentations.

The corpus is first reduced to one row per distinct word, so a segmentation
lattice is built once per word, whatever the number of documents, and sorted
words build the lattice of an opening that they share only once.  Scores
come back to documents in two ways: the ``FREQUENT_WORDS`` most common words,
a table of bounded size, are looked up where the documents are read, and
every other word is joined.
"""

from __future__ import annotations

import os
from collections import Counter
from collections.abc import Iterable, Iterator
from functools import lru_cache
from itertools import repeat
from math import exp, log

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ordermart.llm.text import fold, read_documents, text_or_empty
from ordermart.session import ensure_checkpoint_dir

#: Documents of this fold are held out.
FOLDS, HELD_OUT = 7, 2
#: Words that are looked up instead of joined, and their most bytes.
FREQUENT_WORDS, FREQUENT_BYTES = 65_536, 64
#: Distinct words that a task counts before it passes the counts on.
COUNTED_WORDS = 300_000
#: The word that stands for the end of a document; no real word is empty.
END = b""
WORD_MARK = "▁"
#: Added to the expected count of every piece, so none is impossible.
SMOOTHING = 0.1


@lru_cache(maxsize=2)
def load_pieces(path: str) -> tuple[dict[str, int | None], list[int], np.ndarray]:
    """Pieces by text, the pieces of the 256 bytes, and the log of the starting probabilities.

    Endings of pieces that are no pieces themselves are listed with None.
    Scores of this kind of vocabulary rank the pieces, so a piece starts with a
    probability in inverse proportion to its rank.
    """
    import sentencepiece

    model = sentencepiece.SentencePieceProcessor(model_file=path)
    pieces, of_byte, ranks = {}, [0] * 256, np.full(model.get_piece_size() + 1, float(model.get_piece_size()))
    for i in range(model.get_piece_size()):
        if model.is_byte(i):
            of_byte[int(model.id_to_piece(i)[3:-1], 16)] = i
        elif not model.is_control(i) and not model.is_unknown(i):
            pieces[model.id_to_piece(i)] = i
            ranks[i] = 1 - model.get_score(i)
    endings = {piece[at:]: None for piece in pieces for at in range(1, len(piece))}
    weights = 1 / (ranks + 1)
    return endings | pieces, of_byte, np.log(weights / weights.sum())


def default_pieces() -> str:
    return os.path.join(os.environ["TOKENIZER_DIR"], "piece_bpe_32k.model")


class Lattice:
    """All segmentations of words; the last entry of ``log_probs`` is the end of a document.

    Words may come in any order, but sorted ones are fast: what the recursion
    found for the opening that a word shares with the one before is kept.
    """

    def __init__(self, path: str, log_probs: np.ndarray | None = None) -> None:
        pieces, of_byte, start = load_pieces(path)
        self.log_probs = start if log_probs is None else log_probs
        values = self.log_probs.tolist()
        self.pieces = {text: None if i is None else ((i,), values[i]) for text, i in pieces.items()}
        self.bytes = [(i, values[i]) for i in of_byte]

    def _arcs(self, text: str, end: int) -> list[tuple[int, tuple[int, ...], float]]:
        """Start, piece ids and log probability of each arc into ``end``."""
        pieces, arcs = self.pieces, []
        for start in range(end - 1, -1, -1):
            part = text[start:end]
            if part not in pieces:
                break
            if found := pieces[part]:
                arcs.append((start, *found))
        if not arcs or arcs[0][0] != end - 1:
            # A character without a piece of its own is spelled in bytes.
            spelled = [self.bytes[b] for b in text[end - 1].encode("utf-8", "replace")]
            arcs.append((end - 1, tuple(i for i, _ in spelled), sum(p for _, p in spelled)))
        return arcs

    def log_probabilities(self, words: Iterable[bytes]) -> Iterator[float]:
        """For each word, the natural log of the summed probability of all segmentations."""
        before, forward = "", [0.0]
        for word in words:
            if word == END:
                yield float(self.log_probs[-1])
                continue
            text = WORD_MARK + word.decode("utf-8", "replace")
            shared = len(os.path.commonprefix((before, text)))
            del forward[shared + 1 :]
            for end in range(shared + 1, len(text) + 1):
                terms = [forward[start] + p for start, _, p in self._arcs(text, end)]
                most = max(terms)
                forward.append(most if len(terms) == 1 else most + log(sum([exp(t - most) for t in terms])))
            before = text
            yield forward[-1]

    def expected_uses(self, counted: Iterable[tuple[bytes, int]]) -> np.ndarray:
        """Expected uses of each piece in all segmentations of words that occur so many times."""
        expected = [0.0] * len(self.log_probs)
        # For each position: log probability up to it, the share of each arc
        # into it, and how many words pass it.
        before, forward, shares, passing = "", [0.0], [[]], [0.0]

        def leave(position: int) -> None:
            """Hand on the words that passed the positions after this one."""
            while len(passing) > position + 1:
                words = passing.pop()
                forward.pop()
                for start, ids, share in shares.pop():
                    passing[start] += words * share
                    for i in ids:
                        expected[i] += words * share

        for word, count in counted:
            if word == END:
                expected[-1] += count
                continue
            text = WORD_MARK + word.decode("utf-8", "replace")
            shared = len(os.path.commonprefix((before, text)))
            leave(shared)
            for end in range(shared + 1, len(text) + 1):
                arcs = self._arcs(text, end)
                terms = [forward[start] + p for start, _, p in arcs]
                most = max(terms)
                weights = [exp(t - most) for t in terms]
                total = sum(weights)
                forward.append(most + log(total))
                shares.append([(start, ids, w / total) for (start, ids, _), w in zip(arcs, weights)])
                passing.append(0.0)
            passing[-1] += count
            before = text
        leave(0)
        return np.array(expected)


def _count_words(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Uses of each word, all and in training documents, summed within the task."""

    def flush() -> pa.RecordBatch:
        words = list(uses[True].keys() | uses[False].keys())
        learnt, other = ([uses[kind][w] for w in words] for kind in (True, False))
        columns = [pa.array(words, pa.binary()), pa.array(learnt, pa.int64()), pa.array(other, pa.int64())]
        return pa.record_batch(columns, ["word", "learnt", "other"])

    uses = {True: Counter(), False: Counter()}
    for batch in batches:
        for text, learn in zip(batch.column("text").cast(pa.binary()), batch.column("learn").to_pylist()):
            uses[learn].update(text.as_py().lower().split())
            uses[learn][END] += 1
            if len(uses[True]) + len(uses[False]) > COUNTED_WORDS:
                yield flush()
                uses = {True: Counter(), False: Counter()}
    yield flush()


def fit_pieces(words: DataFrame, pieces: str) -> np.ndarray:
    """Log probabilities of the pieces and the end, from words and their counts in training documents."""
    size = len(load_pieces(pieces)[2])

    def expect(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        counted = (pair for b in batches for pair in zip(b.column("word").to_pylist(), b.column("learnt").to_pylist()))
        expected = Lattice(pieces).expected_uses(counted)
        used = np.flatnonzero(expected)
        yield pa.record_batch([pa.array(used), pa.array(expected[used])], ["piece", "uses"])

    uses = np.full(size, SMOOTHING)
    parts = words.where("learnt > 0").select("word", "learnt").mapInArrow(expect, "piece bigint, uses double")
    for r in parts.groupBy("piece").agg(F.sum("uses").alias("uses")).collect():
        uses[r["piece"]] += r["uses"]
    return np.log(uses / uses.sum())


def score_documents(docs: DataFrame, pieces: str | None = None) -> DataFrame:
    """Log10 probability of every document's text, and of a plain word model.

    Returns ``doc_id, held_out, n_tokens, n_known, train_tokens, base_score,
    score``.  ``base_score`` is a word unigram with one added to each count.
    NULL text is read as empty, which has only its end.  Rows with the same
    identifier are taken as parts of one document; an empty table gives none.
    """
    ensure_checkpoint_dir(docs.sparkSession)
    path = pieces or default_pieces()
    texts = docs.select("doc_id", text_or_empty("text").alias("text"))
    learn = (fold("doc_id", FOLDS) != HELD_OUT).alias("learn")

    words = (
        texts.select("text", learn)
        .mapInArrow(_count_words, "word binary, learnt bigint, other bigint")
        .groupBy("word")
        .agg(F.sum("learnt").alias("learnt"), F.sum("other").alias("other"))
        .sortWithinPartitions("word")
        .checkpoint()
    )
    totals = words.agg(F.coalesce(F.sum("learnt"), F.lit(0)).alias("tokens"), F.count_if(F.col("learnt") > 0).alias("distinct"))
    tokens, distinct = totals.first()
    log_probs = fit_pieces(words, path)

    @F.arrow_udf("double")
    def lattice_score(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        lattice = Lattice(path, log_probs)
        for batch in batches:
            yield pa.array([p / log(10) for p in lattice.log_probabilities(batch.to_pylist())], pa.float64())

    scored = words.select(
        "word",
        (F.col("learnt") + F.col("other")).alias("uses"),
        (F.col("learnt") > 0).alias("known"),
        F.log10((F.col("learnt") + 1) / F.lit(float(tokens + distinct + 1))).alias("base"),
        lattice_score("word").alias("lattice"),
    ).checkpoint()
    frequent = (
        scored.where(F.octet_length("word") <= FREQUENT_BYTES).orderBy(F.desc("uses"), "word").limit(FREQUENT_WORDS)
    )
    table = frequent.select("word", "known", "base", "lattice").toArrow()
    # One more column of zeros takes the words that aren't frequent.
    values = np.array([[*table.column(c).cast("double").to_pylist(), 0.0] for c in ("known", "base", "lattice")])
    looked_up = docs.sparkSession.sparkContext.broadcast(
        ({word: i for i, word in enumerate(table.column("word").to_pylist())}, values)
    )

    def look_up(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        """One row with the sums over frequent words per document, and one per other word."""
        places, values = looked_up.value
        for batch in batches:
            for at in range(0, batch.num_rows, 500):
                part = batch.slice(at, 500)
                sums, rare_ids, rare = [], [], []
                for i, text in enumerate(part.column("text").cast(pa.binary())):
                    words = [*text.as_py().lower().split(), END]
                    found = np.fromiter(map(places.get, words, repeat(len(places))), np.int64, len(words))
                    others = Counter([words[k] for k in np.flatnonzero(found == len(places)).tolist()])
                    rare_ids += [i] * len(others)
                    rare += others.items()
                    sums.append((len(words) - others.total(), *values[:, found].sum(axis=1).tolist()))
                rows = [(None, n, int(known), base, lattice) for n, known, base, lattice in sums]
                rows += [(word, uses, 0, 0.0, 0.0) for word, uses in rare]
                columns = [part.column("doc_id").take(pa.array([*range(part.num_rows), *rare_ids], pa.int64()))]
                kinds = (pa.binary(), pa.int64(), pa.int64(), pa.float64(), pa.float64())
                columns += [pa.array(x, kind) for x, kind in zip(zip(*rows), kinds)]
                yield pa.record_batch(columns, ["doc_id", "word", "n", "known", "base", "lattice"])

    id_type = texts.schema["doc_id"].dataType.simpleString()
    uses = texts.mapInArrow(
        look_up, f"doc_id {id_type}, word binary, n bigint, known bigint, base double, lattice double"
    ).checkpoint()
    joined = uses.where("word is not null").select("doc_id", "word", "n").join(scored, "word").select(
        "doc_id",
        "n",
        F.when(F.col("known"), F.col("n")).otherwise(0).alias("known"),
        (F.col("n") * F.col("base")).alias("base"),
        (F.col("n") * F.col("lattice")).alias("lattice"),
    )
    sums = uses.where("word is null").drop("word").unionByName(joined).groupBy("doc_id")
    return sums.agg(*[F.sum(c).alias(c) for c in ("n", "known", "base", "lattice")]).select(
        "doc_id",
        (fold("doc_id", FOLDS) == HELD_OUT).alias("held_out"),
        F.col("n").alias("n_tokens"),
        F.col("known").alias("n_known"),
        F.lit(tokens).cast("bigint").alias("train_tokens"),
        F.col("base").alias("base_score"),
        F.col("lattice").alias("score"),
    )


def run_score_documents(spark: SparkSession, source_dir: str) -> DataFrame:
    """Likelihood of every document."""
    return score_documents(read_documents(spark, source_dir))
