"""Toxicity scores learnt from confirmed toxic documents and unlabelled text.

Nobody labels harmless text reliably, so the classifier never sees a
confirmed negative.  It minimises the non-negative positive-unlabelled risk:
the loss on toxic documents, weighted by the class prior, plus the loss of
calling unlabelled text harmless, less the part that the toxic documents
hidden in it account for.  That difference estimates the loss on harmless
text; where it falls below zero the model has begun to learn single
documents, and the step is taken the other way.

The model is logistic over the words, and openings of words, that toxic documents use, trained with
numpy on a bounded sample; every document is then scored in full.
"""

from __future__ import annotations

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ordermart.llm.text import fold, read_documents, text_or_empty

LEAST_SCORE = 0.7
#: Labels of this fold are held out.
FOLDS, HELD_OUT = 3, 1
#: Toxic and unlabelled documents, each, that the classifier is trained on.
SAMPLE = 10_000
#: Terms that can become features, most frequent in toxic documents first.
VOCABULARY = 256
#: Share of the toxic documents that a feature occurs in, and their least number.
LEAST_SHARE, LEAST_DOCS = 0.01, 3
#: A word that only toxic documents use is one over the prior times as frequent
#: among them as in unlabelled text; a feature reaches at least this part of that.
LEAST_LIFT = 0.4
#: Standard deviations by which a feature exceeds its frequency in unlabelled text.
LEAST_EVIDENCE = 5.0
STEPS, RATE, DECAY = 1000, 0.05, 1e-6

#: Bytes in the openings of words.
OPENINGS = (4, 5, 6)

#: ASCII upper case becomes lower case, and ASCII signs become spaces.
_WORD_BYTES = bytes(b if chr(b).isalnum() or b >= 128 else 32 for b in range(128)).lower() + bytes(range(128, 256))


def terms(text: bytes) -> set[bytes]:
    """The distinct words of a UTF-8 text and their openings, marked by a hyphen.

    Inflected forms share an opening, so a form that no example uses is known too.
    """
    words = set(text.translate(_WORD_BYTES).split())
    return words.union(*({word[:n] + b"-" for word in words if len(word) > n} for n in OPENINGS))


def _sample(docs: DataFrame, ids: DataFrame, size: int) -> DataFrame:
    """Distinct terms of the documents whose hashed identifiers come first, ``size`` at most."""

    @F.arrow_udf("array<binary>")
    def distinct_terms(texts: pa.Array) -> pa.Array:
        return pa.array([list(terms(x.as_py())) for x in texts.cast(pa.binary())], pa.list_(pa.binary()))

    chosen = ids.select("doc_id").distinct().orderBy(F.xxhash64("doc_id"), "doc_id").limit(size)
    texts = docs.join(F.broadcast(chosen), "doc_id").select(text_or_empty("text").alias("text"))
    return texts.select(distinct_terms("text").alias("terms"))


def train_non_negative(toxic: np.ndarray, unlabelled: np.ndarray, prior: float) -> np.ndarray:
    """Weights, the last one constant, that minimise the non-negative risk.

    Rows are documents and columns are words, 1 where a word occurs.
    """
    toxic, unlabelled = (np.hstack([x, np.ones((len(x), 1), x.dtype)]) for x in (toxic, unlabelled))
    weights = np.zeros(toxic.shape[1], toxic.dtype)
    mean, square = np.zeros_like(weights), np.zeros_like(weights)
    for step in range(1, STEPS + 1):
        on_toxic, on_unlabelled = (1 / (1 + np.exp(-np.clip(x @ weights, -30, 30))) for x in (toxic, unlabelled))
        # The sigmoid loss is bounded, so no single document dominates the risk.
        pull = prior * toxic.T @ (on_toxic * (1 - on_toxic)) / len(toxic)
        harmless = unlabelled.T @ (on_unlabelled * (1 - on_unlabelled)) / len(unlabelled) - pull
        risk_on_harmless = on_unlabelled.mean() - prior * on_toxic.mean()
        gradient = harmless - pull if risk_on_harmless >= 0 else -harmless
        gradient = gradient + DECAY * np.append(weights[:-1], 0)
        mean, square = 0.9 * mean + 0.1 * gradient, 0.999 * square + 0.001 * gradient**2
        weights -= RATE * (mean / (1 - 0.9**step)) / (np.sqrt(square / (1 - 0.999**step)) + 1e-8)
    return weights


def fit_toxicity(docs: DataFrame, labels: DataFrame) -> tuple[dict[bytes, float], float]:
    """Weight of each word, and the constant, learnt outside the held-out fold."""
    learnt = labels.where(F.col("toxic").isNotNull() & (fold("doc_id", FOLDS) != HELD_OUT))
    counts = learnt.agg(F.count_if(F.col("toxic") == 1).alias("toxic"), F.count(F.lit(1)).alias("rows")).first()
    if not counts["toxic"]:
        return {}, -5.0
    prior = counts["toxic"] / counts["rows"]
    toxic = _sample(docs, learnt.where("toxic = 1"), SAMPLE).cache()
    others = _sample(docs, docs.where(fold("doc_id", FOLDS) != HELD_OUT), SAMPLE).cache()

    def share(sample: DataFrame, name: str) -> DataFrame:
        return sample.select(F.explode("terms").alias("word")).groupBy("word").agg(F.count(F.lit(1)).alias(name))

    sizes = toxic.count(), others.count()
    if not all(sizes):
        return {}, -5.0
    least = max(LEAST_DOCS, LEAST_SHARE * sizes[0])
    telling = (
        share(toxic, "in_toxic")
        .where(F.col("in_toxic") >= least)
        .join(share(others, "in_others"), "word", "left")
        .withColumn("expected", (F.coalesce("in_others", F.lit(0)) + 0.5) * (sizes[0] / sizes[1]))
        .where(F.col("in_toxic") * prior >= LEAST_LIFT * F.col("expected"))
        .where(F.col("in_toxic") - F.col("expected") >= LEAST_EVIDENCE * F.sqrt("expected"))
        .orderBy(F.desc("in_toxic"), "expected", "word")
        .limit(VOCABULARY)
    )
    vocabulary = {bytes(r["word"]): i for i, r in enumerate(telling.collect())}

    @F.arrow_udf("array<int>")
    def positions(lists: pa.Array) -> pa.Array:
        return pa.array([[vocabulary[w] for w in x.as_py() if w in vocabulary] for x in lists], pa.list_(pa.int32()))

    def matrix(sample: DataFrame) -> np.ndarray:
        rows = sample.select(positions("terms").alias("at")).toArrow().column("at").to_pylist()
        out = np.zeros((len(rows), len(vocabulary)), np.float32)
        for i, at in enumerate(rows):
            out[i, at] = 1
        return out

    weights = train_non_negative(matrix(toxic), matrix(others), prior)
    toxic.unpersist()
    others.unpersist()
    return {word: float(weights[i]) for word, i in vocabulary.items()}, float(weights[-1])


def score_toxicity(docs: DataFrame, labels: DataFrame) -> DataFrame:
    """``doc_id, held_out, score, predicted`` of every row of ``docs``.

    ``labels`` has ``doc_id`` and ``toxic``; NULL labels and those of the
    held-out fold are not used.  NULL text is read as empty, repeated rows
    each get a row, and without toxic examples every score is near 0.
    """
    weights, constant = fit_toxicity(docs, labels)

    @F.arrow_udf("double")
    def score(texts: pa.Array) -> pa.Array:
        known = weights.keys()
        sums = [constant + sum(weights[w] for w in known & terms(x.as_py())) for x in texts.cast(pa.binary())]
        return pa.array(1 / (1 + np.exp(-np.clip(np.array(sums, float), -30, 30))))

    return docs.select("doc_id", score(text_or_empty("text")).alias("score")).select(
        "doc_id",
        (fold("doc_id", FOLDS) == HELD_OUT).alias("held_out"),
        "score",
        (F.col("score") >= LEAST_SCORE).cast("int").alias("predicted"),
    )


def run_score_toxicity(spark: SparkSession, source_dir: str) -> DataFrame:
    """Toxicity score of every document."""
    return score_toxicity(read_documents(spark, source_dir), spark.read.parquet(f"{source_dir}/labels.parquet"))
