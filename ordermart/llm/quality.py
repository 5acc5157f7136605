"""Quality scores of documents: kernel ridge regression on text statistics.

Each text is described by a few statistics: how long its words are, how much
of it is upper case or unusual signs, how often words and lines repeat.  A
Gaussian kernel over those statistics is approximated by random Fourier
features, so the regression is a small linear system.  Every task sums the
normal equations of its labelled rows and Spark adds the sums up; no row
leaves its task, whatever the number of labels.  Scores are then calibrated
by isotonic regression over a fixed grid of raw scores, so that they read as
the share of good documents.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass
from operator import eq

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ordermart.llm.text import fold, read_documents, text_or_empty
from ordermart.session import ensure_checkpoint_dir

#: Documents with a lower score are rejected.
LEAST_SCORE = 0.3
#: Labels of this fold are held out.
FOLDS, HELD_OUT = 5, 0
FEATURES = 192
#: Width of the Gaussian kernel, in the scaled units of the statistics.
KERNEL_WIDTH = 0.5
RIDGE = 1e-3
#: Steps of the grid on which raw scores from -0.5 to 1.5 are calibrated.
GRID = 400

_LETTERS = np.zeros(256, np.int64)
_LETTERS[ord("a") : ord("z") + 1] = 1
_LETTERS[128:] = 1
_LETTERS[ord("A") : ord("Z") + 1] = 2
_LETTERS[ord("0") : ord("9") + 1] = 3
_LETTERS[[9, 10, 11, 12, 13, 32]] = 4
_LETTERS[[ord(c) for c in ".,;:'\"-?()"]] = 5


def statistics(text: bytes) -> list[float]:
    """Statistics of a UTF-8 text, each scaled to about 0 to 1."""
    words = text.split()
    if not words:
        return [0.0] * 10
    signs, lower, upper, digits, spaces, stops = np.bincount(
        _LETTERS[np.frombuffer(text, np.uint8)], minlength=6
    ).tolist()
    lines = [line for line in text.split(b"\n") if line]
    count, size = len(words), len(text)
    return [
        min(np.log1p(count) / 10, 1.0),
        min((size - spaces) / count / 20, 1.0),
        upper / max(lower + upper, 1),
        min(signs / count / 2, 1.0),
        digits / size,
        min(stops / count, 1.0),
        len(set(words)) / count,
        sum(map(eq, words, words[1:])) / count,
        1 - len(set(lines)) / max(len(lines), 1),
        min(np.log1p(size / max(len(lines), 1)) / 10, 1.0),
    ]


def with_statistics(docs: DataFrame, text_col: str = "text", column: str = "statistics") -> DataFrame:
    """``docs`` with the statistics of each whole text; NULL text is read as empty."""

    @F.arrow_udf("array<double>")
    def measure(texts: pa.Array) -> pa.Array:
        return pa.array([statistics(x.as_py()) for x in texts.cast(pa.binary())], pa.list_(pa.float64()))

    return docs.withColumn(column, measure(text_or_empty(text_col)))


def _matrix(lists: pa.Array) -> np.ndarray:
    return np.asarray(lists.flatten()).reshape(len(lists), -1)


def _features(rows: np.ndarray) -> np.ndarray:
    """Random Fourier features of a Gaussian kernel, with a constant."""
    draw = np.random.default_rng(0)
    directions = draw.normal(size=(rows.shape[1], FEATURES)) / KERNEL_WIDTH
    waves = np.cos(rows @ directions + draw.uniform(0, 2 * np.pi, FEATURES)) * (2 / FEATURES) ** 0.5
    return np.hstack([waves, np.ones((len(rows), 1))])


def _sum_equations(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Normal equations of the task's rows, one row of the matrix per record."""
    total = np.zeros((FEATURES + 1, FEATURES + 2))
    for batch in batches:
        if batch.num_rows:
            x = _features(_matrix(batch.column("statistics")))
            y = np.asarray(batch.column("label"), dtype=float)
            total += x.T @ np.column_stack([x, y])
    yield pa.record_batch([pa.array(range(FEATURES + 1)), pa.array(total.tolist())], ["row", "sums"])


@dataclass
class QualityModel:
    weights: np.ndarray
    levels: np.ndarray

    def raw_steps(self, rows: np.ndarray) -> np.ndarray:
        raw = _features(rows) @ self.weights
        return np.clip((raw + 0.5) / 2 * GRID, 0, GRID - 1).astype(np.int64)

    def scores(self, rows: np.ndarray) -> np.ndarray:
        return self.levels[self.raw_steps(rows)]


def isotonic(sums: np.ndarray, counts: np.ndarray) -> np.ndarray:
    """Non-decreasing means closest to ``sums / counts``; empty steps take their neighbours' mean."""
    blocks: list[list[float]] = []
    for i in np.flatnonzero(counts):
        blocks.append([sums[i], counts[i], i])
        while len(blocks) > 1 and blocks[-2][0] * blocks[-1][1] >= blocks[-1][0] * blocks[-2][1]:
            total, count, _ = blocks.pop()
            blocks[-1][0] += total
            blocks[-1][1] += count
    if not blocks:
        return np.full(len(counts), 0.5)
    return np.interp(np.arange(len(counts)), [b[2] for b in blocks], [b[0] / b[1] for b in blocks])


def fit_quality(measured: DataFrame) -> QualityModel:
    """Model of ``label`` (0 or 1) from ``statistics``; without any row it scores 0.5."""
    measured = measured.select("statistics", F.col("label").cast("double").alias("label"))
    parts = measured.mapInArrow(_sum_equations, "row bigint, sums array<double>")
    columns = [F.sum(F.col("sums")[i]).alias(f"s{i}") for i in range(FEATURES + 2)]
    sums = parts.groupBy("row").agg(*columns).orderBy("row").toArrow()
    if not sums.num_rows:
        return QualityModel(np.zeros(FEATURES + 1), np.full(GRID, 0.5))
    equations = np.column_stack([sums.column(i + 1).to_numpy() for i in range(FEATURES + 2)])
    rows = max(equations[-1, -2], 1.0)
    left = equations[:, :-1] / rows + RIDGE * np.diag([1.0] * FEATURES + [1e-6])
    model = QualityModel(np.linalg.solve(left, equations[:, -1] / rows), np.zeros(GRID))

    @F.arrow_udf("int")
    def step(statistics: pa.Array) -> pa.Array:
        return pa.array(model.raw_steps(_matrix(statistics)), pa.int32())

    steps = measured.select(step("statistics").alias("step"), "label").groupBy("step")
    good, count = np.zeros(GRID), np.zeros(GRID)
    for r in steps.agg(F.sum("label").alias("good"), F.count("label").alias("rows")).collect():
        good[r["step"]], count[r["step"]] = r["good"], r["rows"]
    model.levels = isotonic(good, count)
    return model


def with_quality(measured: DataFrame, model: QualityModel, column: str = "score") -> DataFrame:
    """``measured`` with the score of its ``statistics``, 0 to 1, higher for better text."""

    @F.arrow_udf("double")
    def score(statistics: pa.Array) -> pa.Array:
        return pa.array(model.scores(_matrix(statistics)), pa.float64())

    return measured.withColumn(column, score("statistics"))


def _labelled(measured: DataFrame, labels: DataFrame) -> DataFrame:
    """Statistics and labels of the rows that may be learnt from."""
    known = labels.where(F.col("quality").isNotNull() & (fold("doc_id", FOLDS) != HELD_OUT))
    return measured.join(known.select("doc_id", F.col("quality").alias("label")), "doc_id").select("statistics", "label")


def score_quality(docs: DataFrame, labels: DataFrame) -> DataFrame:
    """``doc_id, held_out, score, predicted`` of every row of ``docs``.

    ``labels`` has ``doc_id`` and ``quality``; labels that are NULL, of unknown
    documents or of the held-out fold are not used.  Empty texts are scored
    like others, repeated rows each get a row, and without labels all score 0.5.
    """
    ensure_checkpoint_dir(docs.sparkSession)
    measured = with_statistics(docs.select("doc_id", "text")).select("doc_id", "statistics").checkpoint()
    model = fit_quality(_labelled(measured, labels))
    return with_quality(measured, model).select(
        "doc_id",
        (fold("doc_id", FOLDS) == HELD_OUT).alias("held_out"),
        "score",
        (F.col("score") >= LEAST_SCORE).cast("int").alias("predicted"),
    )


def drop_low_quality(docs: DataFrame, labels: DataFrame) -> DataFrame:
    """The rows of ``docs`` that the model doesn't reject, with all their columns."""
    model = fit_quality(_labelled(with_statistics(docs.select("doc_id", "text")), labels))
    scored = with_quality(with_statistics(docs, column="statistics"), model, "quality_score")
    return scored.where(F.col("quality_score") >= LEAST_SCORE).select(docs.columns)


def run_score_quality(spark: SparkSession, source_dir: str) -> DataFrame:
    """Quality score of every document."""
    return score_quality(read_documents(spark, source_dir), spark.read.parquet(f"{source_dir}/labels.parquet"))
