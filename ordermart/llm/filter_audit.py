"""What each filter of a corpus removes, whatever the order of the filters.

Filters overlap: a short text is often also a repeated one.  The one applied
first gets the credit, so counts of removed documents say little about a single
filter.  This audit counts documents once, by the set of filters that they
fail.  From those counts follows how many documents any coalition of filters
removes, and with it every step of every order.  Each filter's fair share is
its Shapley value: the mean of what it removes over all orders.  It is the
solution of a least squares problem over the coalitions, weighted by the Shapley
kernel and bound to divide all removed documents, and is solved in fractions.
"""

from __future__ import annotations

from collections.abc import Iterator
from fractions import Fraction
from functools import lru_cache
from itertools import permutations
from math import comb, factorial

import pandas as pd
from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from ordermart.llm.text import read_documents, text_or_empty

FILTERS = "ABCDE"
#: Fewest words of a text.
LEAST_WORDS = 50
#: Least share of different words, and greatest share of capital letters, in percent.
LEAST_DISTINCT, MOST_CAPITALS = 65, 5
#: Signs that no text may hold.
SIGNS = "[#$%&*|]"

STEPS = (
    "part string, filter_order string, step int, kept bigint, removed bigint, redundant bigint, "
    "unique_fails bigint, good_lost bigint, toxic_lost bigint, shapley bigint"
)


def own_failures(text: Column) -> Column:
    """The filters that a text fails by itself, as bits: A (1) to D (8)."""
    words = F.array_remove(F.split(text, r"[\x20\x09-\x0D]+"), "")
    tests = [
        F.size(words) < LEAST_WORDS,
        100 * F.size(F.array_distinct(words)) < LEAST_DISTINCT * F.size(words),
        100 * F.regexp_count(text, F.lit("[A-Z]")) > MOST_CAPITALS * F.length(text),
        text.rlike(SIGNS),
    ]
    return sum((test.cast("int") * (1 << i) for i, test in enumerate(tests)), F.lit(0))


def count_failures(docs: DataFrame, labels: DataFrame) -> DataFrame:
    """Documents by part and failed filters: ``part, failed, docs, good, toxic``.

    Of equal texts, all but those with the smallest identifier fail filter E.
    Rows are summed up before texts are compared, so a text that fills a third
    of the corpus is a few rows by then.
    """
    body = text_or_empty("text")
    texts = docs.select(
        "doc_id",
        F.coalesce(F.col("source").cast("string"), F.lit("")).alias("part"),
        F.sha2(body, 256).alias("digest"),
        own_failures(body).alias("failed"),
    )
    known = labels.groupBy("doc_id").agg(
        F.max(F.col("quality") == 1).alias("good"), F.max(F.col("toxic") == 1).alias("toxic")
    )
    alike = ["digest", "part", "failed", "good", "toxic"]
    rows = (
        texts.join(known, "doc_id", "left")
        .select("doc_id", "digest", "part", "failed", *[F.coalesce(c, F.lit(False)).alias(c) for c in ("good", "toxic")])
        .groupBy("doc_id", *alike)
        .agg(F.count(F.lit(1)).alias("rows"))
        # NULL identifiers come after all others.
        .groupBy(*alike)
        .agg(
            F.sum("rows").alias("rows"),
            F.min(F.struct(F.col("doc_id").isNull().alias("unknown"), "doc_id", "rows")).alias("first"),
        )
    )
    first = F.struct("first.unknown", "first.doc_id")
    originals = F.when(first == F.min(first).over(Window.partitionBy("digest")), F.col("first.rows")).otherwise(0)
    split = rows.withColumn("originals", originals).select(
        "part",
        "good",
        "toxic",
        F.explode(
            F.array(
                F.struct(F.col("failed"), F.col("originals").alias("docs")),
                F.struct((F.col("failed") + 16).alias("failed"), (F.col("rows") - F.col("originals")).alias("docs")),
            )
        ).alias("counted"),
    )
    docs_in = F.col("counted.docs")
    return split.groupBy("part", F.col("counted.failed").alias("failed")).agg(
        F.sum(docs_in).alias("docs"),
        F.sum(F.when(F.col("good"), docs_in).otherwise(0)).alias("good"),
        F.sum(F.when(F.col("toxic"), docs_in).otherwise(0)).alias("toxic"),
    )


def solve(equations: list[list[Fraction]]) -> list[Fraction]:
    """The exact solution of linear equations, each given as its factors and right side."""
    rows = [list(row) for row in equations]
    for i in range(len(rows)):
        pivot = next(r for r in range(i, len(rows)) if rows[r][i])
        rows[i], rows[pivot] = rows[pivot], rows[i]
        rows[i] = [x / rows[i][i] for x in rows[i]]
        for r in range(len(rows)):
            if r != i and rows[r][i]:
                rows[r] = [x - rows[r][i] * y for x, y in zip(rows[r], rows[i])]
    return [row[-1] for row in rows]


def shapley_values(removed: list[int], filters: int = len(FILTERS)) -> list[Fraction]:
    """Each filter's share of ``removed``, which has the total of every coalition of filters, by bits.

    The shares are the additive game closest to the totals under the Shapley
    kernel, among those that divide the total of all filters.
    """
    everyone = (1 << filters) - 1
    members = [[s >> i & 1 for i in range(filters)] for s in range(everyone + 1)]
    equations = [[Fraction(0)] * (filters + 2) for _ in range(filters)]
    for coalition in range(1, everyone):
        size = sum(members[coalition])
        weight = Fraction(filters - 1, comb(filters, size) * size * (filters - size))
        for i in filter(members[coalition].__getitem__, range(filters)):
            for j in range(filters):
                equations[i][j] += weight * members[coalition][j]
            equations[i][-1] += weight * removed[coalition]
    for equation in equations:
        equation[filters] = Fraction(1)  # the multiplier of the last condition
    return solve([*equations, [*[Fraction(1)] * filters, Fraction(0), Fraction(removed[everyone])]])[:filters]


@lru_cache(maxsize=1)
def filter_orders() -> list[tuple[str, list[int]]]:
    """Every order of the filters, by name and by number."""
    return [("".join(FILTERS[i] for i in order), list(order)) for order in permutations(range(len(FILTERS)))]


def _audit_parts(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
    names = [column.split()[0] for column in STEPS.split(", ")]
    everyone = (1 << len(FILTERS)) - 1
    for batch in batches:
        for part in batch.itertuples():
            # What each coalition removes: the documents that fail any of its filters.
            docs, good, toxic = (
                [sum(row[value] for row in part.counts if row["failed"] & s) for s in range(everyone + 1)]
                for value in ("docs", "good", "toxic")
            )
            total = sum(row["docs"] for row in part.counts)
            shares = [int(share * factorial(len(FILTERS))) for share in shapley_values(docs)]
            rows = []
            for name, order in filter_orders():
                before = 0
                for step, i in enumerate(order, 1):
                    after = before | 1 << i
                    removed = docs[after] - docs[before]
                    rows.append(
                        (
                            part.part,
                            name,
                            step,
                            total - docs[after],
                            removed,
                            docs[1 << i] - removed,
                            docs[everyone] - docs[everyone ^ 1 << i],
                            good[after] - good[before],
                            toxic[after] - toxic[before],
                            shares[i],
                        )
                    )
                    before = after
            yield pd.DataFrame(rows, columns=names)


def audit_filters(docs: DataFrame, labels: DataFrame) -> DataFrame:
    """Every step of every order of the filters, for each source of ``docs``.

    A text fails A with under ``LEAST_WORDS`` words, B when under
    ``LEAST_DISTINCT`` percent of them differ, C when over ``MOST_CAPITALS``
    percent of it are capital letters, D when it holds one of ``SIGNS``, and E
    when a row with a smaller identifier has the same text.

    ``part`` is the source, '' for NULL.  ``kept`` counts the part's documents
    after the step, ``removed`` those that it takes out, ``redundant`` those
    that fail its filter but were gone before, ``unique_fails`` those that fail
    no other filter; ``good_lost`` and ``toxic_lost`` are the removed ones with
    ``quality`` or ``toxic`` 1 in ``labels``.  ``shapley`` is the filter's share
    of all removed documents, times the number of orders, which makes it whole.

    NULL text is read as empty.  Repeated rows count each; those with the
    smallest identifier of their text all pass E.  A document without a label
    is neither good nor toxic, an empty table gives no rows, and other columns
    are ignored.
    """
    counts = count_failures(docs, labels).groupBy("part").agg(
        F.collect_list(F.struct("failed", "docs", "good", "toxic")).alias("counts")
    )
    return counts.mapInPandas(_audit_parts, STEPS)


def run_audit_filters(spark: SparkSession, source_dir: str) -> DataFrame:
    """The audit of the five filters over all documents."""
    return audit_filters(read_documents(spark, source_dir), spark.read.parquet(f"{source_dir}/labels.parquet"))
