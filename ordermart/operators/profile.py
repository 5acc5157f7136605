"""Profiling operators: per-column statistics and coded-text variants.

Each table's counts, minima and maxima come from one aggregate over all its
columns; the one-row result is unpivoted with ``stack``.  Exact distinct
counts are one single-column aggregate per column, which shuffles only each
map task's distinct values of that column.
"""

from __future__ import annotations

from collections.abc import Iterable

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ordermart.functions import expressions as E

PROFILE_COLUMNS = [
    "table_name",
    "column_name",
    "row_count",
    "null_count",
    "distinct_count",
    "min_value",
    "max_value",
]


def profile_table(df: DataFrame, table_name: str) -> DataFrame:
    """Rows, NULLs, exact distinct values, minimum and maximum of every column.

    Minimum and maximum follow the column type's own order and are written
    with Spark's default cast to text.

    Counts, minimum and maximum of all columns come from one aggregate (one
    scan).  Each exact distinct count is its own single-column aggregate:
    Parquet reads only that column, map tasks reduce it to their distinct
    values, and only those are shuffled.  Putting all distinct counts in the
    one aggregate would instead replicate every row once per column.
    """
    aggs = [F.count(F.lit(1)).alias("__rows")]
    for i, name in enumerate(df.columns):
        c = F.col(f"`{name}`")
        aggs += [
            F.count_if(c.isNull()).alias(f"n{i}"),
            F.min(c).cast("string").alias(f"lo{i}"),
            F.max(c).cast("string").alias(f"hi{i}"),
        ]
    one_row = df.agg(*aggs)
    cells = ", ".join(f"{i}, n{i}, lo{i}, hi{i}" for i in range(len(df.columns)))
    stacked = one_row.selectExpr(
        "__rows",
        f"stack({len(df.columns)}, {cells}) AS (position, null_count, min_value, max_value)",
    )
    distinct = None
    for i, name in enumerate(df.columns):
        part = df.agg(F.count_distinct(F.col(f"`{name}`")).alias("distinct_count")).select(
            F.lit(i).alias("position"), "distinct_count"
        )
        distinct = part if distinct is None else distinct.unionByName(part)
    names = ", ".join(f"{i}, '{name}'" for i, name in enumerate(df.columns))
    column_names = df.sparkSession.range(1).selectExpr(
        f"stack({len(df.columns)}, {names}) AS (position, column_name)"
    )
    return (
        stacked.join(distinct, "position")
        .join(column_names, "position")
        .select(
            F.lit(table_name).alias("table_name"),
            "column_name",
            F.col("__rows").alias("row_count"),
            F.col("null_count").cast("bigint"),
            F.col("distinct_count").cast("bigint"),
            "min_value",
            "max_value",
        )
    )


def column_profile(tables: dict[str, DataFrame]) -> DataFrame:
    """Profile every column of every table."""
    parts = [profile_table(df, name) for name, df in tables.items()]
    out = parts[0]
    for part in parts[1:]:
        out = out.unionByName(part)
    return out


def code_variants(tables: dict[str, DataFrame], columns: Iterable[tuple[str, str]]) -> DataFrame:
    """Raw values of coded columns that differ from their trimmed upper-case form.

    Values are counted per distinct raw value first (a combined aggregate over
    low-cardinality codes), then compared with their canonical form.
    """
    parts = []
    for table, column in columns:
        df = tables[table]
        counted = (
            df.where(F.col(column).isNotNull())
            .groupBy(F.col(column).alias("raw_value"))
            .agg(F.count(F.lit(1)).alias("n_records"))
        )
        parts.append(
            counted.select(
                F.lit(table).alias("table_name"),
                F.lit(column).alias("column_name"),
                "raw_value",
                E.canonical_code("raw_value").alias("canonical_value"),
                "n_records",
            ).where(F.col("canonical_value") != F.col("raw_value"))
        )
    out = parts[0]
    for part in parts[1:]:
        out = out.unionByName(part)
    return out
