"""Ranking inside very large groups without funnelling a group into one task.

A window partitioned by a low-cardinality key (a nation, a segment) puts the
whole group in a single task.  ``competition_rank`` computes the same rank as
``rank()`` over ``ORDER BY value DESC`` (1 + rows with a strictly higher
value) with work spread over the cluster:

1. rows are counted per distinct ``(group, value)`` (a combined aggregate);
2. those counts are range-partitioned on ``(group, value desc)``, so equal
   keys share a partition and every earlier partition of a group holds only
   higher values;
3. per partition and group totals (a table of about partitions + groups rows)
   give each partition the number of rows before it, and a window inside
   each ``(partition, group)`` slice gives the rows before each value.

``top_k_within`` keeps the first ``k`` rows per group; Spark's window group
limit trims each map task to ``k`` rows per group before the shuffle.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from ordermart.session import ensure_checkpoint_dir


def competition_rank(
    df: DataFrame,
    group_cols: Sequence[str],
    value_col: str,
    rank_col: str = "rank",
    size_col: str = "group_rows",
) -> DataFrame:
    """Add ``rank_col`` (1 + rows of the group with a higher value) and ``size_col``.

    NULL values rank below every non-NULL value and tie with each other.
    Group columns may be NULL; NULL is one group.
    """
    group_cols = list(group_cols)
    value = F.col(value_col)
    counts = df.groupBy(*group_cols, value_col).agg(F.count(F.lit(1)).alias("__n"))
    order = [F.col(c).asc_nulls_first() for c in group_cols] + [value.desc_nulls_last()]
    ranged = counts.repartitionByRange(*order).withColumn("__pid", F.spark_partition_id())
    # Materialise the partition numbers once so both uses below see the same split.
    ensure_checkpoint_dir(df.sparkSession)
    ranged = ranged.checkpoint(eager=True)

    slice_totals = ranged.groupBy("__pid", *group_cols).agg(F.sum("__n").alias("__slice"))
    by_pid = Window.partitionBy(*group_cols).orderBy("__pid")
    offsets = slice_totals.select(
        "__pid",
        *group_cols,
        F.coalesce(
            F.sum("__slice").over(by_pid.rowsBetween(Window.unboundedPreceding, -1)), F.lit(0)
        ).alias("__offset"),
        F.sum("__slice").over(Window.partitionBy(*group_cols)).alias(size_col),
    )
    in_slice = Window.partitionBy("__pid", *group_cols).orderBy(value.desc_nulls_last())
    local = ranged.select(
        "__pid",
        *group_cols,
        value_col,
        F.coalesce(
            F.sum("__n").over(in_slice.rowsBetween(Window.unboundedPreceding, -1)), F.lit(0)
        ).alias("__before"),
    )
    keys = ["__pid", *group_cols]
    ranks = local.alias("l").join(
        offsets.alias("o"),
        [F.col(f"l.{k}").eqNullSafe(F.col(f"o.{k}")) for k in keys],
    ).select(
        *[F.col(f"l.{c}").alias(c) for c in group_cols],
        F.col(f"l.{value_col}").alias(value_col),
        (F.col("o.__offset") + F.col("l.__before") + 1).cast("int").alias(rank_col),
        F.col(f"o.{size_col}").cast("bigint").alias(size_col),
    )
    cond = [F.col(f"d.{c}").eqNullSafe(F.col(f"r.{c}")) for c in [*group_cols, value_col]]
    return df.alias("d").join(ranks.alias("r"), cond).select(
        "d.*", F.col(f"r.{rank_col}"), F.col(f"r.{size_col}")
    )


def top_k_within(
    df: DataFrame, group_cols: Sequence[str], order: Sequence[Column], k: int, rank_col: str = "rank"
) -> DataFrame:
    """The first ``k`` rows of each group in ``order``, numbered 1..k."""
    window = Window.partitionBy(*group_cols).orderBy(*order)
    return df.withColumn(rank_col, F.row_number().over(window)).where(F.col(rank_col) <= k)


def with_total_before(df: DataFrame, order: Sequence[Column], value_col: str, column: str) -> DataFrame:
    """Add ``column``: the sum of ``value_col`` over all rows that come before in ``order``; 0 for the first.

    ``order`` must tell all rows apart.  Rows are range-partitioned, each slice
    adds up its own rows, and one total per slice gives what came before it.
    """
    ranged = df.repartitionByRange(*order).withColumn("__pid", F.spark_partition_id())
    # Materialise the partition numbers once so both uses below see the same split.
    ensure_checkpoint_dir(df.sparkSession)
    ranged = ranged.checkpoint(eager=True)
    earlier = (Window.unboundedPreceding, -1)
    slices = ranged.groupBy("__pid").agg(F.sum(value_col).alias("__slice"))
    offsets = slices.select("__pid", F.sum("__slice").over(Window.orderBy("__pid").rowsBetween(*earlier)).alias("__offset"))
    within = F.sum(value_col).over(Window.partitionBy("__pid").orderBy(*order).rowsBetween(*earlier))
    total = F.coalesce("__offset", F.lit(0)) + F.coalesce("__within", F.lit(0))
    return ranged.withColumn("__within", within).join(offsets, "__pid").select(*df.columns, total.alias(column))
