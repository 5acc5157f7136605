"""Reusable data checks.  A check returns its violations; empty means it passes.

Row checks (``check_not_null``, ``check_relationships``,
``check_accepted_range``) return the violating rows with every column of the
input unchanged.  Value checks (``check_unique``, ``check_accepted_values``)
return one row per offending value with its number of rows.

The ``*_failures`` functions compute the violation count the quality suites
report, as single aggregate columns or small aggregate plans, so a suite can
evaluate many checks of one table in one scan.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from ordermart.operators.curation import keys_without_match


def check_unique(df: DataFrame, column: str) -> DataFrame:
    """Each non-NULL value found in more than one row, with its row count."""
    c = F.col(column)
    return (
        df.where(c.isNotNull())
        .groupBy(c.alias("value"))
        .agg(F.count(F.lit(1)).alias("n_records"))
        .where(F.col("n_records") > 1)
    )


def check_not_null(df: DataFrame, column: str) -> DataFrame:
    """Rows whose ``column`` is NULL; empty strings are not NULL."""
    return df.where(F.col(column).isNull())


def check_relationships(
    child: DataFrame, column: str, parent: DataFrame, field: str
) -> DataFrame:
    """Child rows whose non-NULL ``column`` matches no ``parent.field``.

    NULL parent keys match nothing and repeated parent keys do not multiply
    rows (a semi-join returns each child row at most once).
    """
    orphans = keys_without_match(child, column, parent, field)
    return child.join(orphans, child[column] == orphans["__key"], "left_semi")


def check_accepted_values(df: DataFrame, column: str, values: Sequence) -> DataFrame:
    """Each distinct non-NULL value outside ``values``, with its row count.

    The comparison is exact: case and white space matter.
    """
    c = F.col(column)
    return (
        df.where(c.isNotNull() & ~c.isin(list(values)))
        .groupBy(c.alias("value"))
        .agg(F.count(F.lit(1)).alias("n_records"))
    )


def out_of_range(column: str, min_value=None, max_value=None) -> Column:
    """True for a non-NULL value outside the inclusive bounds; bounds optional."""
    c = F.col(column)
    condition = F.lit(False)
    if min_value is not None:
        condition = condition | (c < F.lit(min_value))
    if max_value is not None:
        condition = condition | (c > F.lit(max_value))
    return c.isNotNull() & condition


def check_accepted_range(df: DataFrame, column: str, min_value=None, max_value=None) -> DataFrame:
    """Rows whose non-NULL value lies outside the inclusive bounds."""
    return df.where(out_of_range(column, min_value, max_value))


# Aggregate forms used by the suites: each counts the violations of one check.


def not_null_failures(column: str) -> Column:
    return F.count_if(F.col(column).isNull())


def accepted_range_failures(column: str, min_value=None, max_value=None) -> Column:
    return F.count_if(out_of_range(column, min_value, max_value))


def accepted_values_failures(df: DataFrame, column: str, values: Sequence) -> DataFrame:
    """One-row frame: distinct non-NULL values outside the list.

    Its own aggregate rather than a column of the table's row-check
    aggregate: the filter runs in the scan and only each map task's distinct
    failing values are shuffled, where a distinct count among other
    aggregates would replicate every row.
    """
    return check_accepted_values(df, column, values).agg(
        F.count(F.lit(1)).alias("failures")
    )


def key_counts(df: DataFrame, column: str) -> DataFrame:
    """Rows per non-NULL value of ``column``: ``(__key, __rows)``.

    A map-side combined aggregate.  Uniqueness and relationship checks that
    read the same column share one such frame, so Spark shuffles the column
    once and the anti-join reuses that hash partitioning.
    """
    return (
        df.where(F.col(column).isNotNull())
        .groupBy(F.col(column).alias("__key"))
        .agg(F.count(F.lit(1)).alias("__rows"))
    )


def repeated_keys(counts: DataFrame) -> DataFrame:
    """One-row frame: keys of ``key_counts`` held by two or more rows."""
    return counts.where(F.col("__rows") > 1).agg(F.count(F.lit(1)).alias("failures"))


def orphan_rows(child_counts: DataFrame, parent_counts: DataFrame) -> DataFrame:
    """One-row frame: child rows whose key is absent from the parent's keys."""
    # Filtering on the (always positive) row count keeps the count in the
    # parent's aggregate, so it stays identical to the one the uniqueness
    # check reads and Spark runs the shuffle once for both.
    parents = parent_counts.where(F.col("__rows") > 0).select(F.col("__key").alias("__parent_key"))
    orphans = child_counts.join(
        parents, child_counts["__key"] == parents["__parent_key"], "left_anti"
    )
    return orphans.agg(F.coalesce(F.sum("__rows"), F.lit(0)).cast("bigint").alias("failures"))


def relationship_failures(
    child: DataFrame, column: str, parent: DataFrame, field: str
) -> DataFrame:
    """One-row frame: child rows whose non-NULL value matches no parent.

    Both sides are counted per key first, so the anti-join moves one row per
    distinct key rather than every row.
    """
    return orphan_rows(key_counts(child, column), key_counts(parent, field))
