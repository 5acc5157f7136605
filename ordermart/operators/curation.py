"""Curation operators: latest versions, first-failing-rule tags, history intervals.

``latest_version`` keeps one row per key: the greatest under a declared
column order (NULL lowest, text by code point).  It is a single ``max`` over a
struct of the ordering columns, an aggregate Spark combines map-side, so a
key delivered millions of times leaves each map task as one row.

``tag_first_failure`` labels each row with the first rule it breaks;
``has_match`` adds an existence flag against another table's keys without
multiplying rows.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from ordermart.session import ensure_checkpoint_dir, stored_once


def latest_version(df: DataFrame, keys: Sequence[str], order: Sequence[str]) -> DataFrame:
    """One row per ``keys``: the row greatest on ``order`` then the remaining columns.

    Struct comparison is field by field with NULL lowest and text compared by
    code point, so ties resolve the same way on every run.  Identical rows
    collapse to one.  Columns keep their input order.
    """
    keys = list(keys)
    rest = [c for c in df.columns if c not in keys and c not in order]
    ranked = list(order) + rest
    best = F.max(F.struct(*[F.col(c) for c in ranked])).alias("__best")
    picked = df.groupBy(*keys).agg(best)
    return picked.select(
        *[F.col(c) if c in keys else F.col(f"__best.{c}").alias(c) for c in df.columns]
    )


def latest_of_few_versions(df: DataFrame, keys: Sequence[str], order: Sequence[str]) -> DataFrame:
    """The rows of ``latest_version``, for a stored ``df`` in which most keys have one row.

    Keys are counted first.  Only rows of repeated keys are compared and
    shuffled; all others are read as they are.
    """
    names = [f"__repeated_{i}" for i in range(len(keys))]
    counted = df.groupBy(*[F.col(k).alias(n) for k, n in zip(keys, names)]).agg(F.count(F.lit(1)).alias("__rows"))
    repeated = stored_once(counted.where(F.col("__rows") > 1).drop("__rows"))
    same = [df[k].eqNullSafe(repeated[n]) for k, n in zip(keys, names)]
    return df.join(repeated, same, "left_anti").unionByName(
        latest_version(df.join(repeated, same, "left_semi"), keys, order)
    )


def keys_without_match(df: DataFrame, column: str, parent: DataFrame, field: str) -> DataFrame:
    """The distinct non-NULL values ``__key`` of ``column`` that no ``parent.field`` equals.

    Only keys are shuffled.  They are stored, so a join with them knows how few
    they are and need not shuffle the rows of ``df`` either.
    """
    keys = df.select(F.col(column).alias("__key")).where(F.col("__key").isNotNull()).distinct()
    known = parent.select(F.col(field).alias("__match_key")).where(F.col("__match_key").isNotNull()).distinct()
    return stored_once(keys.join(known, keys["__key"] == known["__match_key"], "left_anti"))


def has_match(
    df: DataFrame, column: str, parent: DataFrame, field: str, flag: str, few_match: bool = False
) -> DataFrame:
    """Add boolean ``flag``: whether ``column`` equals some non-NULL ``parent.field``.

    Keys are de-duplicated first, so the left join keeps every row of ``df``
    exactly once.  Rows are joined to the keys without a match, which are few
    as a rule; with ``few_match``, to those of the parent.  A stream can't list
    its keys and is joined to the parent's too.
    """
    by_parent = few_match or df.isStreaming
    if by_parent:
        keys = parent.select(F.col(field).alias("__key")).where(F.col("__key").isNotNull()).distinct()
    else:
        keys = keys_without_match(df, column, parent, field)
    joined = df.join(keys.withColumn("__listed", F.lit(True)), df[column] == keys["__key"], "left")
    listed = F.col("__listed").isNotNull()
    matched = listed if by_parent else df[column].isNotNull() & ~listed
    return joined.select(*[df[c] for c in df.columns], matched.alias(flag))


def tag_first_failure(df: DataFrame, rules: Sequence[tuple[str, Column]], column: str) -> DataFrame:
    """Add ``column``: the name of the first rule whose condition holds, else NULL."""
    reason = F.lit(None).cast("string")
    for name, condition in reversed(list(rules)):
        reason = F.when(F.coalesce(condition, F.lit(False)), F.lit(name)).otherwise(reason)
    return df.withColumn(column, reason)


def status_intervals(
    df: DataFrame, key: str, status: str, changed_at: str
) -> DataFrame:
    """Validity intervals of a status: one row per change, with its successor's start.

    Rows are ordered by ``changed_at`` and, on equal times, by status with
    NULL first; a row opens an interval when its status differs from the
    previous row's (NULL equal to NULL).  Identical deliveries count once.
    Rows with a NULL key are ignored.

    A key may hold a large share of all rows, so rows are not grouped by key.
    They are range-partitioned on ``(key, changed_at, status)`` instead, which
    cuts a hot key into ordered slices held by different tasks.  The slice
    boundaries are repaired from one summary row per (slice, key): the last
    status of the previous slice decides whether a slice's first row opens an
    interval, and the first change of a later slice closes the last interval
    of a slice.
    """
    order = [F.col(key), F.col(changed_at), F.col(status).asc_nulls_first()]
    sliced = (
        df.select(key, status, changed_at)
        .where(F.col(key).isNotNull())
        .repartitionByRange(*order)
        .dropDuplicates([key, status, changed_at])
        .withColumn("__pid", F.spark_partition_id())
    )
    # Materialise the slices once so every use below sees the same split.
    ensure_checkpoint_dir(df.sparkSession)
    sliced = sliced.checkpoint(eager=True)
    slice_keys = ["__pid", key]

    # Struct order puts NULL first, so the maximum is the slice's last row.
    ends = sliced.groupBy(*slice_keys).agg(
        F.max(F.struct(F.col(changed_at), F.col(status))).getField(status).alias("__last")
    )
    by_slice = Window.partitionBy(key).orderBy("__pid")
    boundaries = ends.select(
        *slice_keys,
        F.lag("__last").over(by_slice).alias("__before"),
        F.lag("__pid").over(by_slice).isNotNull().alias("__has_before"),
    )

    in_slice = Window.partitionBy(*slice_keys).orderBy(
        F.col(changed_at), F.col(status).asc_nulls_first()
    )
    local = sliced.select(
        *slice_keys,
        status,
        changed_at,
        F.lag(status).over(in_slice).alias("__prev"),
        (F.row_number().over(in_slice) == 1).alias("__first"),
    )
    previous = F.when(F.col("__first") & F.col("__has_before"), F.col("__before")).otherwise(
        F.col("__prev")
    )
    opens = (F.col("__first") & ~F.col("__has_before")) | ~previous.eqNullSafe(F.col(status))
    changes = (
        local.join(boundaries, slice_keys)
        .where(opens)
        .select(*slice_keys, status, changed_at, F.lead(changed_at).over(in_slice).alias("__next"))
    )

    firsts = changes.groupBy(*slice_keys).agg(F.min(changed_at).alias("__first_change"))
    later = firsts.select(
        *slice_keys, F.lead("__first_change").over(by_slice).alias("__later_change")
    )
    valid_to = F.coalesce(F.col("__next"), F.col("__later_change"))
    return changes.join(later, slice_keys).select(
        F.col(key),
        F.col(status),
        F.col(changed_at).alias("valid_from"),
        valid_to.alias("valid_to"),
        valid_to.isNull().alias("is_current"),
    )


def differing_versions(df: DataFrame, key: str) -> DataFrame:
    """Keys whose rows are not all identical, with the columns that disagree.

    Rows are first reduced to distinct versions with their multiplicity (a
    combined aggregate), then each key's versions are compared column by
    column with NULL equal to NULL: a column differs when its smallest and
    largest values differ, or when it is NULL in some versions only.
    """
    others = [c for c in df.columns if c != key]
    versions = df.groupBy(*df.columns).agg(F.count(F.lit(1)).alias("__n"))
    flags = []
    for c in others:
        col = F.col(c)
        some_null = (F.count(col) > 0) & (F.count(col) < F.count(F.lit(1)))
        flags.append(((F.min(col) != F.max(col)) | some_null).alias(f"__d_{c}"))
    per_key = versions.groupBy(key).agg(
        F.sum("__n").alias("total_rows"), F.count(F.lit(1)).alias("versions"), *flags
    )
    differing = F.concat_ws(
        ",", *[F.when(F.col(f"__d_{c}"), F.lit(c)) for c in others]
    )
    return per_key.where(F.col("versions") > 1).select(
        key, "total_rows", "versions", differing.alias("differing_columns")
    )
