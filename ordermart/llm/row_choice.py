"""Keep chosen rows of a table whose identifiers may be repeated or NULL."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F


def keep_chosen(docs: DataFrame, choice: DataFrame, id_col: str, key: Column) -> DataFrame:
    """The rows of ``docs`` that ``choice`` marks as kept, with all their columns.

    ``choice`` has ``doc_id, key, kept`` for every row, and keeps at most one
    of the rows that are alike in both ``doc_id`` and ``key``.  ``key`` computes
    the same key from a row of ``docs``; that is only done where an identifier
    is NULL or has both kept and dropped rows.
    """
    choice = choice.checkpoint()
    own_id = F.col(f"`{id_col}`")
    partly = (
        choice.where("doc_id is not null")
        .groupBy("doc_id")
        .agg(F.bool_or("kept").alias("any_kept"), F.bool_and("kept").alias("all_kept"))
        .where("not all_kept")
        .select(F.col("doc_id").alias(id_col), "any_kept")
    )
    clear = docs.where(own_id.isNotNull()).join(partly.select(f"`{id_col}`"), id_col, "left_anti").select(docs.columns)

    mixed = partly.where("any_kept").select(f"`{id_col}`")
    unclear = docs.where(own_id.isNotNull()).join(mixed, id_col, "left_semi").select(docs.columns)
    unclear = unclear.unionByName(docs.where(own_id.isNull())).withColumn("_row_key", key)
    kept = choice.where("kept").select(F.col("doc_id").alias("_kept_id"), F.col("key").alias("_kept_key"))
    same = (F.col("_row_key") == F.col("_kept_key")) & own_id.eqNullSafe(F.col("_kept_id"))
    chosen = unclear.join(kept, same, "left_semi").dropDuplicates([id_col, "_row_key"]).select(docs.columns)
    return clear.unionByName(chosen)
