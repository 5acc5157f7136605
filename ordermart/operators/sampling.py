"""Reproducible stratified Bernoulli sampling.

Each row gets a uniform draw from a 64-bit hash of its content, its place in
the stored files and the seed, so the same files, fraction and seed select the
same rows however the scan is split, and identical repeated rows are drawn
independently.  A row is
kept when its draw is below the fraction; a non-empty stratum that kept no
row keeps its row with the smallest draw instead, so every stratum is
represented while every row of a stratum has the same chance.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

_SCALE = float(2**53)


def uniform_draw(df: DataFrame, seed: int) -> Column:
    """A value in [0, 1) per row of a file-based table, fixed by content, file, row number and seed."""
    place = F.col("_metadata.file_name"), F.col("_metadata.row_index")
    h = F.xxhash64(*[F.col(f"`{c}`") for c in df.columns], *place, F.lit(seed))
    return F.pmod(h, F.lit(2**53)).cast("double") / F.lit(_SCALE)


def stratified_sample(df: DataFrame, stratum: Column, fraction: float, seed: int = 42) -> DataFrame:
    """About ``fraction`` of the rows of each stratum, at least one per non-empty stratum."""
    columns = df.columns
    drawn = df.select("*", stratum.alias("__stratum"), uniform_draw(df, seed).alias("__u"))
    kept = drawn.where(F.col("__u") < F.lit(fraction))
    per_stratum = drawn.groupBy("__stratum").agg(
        F.count_if(F.col("__u") < F.lit(fraction)).alias("__kept"),
        F.min_by(F.struct(*[F.col(f"`{c}`") for c in columns]), F.col("__u")).alias("__first"),
    )
    fallback = per_stratum.where(F.col("__kept") == 0).select(
        *[F.col(f"__first.`{c}`").alias(c) for c in columns]
    )
    return kept.select(*columns).unionByName(fallback)
