"""Column helpers that the text operators share."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

#: Runs of white space that are not already one single space.
_UNEVEN_SPACE = r"\x20[\x20\x09-\x0D]+|[\x09-\x0D][\x20\x09-\x0D]*"


def read_documents(spark: SparkSession, source_dir: str) -> DataFrame:
    return spark.read.parquet(f"{source_dir}/documents.parquet")


def text_or_empty(column: str) -> Column:
    """The text, with NULL read as the empty text."""
    return F.coalesce(F.col(f"`{column}`").cast("string"), F.lit(""))


def single_spaced(text: Column) -> Column:
    """Every run of spaces, tabs and line breaks replaced by one space."""
    return F.regexp_replace(text, _UNEVEN_SPACE, " ")


def fold(id_column: str, folds: int) -> Column:
    """Stable fold number of a row: CRC-32 of its identifier's text, modulo ``folds``."""
    return F.coalesce(F.crc32(F.col(f"`{id_column}`").cast("string").cast("binary")) % folds, F.lit(0))
