"""Source scan: read a declared source table by name.

A source is one Parquet dataset per table under a source folder.  The scan
uses the declared schema, so Catalyst prunes columns and pushes filters into
the Parquet reader; a file whose column types differ from the declaration is
rejected instead of being coerced.
"""

from __future__ import annotations

import os
from collections.abc import Iterator

import pandas as pd
import pyarrow as pa
import pyarrow.parquet as pq
from pyarrow import fs
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import types as T

from ordermart.sources.schemas import SOURCE_SCHEMAS


def source_path(source_dir: str, table: str) -> str:
    """Location of ``table`` under ``source_dir``."""
    return os.path.join(source_dir, f"{table}.parquet")


def conform(df: DataFrame, schema: T.StructType, name: str = "input") -> DataFrame:
    """Select ``schema``'s columns from ``df`` in declared order.

    Raises ``ValueError`` when a column is missing or has another type, so a
    drifting upstream is caught at the boundary.
    """
    actual = {f.name: f.dataType for f in df.schema.fields}
    problems = []
    for field in schema.fields:
        if field.name not in actual:
            problems.append(f"missing column {field.name}")
        elif actual[field.name] != field.dataType:
            problems.append(
                f"column {field.name} is {actual[field.name].simpleString()},"
                f" declared {field.dataType.simpleString()}"
            )
    if problems:
        raise ValueError(f"{name} does not match its declared schema: " + "; ".join(problems))
    return df.select(*[field.name for field in schema.fields])


def files_without_columns(spark: SparkSession, files: list[str], names: list[str]) -> list[str]:
    """What the given Parquet files lack of the columns ``names``, one message per file.

    Tasks read the footers.  Files in a storage that only Spark can open are
    opened by Spark, one by one.
    """

    def lacking(path: str, present: list[str]) -> str:
        missing = [name for name in names if name not in present]
        return f"{path} lacks {', '.join(missing)}" if missing else ""

    def read_footers(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            problems = []
            for path in batch["path"]:
                try:
                    storage, place = fs.FileSystem.from_uri(path)
                except (pa.ArrowInvalid, pa.ArrowNotImplementedError):
                    problems.append(None)
                else:
                    problems.append(lacking(path, pq.read_schema(place, filesystem=storage).names))
            yield pd.DataFrame({"path": batch["path"], "problem": problems})

    paths = spark.createDataFrame([(path,) for path in files], "path string")
    tasks = min(len(files), spark.sparkContext.defaultParallelism * 4)
    found = paths.repartition(tasks).mapInPandas(read_footers, "path string, problem string")
    problems = []
    for row in found.where("problem is null or problem <> ''").collect():
        problem = row.problem if row.problem is not None else lacking(row.path, spark.read.parquet(row.path).columns)
        problems += [problem] if problem else []
    return sorted(problems)


def read_source(spark: SparkSession, source_dir: str, table: str) -> DataFrame:
    """Read one declared source table, checking its file schema first."""
    if table not in SOURCE_SCHEMAS:
        raise KeyError(f"unknown source table {table!r}")
    schema = SOURCE_SCHEMAS[table]
    path = source_path(source_dir, table)
    # Merging reads the footers of all files, in a job of its own; types that differ are an error.
    rows = conform(spark.read.option("mergeSchema", True).parquet(path), schema, table)
    # The merged schema hides a column that only some files have.
    files = rows.inputFiles()
    if len(files) > 1 and (problems := files_without_columns(spark, files, schema.names)):
        raise ValueError(f"{table} does not match its declared schema: " + "; ".join(problems[:10]))
    return rows


class Sources:
    """The raw sources under one folder, read lazily and at most once each."""

    def __init__(self, spark: SparkSession, source_dir: str):
        self.spark = spark
        self.source_dir = source_dir
        self._frames: dict[str, DataFrame] = {}

    def __getitem__(self, table: str) -> DataFrame:
        if table not in self._frames:
            self._frames[table] = read_source(self.spark, self.source_dir, table)
        return self._frames[table]

    @property
    def order_lines(self) -> DataFrame:
        return self["order_lines"]

    @property
    def order_headers(self) -> DataFrame:
        return self["order_headers"]

    @property
    def accounts(self) -> DataFrame:
        return self["accounts"]

    @property
    def providers(self) -> DataFrame:
        return self["providers"]

    @property
    def part_catalog(self) -> DataFrame:
        return self["part_catalog"]

    @property
    def nation_codes(self) -> DataFrame:
        return self["nation_codes"]

    @property
    def region_codes(self) -> DataFrame:
        return self["region_codes"]
