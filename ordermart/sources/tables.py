"""Sinks: views, published tables and clustered layouts.

A published table is an external Parquet table whose location points at one
immutable version folder.  Publishing writes a new version next to the old
ones and then moves the table's location in one catalog operation, so:

* a failed or rejected build never touches what readers see;
* readers holding the previous version keep reading complete files;
* a rerun with the same inputs writes the same rows to a fresh version.

Tables that belong together are published together.  The catalog can only move
one table at a time, so each database has a ``release`` table that lists the
version of every other one.  Moving it is the commit; the tables follow, and if
a run stops before all have, the next reader or writer finishes the move.

Old versions are never deleted by the library; retention belongs to the
operator of the storage.
"""

from __future__ import annotations

import re
from collections.abc import Callable

from pyspark.sql import Column, DataFrame, Row, SparkSession
from pyspark.errors import AnalysisException
from pyspark.sql import functions as F
from pyspark.sql import types as T

from ordermart.session import new_run_id, storage_path

MARTS_DATABASE = "marts"
RELEASE = "release"
KEY_BUCKET = "key_bucket"
UPSERT_BUCKETS = 64


def register_view(df: DataFrame, name: str) -> DataFrame:
    """Expose ``df`` as a session view; no rows are stored."""
    df.createOrReplaceTempView(name)
    return df.sparkSession.table(name)


def cluster_by(df: DataFrame, column: str) -> DataFrame:
    """Lay rows out so each file covers a range of ``column``, of which neighbours share at most an end.

    A range shuffle sorted within partitions gives Parquet min/max statistics
    that let date-range reads skip whole files and row groups.  Rows with one
    value can be spread over several tasks, as a hash of the row splits them.
    """
    return df.repartitionByRange(F.col(column), F.xxhash64(*df.columns)).sortWithinPartitions(column)


def version_path(spark: SparkSession, database: str, table: str, run_id: str) -> str:
    return storage_path(spark, database, table, f"v={run_id}")


def write_version(
    df: DataFrame,
    database: str,
    table: str,
    run_id: str | None = None,
    clustered_by: str | None = None,
    partition_by: list[str] | None = None,
) -> str:
    """Write ``df`` to a new version folder of ``database.table``; return its path."""
    spark = df.sparkSession
    run_id = run_id or new_run_id()
    path = version_path(spark, database, table, run_id)
    out = cluster_by(df, clustered_by) if clustered_by else df
    writer = out.write.mode("errorifexists").format("parquet")
    if partition_by:
        writer = writer.partitionBy(*partition_by)
    writer.save(path)
    return path


def table_exists(spark: SparkSession, database: str, table: str) -> bool:
    return spark.catalog.tableExists(f"{database}.{table}")


def table_location(spark: SparkSession, database: str, table: str) -> str | None:
    """Current location of a published table, or None if it is not published."""
    if not table_exists(spark, database, table):
        return None
    rows = spark.sql(f"DESCRIBE TABLE EXTENDED `{database}`.`{table}`").collect()
    for row in rows:
        if row.col_name == "Location":
            return row.data_type
    return None


def _nullable(schema: T.StructType) -> T.StructType:
    return T.StructType([T.StructField(f.name, f.dataType, True) for f in schema.fields])


def point_table(
    spark: SparkSession,
    database: str,
    table: str,
    path: str,
    schema: T.StructType | None = None,
    partition_by: list[str] | None = None,
) -> None:
    """Make ``database.table`` read the files at ``path`` (create or move).

    A declared ``schema`` lets the table exist even when the version holds
    no rows; ``partition_by`` names partition columns of a partitioned layout.
    """
    spark.sql(f"CREATE DATABASE IF NOT EXISTS `{database}`")
    name = f"`{database}`.`{table}`"
    if table_exists(spark, database, table):
        spark.sql(f"ALTER TABLE {name} SET LOCATION '{path}'")
    else:
        columns = f"({_nullable(schema).toDDL()})" if schema is not None else ""
        parts = f" PARTITIONED BY ({', '.join(partition_by)})" if partition_by else ""
        spark.sql(f"CREATE TABLE {name} {columns} USING parquet{parts} LOCATION '{path}'")
    if partition_by:
        spark.sql(f"MSCK REPAIR TABLE {name}")
    spark.catalog.refreshTable(f"{database}.{table}")


def release(spark: SparkSession, database: str) -> dict[str, Row]:
    """The published version of each table: its ``path``, and the ``source`` it was built from."""
    if not table_exists(spark, database, RELEASE):
        return {}
    spark.catalog.refreshTable(f"{database}.{RELEASE}")
    return {row.table_name: row for row in spark.table(f"{database}.{RELEASE}").collect()}


def publish(spark: SparkSession, database: str, paths: dict[str, str], source: str = "") -> None:
    """Publish new versions of some tables, all or none of them, after every version is written."""
    listed = {name: tuple(row) for name, row in release(spark, database).items()}
    listed |= {name: (name, path, source) for name, path in paths.items()}
    rows = spark.createDataFrame(list(listed.values()), "table_name string, path string, source string")
    point_table(spark, database, RELEASE, write_version(rows.coalesce(1), database, RELEASE))
    follow_release(spark, database)


def follow_release(spark: SparkSession, database: str) -> None:
    """Point every table at the version that the release lists, where it isn't yet."""
    for table, row in release(spark, database).items():
        location = table_location(spark, database, table)
        if location is None or location.split(":")[-1].strip("/") != row.path.split(":")[-1].strip("/"):
            point_table(spark, database, table, row.path)


def published_table(spark: SparkSession, database: str, table: str) -> DataFrame:
    """A published table, from the same release as the others of its database."""
    follow_release(spark, database)
    return spark.table(f"{database}.{table}")


def materialize_table(
    df: DataFrame,
    table: str,
    database: str = MARTS_DATABASE,
    clustered_by: str | None = None,
    source: str = "",
) -> DataFrame:
    """Store ``df`` as ``database.table``, replacing all its rows; return the table."""
    spark = df.sparkSession
    publish(spark, database, {table: write_version(df, database, table, clustered_by=clustered_by)}, source)
    return spark.table(f"{database}.{table}")


def key_bucket(keys: list[str], buckets: int) -> Column:
    """Hash bucket of a key: which partition of a keyed table holds it."""
    return F.pmod(F.xxhash64(*[F.col(k) for k in keys]), F.lit(buckets)).cast("int")


def upsert_by_key(
    updates: DataFrame,
    database: str,
    table: str,
    keys: list[str],
    merge: Callable[[DataFrame], DataFrame] | None = None,
    buckets: int = UPSERT_BUCKETS,
    replace_keys: DataFrame | None = None,
    sort_by: list[str] | None = None,
    bucket_by: list[str] | None = None,
) -> None:
    """Replace the rows of ``updates``' keys in a keyed table.

    With ``merge``, the stored rows of the touched keys and the updates are
    combined by ``merge`` (for example: keep the latest version); otherwise
    the updates replace them outright.  ``replace_keys`` (columns ``keys``)
    widens the set of keys whose stored rows are dropped beyond those in
    ``updates``; ``sort_by`` orders rows inside each bucket's files so
    Parquet statistics can skip row groups; ``bucket_by`` (a leading part of
    ``keys``) buckets by fewer columns, so related keys share a bucket.

    The table is partitioned by a hash bucket of the key, so a batch reads
    and rewrites only the buckets its keys fall in: it writes those buckets
    as a new version folder, then points each bucket's partition at it.
    Every key lives in one bucket, so a reader sees each key either before
    or after the batch, and replaying a batch rewrites the same rows.  The
    bucket count is fixed when the table is created.  Each bucket's rows are
    gathered before they are written, so a batch leaves a few files per bucket,
    however many tasks computed it.
    """
    # Read several times below.  A cached plan is not always recognised in a union.
    updates = updates.localCheckpoint()
    spark = updates.sparkSession
    columns = updates.columns
    name = f"`{database}`.`{table}`"
    bucket_by = list(bucket_by or keys)
    exists = table_exists(spark, database, table)
    touched_buckets: list[int] = []
    touched = updates.select(*keys)
    if replace_keys is not None:
        touched = touched.unionByName(replace_keys.select(*keys))
    touched = touched.distinct()
    if exists:
        # At most ``buckets`` distinct values reach the driver.
        touched_buckets = sorted(
            r[0] for r in touched.select(key_bucket(bucket_by, buckets)).distinct().collect()
        )
        stored = (
            spark.table(f"{database}.{table}")
            .where(F.col(KEY_BUCKET).isin(touched_buckets))
            .select(*columns)
        )
        cond = [stored[k].eqNullSafe(touched[k]) for k in keys]
        kept = stored.join(touched, cond, "left_anti")
        if merge is not None:
            fresh = merge(stored.join(touched, cond, "left_semi").unionByName(updates))
        else:
            fresh = updates
        result = kept.unionByName(fresh.select(*columns))
    else:
        result = merge(updates).select(*columns) if merge is not None else updates
    result = result.withColumn(KEY_BUCKET, key_bucket(bucket_by, buckets)).repartition(KEY_BUCKET)
    if sort_by:
        result = result.sortWithinPartitions(KEY_BUCKET, *sort_by)
    path = storage_path(spark, database, table, f"v={new_run_id()}")
    result.write.partitionBy(KEY_BUCKET).mode("errorifexists").parquet(path)
    if not exists:
        point_table(spark, database, table, path, schema=result.schema, partition_by=[KEY_BUCKET])
        return
    written = _written_buckets(spark, path)
    existing = {r[0] for r in spark.sql(f"SHOW PARTITIONS {name}").collect()}
    for bucket in touched_buckets:
        spec = f"PARTITION ({KEY_BUCKET} = {bucket})"
        location = f"{path}/{KEY_BUCKET}={bucket}"
        present = f"{KEY_BUCKET}={bucket}" in existing
        if bucket not in written:
            # Every row of the bucket was removed; the old files stay in place.
            if present:
                spark.sql(f"ALTER TABLE {name} DROP {spec}")
        elif present:
            spark.sql(f"ALTER TABLE {name} {spec} SET LOCATION '{location}'")
        else:
            spark.sql(f"ALTER TABLE {name} ADD {spec} LOCATION '{location}'")
    spark.catalog.refreshTable(f"{database}.{table}")


def _written_buckets(spark: SparkSession, path: str) -> set[int]:
    """Buckets that hold files in a freshly written version folder."""
    try:
        files = spark.read.parquet(path).inputFiles()
    except AnalysisException:
        return set()
    found = (re.search(rf"/{KEY_BUCKET}=(\d+)/", f) for f in files)
    return {int(m.group(1)) for m in found if m}
