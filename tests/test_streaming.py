"""Streaming jobs, drained across a restart, end where the batch jobs end."""

from __future__ import annotations

import os

import pytest
from pyspark.sql import Window
from pyspark.sql import functions as F
from ordermart.plans.layers import Layers
from ordermart.sources.reader import Sources


def _arrival_files(df, folder: str, files: int, first: int, last: int):
    """Write rows ``first..last`` of ``files`` arrival-ordered slices into ``folder``."""
    ranked = df.withColumn(
        "__slice", F.ntile(files).over(Window.orderBy("loaded_at", *df.columns[:4]))
    )
    for i in range(first, last + 1):
        part = ranked.where(F.col("__slice") == i).drop("__slice")
        part.coalesce(1).write.parquet(os.path.join(folder, f"slice-{i:03d}"))


@pytest.fixture(scope="module")
def sources(spark, odd):
    return Sources(spark, odd)


def _landing(scratch, name):
    path = os.path.join(scratch, "landing", name)
    os.makedirs(path, exist_ok=True)
    return path


def test_upsert_rewrites_only_touched_buckets(spark):
    from ordermart.sources.tables import KEY_BUCKET, upsert_by_key

    table = "upsert_buckets_test"
    first = spark.createDataFrame([(k, f"v{k}", 1) for k in range(200)] + [(None, "null key", 1)],
                                  "k bigint, value string, version int")
    upsert_by_key(first, "streams", table, ["k"], buckets=8)

    def locations():
        rows = spark.sql(f"SHOW PARTITIONS streams.{table}").collect()
        out = {}
        for (spec,) in rows:
            described = spark.sql(
                f"DESCRIBE FORMATTED streams.{table} PARTITION ({spec.replace('=', ' = ')})"
            ).collect()
            out[spec] = next(r.data_type for r in described if r.col_name == "Location")
        return out

    before = locations()
    assert len(before) == 8
    update = spark.createDataFrame([(5, "new", 2), (500, "added", 1), (None, "null again", 2)],
                                   "k bigint, value string, version int")
    touched = {r[0] for r in update.select(
        F.pmod(F.xxhash64("k"), F.lit(8)).cast("int")).collect()}
    upsert_by_key(update, "streams", table, ["k"], buckets=8)
    after = locations()
    for spec, location in before.items():
        bucket = int(spec.split("=")[1])
        assert (location != after[spec]) == (bucket in touched)

    def rows():
        spark.catalog.refreshTable(f"streams.{table}")
        return sorted(
            (tuple(r) for r in spark.table(f"streams.{table}").drop(KEY_BUCKET).collect()),
            key=str,
        )

    expected = {k: (k, f"v{k}", 1) for k in range(200)}
    expected.update({5: (5, "new", 2), 500: (500, "added", 1), None: (None, "null again", 2)})
    assert rows() == sorted(expected.values(), key=str)
    upsert_by_key(update, "streams", table, ["k"], buckets=8)
    assert rows() == sorted(expected.values(), key=str)


def test_upsert_computes_updates_once_and_writes_one_file_per_bucket(spark):
    from ordermart.sources.tables import upsert_by_key

    computed = spark.sparkContext.accumulator(0)

    def count(batches):
        for batch in batches:
            computed.add(batch.num_rows)
            yield batch

    updates = spark.range(0, 400, 1, 20).toDF("k").mapInArrow(count, "k bigint")
    table = "upsert_files_test"
    for _ in range(2):
        computed.value = 0
        upsert_by_key(updates, "streams", table, ["k"], buckets=4)
        assert computed.value == 400
        assert len(spark.table(f"streams.{table}").inputFiles()) == 4
