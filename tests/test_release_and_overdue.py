"""Lines that wait for their header, and headers that wait for a line."""

from __future__ import annotations

import os
from types import SimpleNamespace

import pytest
from pyspark.sql import functions as F

from ordermart.plans import line_release
from ordermart.sources import tables
from ordermart.sources.reader import Sources
from tests.conftest import assert_same_rows, duck_rows


@pytest.mark.parametrize("folder", ["sf001", "odd"])
def test_released_lines_match_reference_sql(spark, request, folder):
    source_dir = request.getfixturevalue(folder)
    expected = duck_rows(source_dir, line_release.RELEASED_AND_HELD_LINES_SQL)
    assert_same_rows(line_release.run_release_quarantined_lines(spark, source_dir).collect(), expected)
    assert_same_rows(line_release.run_release_quarantined_lines(spark, source_dir).collect(), expected, "rerun")


def test_each_line_is_in_one_table_whenever_a_run_stops(spark, sf0001, monkeypatch):
    everything = Sources(spark, sf0001)
    lines = everything.order_lines
    middle = everything.order_headers.selectExpr("percentile(unix_micros(loaded_at::timestamp), 0.5)::bigint").first()[0]
    early = everything.order_headers.where(F.expr(f"unix_micros(loaded_at::timestamp) <= {middle}"))
    first = SimpleNamespace(order_lines=lines, order_headers=early, source_dir=sf0001)

    def check(context):
        accepted = spark.table("curated.waiting_accepted").select(lines.columns)
        held = tables.published_table(spark, "curated", "waiting_quarantine").select(lines.columns)
        assert_same_rows(accepted.unionByName(held).collect(), lines.collect(), context)
        return held.count()

    line_release.release_lines(spark, first, "waiting")
    held = check("before the other headers")
    publish = line_release.materialize_table

    def stop(df, table, *args, **kwargs):
        raise RuntimeError("stopped")

    monkeypatch.setattr(line_release, "materialize_table", stop)
    with pytest.raises(RuntimeError, match="stopped"):
        line_release.release_lines(spark, everything, "waiting")
    monkeypatch.setattr(line_release, "materialize_table", publish)
    line_release.release_lines(spark, everything, "waiting")
    assert check("after a run that was stopped and repeated") < held


def test_lines_with_a_header_in_time_are_not_shuffled(spark):
    day = "timestamp_ntz'2024-01-02 00:00:00'"
    lines = spark.range(100_000).selectExpr(
        "id AS l_orderkey", "1 AS l_linenumber", "1 AS l_quantity", "1 AS l_extendedprice", "0 AS l_discount",
        "date'2024-01-01' AS l_shipdate", "date'2024-01-01' AS l_receiptdate", f"{day} AS loaded_at",
    )
    headers = spark.range(3, 100_000).selectExpr("id AS o_orderkey", f"{day} + make_interval(0, 0, 0, int(id = 5)) AS loaded_at")
    before = spark.conf.get("spark.sql.autoBroadcastJoinThreshold")
    spark.conf.set("spark.sql.autoBroadcastJoinThreshold", "50k")
    try:
        found = line_release.released_and_held(lines, headers)
        plan = found._jdf.queryExecution().executedPlan().toString()
        assert "BroadcastHashJoin" in plan and "SortMergeJoin" not in plan
        assert {r.l_orderkey: r.reject_reason for r in found.collect()} == {
            0: "unknown_order", 1: "unknown_order", 2: "unknown_order", 5: None
        }
    finally:
        spark.conf.set("spark.sql.autoBroadcastJoinThreshold", before)
