"""Jobs: checked refresh, source-gated build, data dictionary, report publishing."""

from __future__ import annotations

import datetime as dt
import os

import pytest

from ordermart.plans import jobs, layers, quality
from ordermart.session import new_run_id
from ordermart.sources import tables
from ordermart.sources.reader import Sources
from ordermart.sources.tables import table_location
from tests import fixtures
from tests.conftest import assert_same_rows

AS_OF = dt.date(1996, 5, 1)


@pytest.fixture(scope="module")
def clean_dir(spark, scratch):
    return fixtures.write_sources(spark, os.path.join(scratch, "clean"), clean=True)


@pytest.fixture(scope="module")
def dirty_dir(spark, scratch):
    return fixtures.write_sources(spark, os.path.join(scratch, "dirty"))


def test_refresh_publishes_clean_then_keeps_it_on_rejection(spark, clean_dir, dirty_dir):
    first = {r.table_name: r for r in jobs.run_daily_refresh(spark, clean_dir, AS_OF).collect()}
    assert {r.status for r in first.values()} == {"published"}
    assert first["fct_orders"].failed_checks == 0
    published = table_location(spark, "marts", "fct_orders")
    before = sorted(spark.table("marts.fct_orders").collect())
    assert len(before) == first["fct_orders"].row_count

    second = {r.table_name: r for r in jobs.run_daily_refresh(spark, dirty_dir, AS_OF).collect()}
    assert {r.status for r in second.values()} == {"rejected"}
    assert (second["fct_orders"].failed_checks, second["dim_customers"].failed_checks) == (2, 1)
    assert table_location(spark, "marts", "fct_orders") == published
    assert sorted(spark.table("marts.fct_orders").collect()) == before

    rerun = {r.table_name: r for r in jobs.run_daily_refresh(spark, clean_dir, AS_OF).collect()}
    assert rerun == first
    assert sorted(spark.table("marts.fct_orders").collect()) == before


def test_published_fact_files_cover_successive_dates(spark, clean_dir):
    jobs.run_daily_refresh(spark, clean_dir, AS_OF)
    from pyspark.sql import functions as F

    ranges = (
        spark.table("marts.fct_orders")
        .groupBy(F.input_file_name().alias("f"))
        .agg(F.min("order_date").alias("lo"), F.max("order_date").alias("hi"))
        .orderBy("lo")
        .collect()
    )
    for a, b in zip(ranges, ranges[1:]):
        assert a.hi <= b.lo


def test_one_date_is_spread_over_several_tasks(spark):
    busy = spark.range(20_000).selectExpr("id", "date'1996-01-01' as order_date")
    # Partitions as small as these would be merged again.
    spark.conf.set("spark.sql.adaptive.coalescePartitions.enabled", "false")
    tasks = tables.cluster_by(busy, "order_date").selectExpr("id", "spark_partition_id() as task").collect()
    spark.conf.unset("spark.sql.adaptive.coalescePartitions.enabled")
    assert len({r.task for r in tasks}) > 1


@pytest.mark.parametrize("stopped_at", ["release", "dim_customers"])
def test_marts_switch_together_when_a_run_stops(spark, clean_dir, dirty_dir, monkeypatch, stopped_at):
    layers.run_fct_orders(spark, clean_dir)
    layers.run_dim_customers(spark, clean_dir)
    point = tables.point_table

    def stop(spark, database, table, *args, **kwargs):
        if table == stopped_at:
            raise RuntimeError("stopped")
        point(spark, database, table, *args, **kwargs)

    monkeypatch.setattr(tables, "point_table", stop)
    paths = layers.write_marts(layers.Layers.from_folder(spark, dirty_dir), new_run_id())
    with pytest.raises(RuntimeError, match="stopped"):
        tables.publish(spark, "marts", paths, dirty_dir)
    monkeypatch.undo()
    # Either both marts are the earlier ones or both are the new ones.
    whole = layers.Layers.from_folder(spark, clean_dir if stopped_at == "release" else dirty_dir)
    for name in layers.MART_NAMES:
        stored = tables.published_table(spark, "marts", name)
        assert_same_rows(stored.collect(), whole.model(name).collect(), name)


def test_reports_and_checks_leave_the_stored_marts_alone(spark, clean_dir):
    jobs.run_daily_refresh(spark, clean_dir, AS_OF)
    before = [table_location(spark, "marts", name) for name in layers.MART_NAMES]
    assert {r.status for r in quality.run_mart_quality_report(spark, clean_dir).collect()} == {"pass"}
    jobs.run_publish_reports(spark, clean_dir).collect()
    assert [table_location(spark, "marts", name) for name in layers.MART_NAMES] == before


def test_file_without_a_declared_column_is_rejected(spark, clean_dir, tmp_path):
    headers = Sources(spark, clean_dir).order_headers
    headers.coalesce(1).write.parquet(str(tmp_path / "order_headers.parquet"))
    headers.drop("o_totalprice").coalesce(1).write.mode("append").parquet(str(tmp_path / "order_headers.parquet"))
    with pytest.raises(ValueError, match="lacks o_totalprice"):
        Sources(spark, str(tmp_path)).order_headers


def test_gated_build_skips_on_failing_sources(spark, dirty_dir):
    rows = jobs.run_source_gated_build(spark, dirty_dir, "intermediate").collect()
    assert [(r.layer, r.table_name, r.row_count, r.status) for r in rows] == [
        ("staging", "stg_orders", None, "skipped"),
        ("staging", "stg_lineitems", None, "skipped"),
        ("staging", "stg_customers", None, "skipped"),
        ("intermediate", "int_order_items", None, "skipped"),
    ]


def test_gated_build_builds_clean_sources(spark, clean_dir):
    rows = {r.table_name: r for r in jobs.run_source_gated_build(spark, clean_dir, "marts").collect()}
    assert {r.status for r in rows.values()} == {"built"}
    assert rows["stg_orders"].row_count == 4
    assert rows["fct_orders"].row_count == spark.table("marts.fct_orders").count()
    assert spark.table("stg_tpch_orders").count() == 4


def test_data_dictionary(spark, sf0001):
    rows = jobs.run_data_dictionary(spark, sf0001).collect()
    by_table = {}
    for r in rows:
        by_table.setdefault(r.table_name, []).append(r)
    assert len(by_table) == 13
    assert [r.column_name for r in by_table["fct_orders"]][:2] == ["order_key", "customer_key"]
    assert len(by_table["order_lines"]) == 17
    types = {(r.table_name, r.column_name): r.data_type for r in rows}
    assert types[("order_lines", "loaded_at")] == "timestamp_ntz"
    assert types[("fct_orders", "net_revenue")] == "decimal(36,4)"
    described = {(r.table_name, r.column_name) for r in rows if r.description}
    assert ("order_headers", "o_orderkey") in described
    assert len({r.row_count for r in by_table["accounts"]}) == 1


def test_publish_reports(spark, clean_dir, scratch):
    out = os.path.join(scratch, "reports-out")
    rows = {r.report_name: r.row_count for r in jobs.run_publish_reports(spark, clean_dir, out, AS_OF).collect()}
    assert set(rows) == {
        "revenue_by_segment", "monthly_revenue", "shipping_breakdown", "value_tier_distribution",
    }
    assert rows["shipping_breakdown"] == 1
    months = [r.order_month for r in spark.table("reports.monthly_revenue").collect()]
    assert months == sorted(months)
    assert len(months) == rows["monthly_revenue"]
