"""The curated daily run, the quarantine tables and the drift of a stored fact."""

from __future__ import annotations

import datetime as dt
import os

import pytest
from pyspark.sql import functions as F

from ordermart.plans import curated_marts, curation, drift
from ordermart.sources.reader import Sources
from ordermart.sources.tables import published_table, table_location
from tests import fixtures
from tests.conftest import assert_same_rows, duck_rows

CURATED_ORDERS_SQL = """
WITH h AS (SELECT o_orderkey, o_custkey, loaded_at FROM order_headers
           WHERE o_custkey IN (SELECT c_custkey FROM accounts) AND o_orderstatus IN ('O', 'F', 'P')
             AND o_totalprice IS NOT NULL AND o_orderdate IS NOT NULL),
l AS (SELECT DISTINCT l_orderkey, l_linenumber FROM order_lines
      WHERE l_orderkey IN (SELECT o_orderkey FROM h) AND l_linenumber IS NOT NULL AND l_quantity IS NOT NULL
        AND l_extendedprice IS NOT NULL AND l_discount IS NOT NULL AND l_shipdate IS NOT NULL
        AND coalesce(l_receiptdate >= l_shipdate, true))
SELECT l_orderkey, count(*) FROM l GROUP BY l_orderkey HAVING count(*) <= 50
"""


@pytest.mark.parametrize("folder", ["sf001", "odd"])
def test_curated_marts_pass_their_checks_and_are_published(spark, request, folder):
    source_dir = request.getfixturevalue(folder)
    fact = curated_marts.run_publish_curated_marts(spark, source_dir)
    assert_same_rows(fact.select("order_key", "num_line_items").collect(), duck_rows(source_dir, CURATED_ORDERS_SQL))
    stored = published_table(spark, "curated_marts", "fct_orders")
    assert_same_rows(stored.collect(), fact.collect(), "published")
    reported = spark.table("curated_marts.rejections").agg(F.sum("rows")).first()[0]
    kept_apart = ("order_headers_quarantine", "order_lines_quarantine", "large_order_lines")
    assert reported == sum(spark.table(f"curated_marts.{name}").count() for name in kept_apart)


def test_failing_checks_leave_the_published_marts(spark, odd, scratch, monkeypatch):
    curated_marts.run_publish_curated_marts(spark, odd)
    before = table_location(spark, "curated_marts", "fct_orders")
    # The invented segment RETAIL is none of the accepted ones.
    dirty = fixtures.write_sources(spark, os.path.join(scratch, "curated-dirty"))
    assert curated_marts.run_publish_curated_marts(spark, dirty).count() > 0
    assert table_location(spark, "curated_marts", "fct_orders") == before


def test_quarantine_without_rejected_rows(spark, scratch):
    clean = fixtures.write_sources(spark, os.path.join(scratch, "quarantine-clean"), clean=True)
    assert curation.run_quarantine_order_lines(spark, clean).count() == Sources(spark, clean).order_lines.count()
    assert spark.table("curated.order_lines_quarantine").count() == 0
    assert spark.table("curated.order_lines_reject_reasons").count() == 0
