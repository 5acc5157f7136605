"""Staging models and reports against reference SQL, the fact against its plain grouping."""

from __future__ import annotations

import datetime as dt

import pytest
from pyspark.sql import functions as F

from ordermart.plans import layers, reports, staging
from ordermart.plans.layers import Layers
from tests.conftest import assert_same_rows, duck_rows

CASES = [
    ("stg_orders", staging.STG_ORDERS_SQL),
    ("stg_lineitems", staging.STG_LINEITEMS_SQL),
    ("stg_customers", staging.STG_CUSTOMERS_SQL),
]


@pytest.mark.parametrize("name,sql", CASES, ids=[c[0] for c in CASES])
def test_model_matches_reference_sql(spark, sf001, name, sql):
    df = Layers.from_folder(spark, sf001).model(name)
    assert_same_rows(df.collect(), duck_rows(sf001, sql), name)


def test_contract_types(spark, sf0001):
    built = Layers.from_folder(spark, sf0001)
    fct = dict((f.name, f.dataType.simpleString()) for f in built.fct_orders.schema.fields)
    assert fct["net_revenue"] == "decimal(36,4)"
    assert fct["total_revenue_with_tax"] == "decimal(38,6)"
    assert fct["order_discount_pct"] == "decimal(33,2)"
    assert fct["avg_discount_pct"] == "decimal(16,6)"
    assert fct["num_line_items"] == "bigint"
    dim = dict((f.name, f.dataType.simpleString()) for f in built.dim_customers.schema.fields)
    assert dim["lifetime_revenue"] == "decimal(22,2)"
    assert dim["avg_order_value"] == "decimal(16,6)"
    assert dim["days_since_last_order"] == "int"
    items = dict((f.name, f.dataType.simpleString()) for f in built.int_order_items.schema.fields)
    assert items["discount_amount"] == "decimal(16,2)"
    assert items["net_item_price"] == "decimal(26,4)"
    assert items["gross_item_price"] == "decimal(38,6)"


REPORT_CASES = [
    ("revenue_by_segment", reports.run_revenue_by_segment, reports.REVENUE_BY_SEGMENT_SQL),
    ("monthly_revenue", reports.run_monthly_revenue, reports.MONTHLY_REVENUE_SQL),
    ("shipping_breakdown", reports.run_shipping_breakdown, reports.SHIPPING_BREAKDOWN_SQL),
    (
        "value_tier_distribution",
        reports.run_value_tier_distribution,
        reports.VALUE_TIER_DISTRIBUTION_SQL,
    ),
]


@pytest.mark.parametrize("name,run,sql", REPORT_CASES, ids=[c[0] for c in REPORT_CASES])
def test_reports_match_reference_sql(spark, sf001, name, run, sql):
    assert_same_rows(run(spark, sf001).collect(), duck_rows(sf001, sql), name)


def test_report_order(spark, sf001):
    rows = reports.run_revenue_by_segment(spark, sf001).collect()
    counts = [r.total_orders for r in rows]
    assert counts == sorted(counts, reverse=True)
    months = [r.order_month for r in reports.run_monthly_revenue(spark, sf001).collect()]
    known = [m for m in months if m is not None]
    assert known == sorted(known)
    totals = [r.total_revenue for r in reports.run_value_tier_distribution(spark, sf001).collect()]
    assert totals == sorted(totals, reverse=True)


def test_views_are_registered(spark, sf0001):
    layers.run_stg_orders(spark, sf0001)
    layers.run_int_order_items(spark, sf0001)
    names = {t.name for t in spark.catalog.listTables()}
    assert {"stg_tpch_orders", "int_order_items"} <= names


def test_dim_as_of_recency(spark, sf0001):
    dim = Layers.from_folder(spark, sf0001, as_of=dt.date(2002, 1, 1)).dim_customers
    row = dim.where(F.col("most_recent_order_date").isNotNull()).first()
    assert row.days_since_last_order == (dt.date(2002, 1, 1) - row.most_recent_order_date).days
