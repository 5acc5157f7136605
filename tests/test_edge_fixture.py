"""Worked values on the hand-made edge fixture."""

from __future__ import annotations

import datetime as dt
import os
from decimal import Decimal as D

import pytest

from ordermart.plans import quality, reports
from ordermart.plans.layers import Layers
from ordermart.sources.reader import Sources
from tests import fixtures


@pytest.fixture(scope="module")
def edge_dir(spark, scratch):
    return fixtures.write_sources(spark, os.path.join(scratch, "edge"))


@pytest.fixture(scope="module")
def built(spark, edge_dir):
    return Layers.from_folder(spark, edge_dir, as_of=dt.date(1996, 5, 1))


def test_balance_tiers(built):
    tiers = {r.customer_key: r.balance_tier for r in built.stg_customers.collect()}
    assert tiers == {
        1: "negative", 2: "low", 3: "low", 4: "medium", 5: "medium", 6: "high", 7: "high",
    }


def test_line_amounts(built):
    rows = {
        (r.order_key, r.quantity): (r.discount_amount, r.net_item_price, r.shipping_performance)
        for r in built.int_order_items.collect()
    }
    assert rows[(10, D("1.00"))] == (D("-0.13"), D("12.3750"), "on_time")
    assert rows[(10, D("2.00"))] == (D("-10.00"), D("90.0000"), "slightly_late")
    assert rows[(30, D("5.00"))] == (D("-1.00"), D("49.0000"), "late")
    assert 77 not in {k for k, _ in rows}


def test_fact_rows(built):
    fct = {r.order_key: r for r in built.fct_orders.collect()}
    assert sorted(fct) == [10, 20, 30, 50, 60]
    r10 = fct[10]
    assert r10.order_month == dt.date(1996, 2, 1)
    assert (r10.num_line_items, r10.total_quantity, r10.gross_revenue) == (3, D("6.00"), D("312.50"))
    assert (r10.total_discount, r10.net_revenue) == (D("-10.13"), D("302.3750"))
    assert r10.total_revenue_with_tax == D("313.365000")
    assert r10.avg_discount_pct == D("0.036667")
    assert (r10.items_on_time, r10.items_slightly_late, r10.items_late, r10.returned_items) == (1, 2, 0, 1)
    assert r10.order_discount_pct == D("-3.24")
    assert fct[20].order_discount_pct == D("-5.00")
    assert fct[50].order_discount_pct is None
    assert fct[60].order_discount_pct == D("0.00")
    assert (fct[60].customer_name, fct[60].market_segment, fct[60].balance_tier) == (None, None, None)


def test_dimension_rows(built):
    dim = {r.customer_key: r for r in built.dim_customers.collect()}
    expected = {
        1: (1, D("99999.99"), "standard", 62),
        2: (2, D("100000.00"), "valuable", 121),
        3: (1, D("499999.99"), "valuable", 91),
        4: (1, D("500000.00"), "high_value", 61),
        5: (1, D("0.00"), "no_orders", 47),
        6: (0, D("0.00"), "no_orders", None),
        7: (1, D("-5.00"), "standard", 30),
    }
    for key, (count, revenue, tier, recency) in expected.items():
        row = dim[key]
        assert (row.lifetime_order_count, row.lifetime_revenue) == (count, revenue), key
        assert (row.customer_value_tier, row.days_since_last_order) == (tier, recency), key
    assert dim[6].first_order_date is None and dim[6].avg_order_value == D("0")
    assert dim[2].avg_order_value == D("50000.000000")


def test_reports(built):
    segments = reports.revenue_by_segment(built.fct_orders).collect()
    assert (segments[0].market_segment, segments[0].total_orders) == ("BUILDING", 2)
    assert segments[0].total_net_revenue == D("1252.3750")
    assert round(segments[0].avg_discount_pct, 2) == D("-4.12")
    assert len(segments) == 4
    months = [(r.order_month, r.orders, r.monthly_revenue) for r in reports.monthly_revenue(built.fct_orders).collect()]
    assert months == [
        (dt.date(1995, 12, 1), 1, D("950.0000")),
        (dt.date(1996, 1, 1), 1, D("49.0000")),
        (dt.date(1996, 2, 1), 1, D("302.3750")),
        (dt.date(1996, 3, 1), 2, D("10.0000")),
    ]
    ship = reports.shipping_breakdown(built.fct_orders).first()
    assert (ship.on_time, ship.slightly_late, ship.late, ship.on_time_pct) == (3, 2, 2, 60.0)
    tiers = [(r.customer_value_tier, r.customer_count, r.total_revenue) for r in reports.value_tier_distribution(built.dim_customers).collect()]
    assert tiers == [
        ("valuable", 2, D("599999.99")),
        ("high_value", 1, D("500000.00")),
        ("standard", 2, D("99994.99")),
        ("no_orders", 2, D("0.00")),
    ]


def test_suites_find_planted_faults(spark, edge_dir, built):
    source = quality.source_quality_report(Sources(spark, edge_dir)).collect()
    failing = {(r.table_name, r.column_name, r.check_name): r.failures for r in source if r.failures}
    assert failing == {
        ("order_headers", "o_custkey", "relationships"): 1,
        ("order_lines", "l_orderkey", "relationships"): 1,
        ("order_headers", "o_orderstatus", "accepted_values"): 1,
    }
    marts = quality.mart_quality_report(built.fct_orders, built.dim_customers).collect()
    failing = {(r.table_name, r.column_name, r.check_name): r.failures for r in marts if r.failures}
    assert failing == {
        ("fct_orders", "customer_key", "relationships"): 1,
        ("fct_orders", "order_status", "accepted_values"): 1,
        ("dim_customers", "market_segment", "accepted_values"): 1,
    }
    assert len(source) == 30 and len(marts) == 13
