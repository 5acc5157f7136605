"""Analytic reports against their reference SQL, and approximate ones against exact counts."""

from __future__ import annotations

import pytest
from pyspark.sql import functions as F

from ordermart.plans import analytics as A
from ordermart.plans.layers import Layers
from tests.conftest import assert_same_rows, duck_rows

CASES = [
    ("revenue_by_nation", A.run_revenue_by_nation, A.REVENUE_BY_NATION_SQL),
    ("trade_flows", A.run_trade_flows, A.TRADE_FLOWS_SQL),
    (
        "provider_shipping_performance",
        A.run_provider_shipping_performance,
        A.PROVIDER_SHIPPING_PERFORMANCE_SQL,
    ),
    ("part_type_revenue", A.run_part_type_revenue, A.PART_TYPE_REVENUE_SQL),
    (
        "part_provider_concentration",
        A.run_part_provider_concentration,
        A.PART_PROVIDER_CONCENTRATION_SQL,
    ),
    ("ship_mode_performance", A.run_ship_mode_performance, A.SHIP_MODE_PERFORMANCE_SQL),
    ("monthly_return_rate", A.run_monthly_return_rate, A.MONTHLY_RETURN_RATE_SQL),
    ("top_customers_by_segment", A.run_top_customers_by_segment, A.TOP_CUSTOMERS_BY_SEGMENT_SQL),
    (
        "customer_cohort_retention",
        A.run_customer_cohort_retention,
        A.CUSTOMER_COHORT_RETENTION_SQL,
    ),
    (
        "cumulative_monthly_revenue",
        A.run_cumulative_monthly_revenue,
        A.CUMULATIVE_MONTHLY_REVENUE_SQL,
    ),
    ("order_size_distribution", A.run_order_size_distribution, A.ORDER_SIZE_DISTRIBUTION_SQL),
    ("discount_band_revenue", A.run_discount_band_revenue, A.DISCOUNT_BAND_REVENUE_SQL),
    ("priority_shipping", A.run_priority_shipping, A.PRIORITY_SHIPPING_SQL),
    ("segment_year_growth", A.run_segment_year_growth, A.SEGMENT_YEAR_GROWTH_SQL),
    ("clerk_workload", A.run_clerk_workload, A.CLERK_WORKLOAD_SQL),
    ("top_parts_by_year", A.run_top_parts_by_year, A.TOP_PARTS_BY_YEAR_SQL),
    ("fulfilment_lead_times", A.run_fulfilment_lead_times, A.FULFILMENT_LEAD_TIMES_SQL),
    ("balance_value_matrix", A.run_balance_value_matrix, A.BALANCE_VALUE_MATRIX_SQL),
    (
        "customer_nation_percentile",
        A.run_customer_nation_percentile,
        A.CUSTOMER_NATION_PERCENTILE_SQL,
    ),
    ("reorder_intervals", A.run_reorder_intervals, A.REORDER_INTERVALS_SQL),
    ("customer_value_history", A.run_customer_value_history, A.CUSTOMER_VALUE_HISTORY_SQL),
    ("segment_month_pivot", A.run_segment_month_pivot, A.SEGMENT_MONTH_PIVOT_SQL),
    ("mart_reconciliation", A.run_mart_reconciliation, A.MART_RECONCILIATION_SQL),
    ("heavy_hitter_providers", A.run_heavy_hitter_providers, A.HEAVY_HITTER_PROVIDERS_SQL),
]

# Top-k reports break ties between equal rows in any order, so they are
# compared on their ranked values only.
TIE_FREE = {"top_customers_by_segment", "top_parts_by_year"}


@pytest.mark.parametrize("name,run,sql", CASES, ids=[c[0] for c in CASES])
def test_matches_reference_sql(spark, sf001, name, run, sql):
    assert_same_rows(run(spark, sf001).collect(), duck_rows(sf001, sql), name)


@pytest.mark.parametrize("name,run,sql", CASES, ids=[c[0] for c in CASES])
def test_matches_reference_sql_on_odd_rows(spark, odd, name, run, sql):
    actual = run(spark, odd).collect()
    expected = duck_rows(odd, sql)
    if name == "top_customers_by_segment":
        actual = [(r[0], r[1], r[4]) for r in actual]
        expected = [(r[0], r[1], r[4]) for r in expected]
    assert_same_rows(actual, expected, name)


def test_approx_monthly_buyers_within_five_percent(spark, sf001):
    approx = {r.order_month: r.approx_buyers for r in A.run_approx_monthly_buyers(spark, sf001).collect()}
    exact = dict(
        duck_rows(
            sf001,
            "SELECT CAST(date_trunc('month', o_orderdate) AS DATE), count(DISTINCT o_custkey)"
            " FROM order_headers WHERE o_orderdate IS NOT NULL GROUP BY 1",
        )
    )
    assert set(approx) == set(exact)
    for month, n in exact.items():
        assert abs(approx[month] - n) <= 0.05 * n, month


def test_approx_quantiles_rank_error(spark, sf001):
    fct = Layers.from_folder(spark, sf001).fct_orders.where(F.col("net_revenue").isNotNull())
    values = {}
    for r in fct.select("market_segment", F.col("net_revenue").cast("double").alias("v")).collect():
        values.setdefault(r.market_segment, []).append(r.v)
    rows = A.approx_order_value_quantiles(fct).collect()
    assert {r.market_segment for r in rows} == set(values)
    for r in rows:
        xs = values[r.market_segment]
        n = len(xs)
        for q, v in ((0.5, r.p50), (0.9, r.p90), (0.99, r.p99)):
            below = sum(x < v for x in xs)
            at_or_below = sum(x <= v for x in xs)
            assert below <= (q + 0.01) * n and at_or_below >= (q - 0.01) * n


def test_heavy_hitters(spark, sf001):
    items = Layers.from_folder(spark, sf001).int_order_items
    total = items.count()
    counts = {r.supplier_key: r["count"] for r in items.groupBy("supplier_key").count().collect()}
    got = {r.supplier_key: r for r in A.heavy_hitter_providers(items).collect()}
    for key, n in counts.items():
        if n >= 0.01 * total:
            assert key in got
        if n < 0.005 * total:
            assert key not in got
    for key, r in got.items():
        assert abs(r.approx_lines - counts[key]) <= 0.001 * total
        assert r.share == pytest.approx(r.approx_lines / total)


def test_competition_rank_matches_window_on_skewed_groups(spark):
    from pyspark.sql import Window

    from ordermart.operators.ranking import competition_rank

    # One group holds most rows; values repeat and include NULLs.
    df = spark.range(5000).select(
        F.when(F.col("id") % 10 < 7, F.lit("hot")).when(F.col("id") % 10 < 9, F.lit("b")).alias("g"),
        F.when(F.col("id") % 13 == 0, F.lit(None)).otherwise(F.col("id") % 97).alias("v"),
        "id",
    )
    ranked = competition_rank(df, ["g"], "v").select("id", "rank", "group_rows")
    w = Window.partitionBy("g").orderBy(F.col("v").desc_nulls_last())
    expected = df.select(
        "id",
        F.rank().over(w).alias("rank"),
        F.count(F.lit(1)).over(Window.partitionBy("g")).alias("group_rows"),
    )
    assert_same_rows(ranked.collect(), expected.collect(), "rank")


def test_part_provider_concentration_on_made_up_lines(spark):
    from decimal import Decimal as D

    rows = [
        # part 1: provider 20 leads; an unknown provider adds to the total only
        (1, 10, D("5.00")), (1, 20, D("3.00")), (1, 20, D("4.00")), (1, None, D("50.00")),
        # part 2: a tie goes to the smaller provider key
        (2, 30, D("2.00")), (2, 31, D("2.00")),
        # part 3: one provider; part 4: quantities unknown; NULL part ignored
        (3, 40, D("1.00")), (3, 40, D("1.00")), (4, 50, None), (None, 60, D("9.00")),
    ]
    lines = spark.createDataFrame(rows, "part_key bigint, supplier_key bigint, quantity decimal(12,2)")
    got = {r.part_key: r for r in A.part_provider_concentration(lines).collect()}
    assert set(got) == {1, 2, 3, 4}
    assert (got[1].providers, got[1].lines, got[1].total_quantity) == (2, 4, D("62.00"))
    assert (got[1].top_provider_key, got[1].top_provider_quantity) == (20, D("7.00"))
    assert got[1].top_provider_share == pytest.approx(7 / 62)
    assert (got[2].top_provider_key, got[2].top_provider_share) == (30, 0.5)
    assert got[3].single_source and got[3].top_provider_share == 1.0
    assert got[4].top_provider_key is None and got[4].total_quantity is None
    assert got[4].single_source
