"""Parts bought together, stock classes, and figures at past months' ends."""

from __future__ import annotations

import re

import pytest

from ordermart.plans import baskets, customer_features, inventory, known_history
from tests.conftest import assert_same_rows, duck_rows

CASES = [
    ("parts_bought_together", baskets.run_parts_bought_together, baskets.PARTS_BOUGHT_TOGETHER_SQL),
    ("revenue_restatements", known_history.run_revenue_restatements, known_history.REVENUE_RESTATEMENTS_SQL),
    ("order_backlog_history", inventory.run_order_backlog_history, inventory.ORDER_BACKLOG_HISTORY_SQL),
    (
        "customer_month_features",
        customer_features.run_customer_month_features,
        customer_features.CUSTOMER_MONTH_FEATURES_SQL,
    ),
    ("part_stock_classes", inventory.run_part_stock_classes, inventory.PART_STOCK_CLASSES_SQL),
]


@pytest.mark.parametrize("name,run,sql", CASES, ids=[c[0] for c in CASES])
@pytest.mark.parametrize("folder", ["sf001", "odd"])
def test_matches_reference_sql(spark, request, folder, name, run, sql):
    source_dir = request.getfixturevalue(folder)
    assert_same_rows(run(spark, source_dir).collect(), duck_rows(source_dir, sql), name)


def test_large_orders_are_split(spark, odd, monkeypatch):
    monkeypatch.setattr(baskets, "PARTS_PER_TASK", 2)
    rows = baskets.run_parts_bought_together(spark, odd).collect()
    assert_same_rows(rows, duck_rows(odd, baskets.PARTS_BOUGHT_TOGETHER_SQL))


def made_up_orders(spark):
    """Lines and headers made up for the test: 40 orders of 5 customers over 12 parts, some lines twice."""
    lines = [(o, (o * k) % 12) for o in range(1, 41) for k in (1, 2, 5, 5)]
    headers = [(o, o % 5) for o in range(1, 41)]
    return (
        spark.createDataFrame(lines, "l_orderkey bigint, l_partkey bigint"),
        spark.createDataFrame(headers, "o_orderkey bigint, o_custkey bigint"),
    )


def test_tasks_follow_the_number_of_pairs(spark, monkeypatch):
    lines, _ = made_up_orders(spark)
    whole = baskets.parts_bought_together(lines).collect()
    monkeypatch.setattr(baskets, "PAIRS_PER_TASK", 5)
    split = baskets.parts_bought_together(lines)
    plan = split._jdf.queryExecution().executedPlan().toString()
    tasks = re.findall(r"hashpartitioning\(part_a#\d+L, part_b#\d+L, (\d+)\)", plan)
    assert tasks and int(tasks[0]) > int(spark.conf.get("spark.sql.shuffle.partitions"))
    assert_same_rows(split.collect(), whole)


def test_recommendations_move_candidates_once_and_split_large_customers(spark, monkeypatch):
    lines, headers = made_up_orders(spark)
    whole = baskets.part_recommendations(lines, headers).collect()
    assert whole
    monkeypatch.setattr(baskets, "OWNED_PER_TASK", 3)
    split = baskets.part_recommendations(lines, headers)
    plan = split._jdf.queryExecution().executedPlan().toString()
    assert re.search(r"hashpartitioning\(customer_key#\d+L, section#\d+, \d+\), REPARTITION_BY_NUM", plan)
    assert_same_rows(split.collect(), whole)
