"""Reusable checks and the declared suites."""

from __future__ import annotations

import pytest

from ordermart.operators import checks
from ordermart.plans import quality
from tests.conftest import assert_same_rows, duck_rows

VALUES = [0, 1, 1, 1, 50, 51, 51, None, None]


@pytest.fixture(scope="module")
def column(spark):
    return spark.createDataFrame([(v,) for v in VALUES], "v bigint")


def test_unique(column):
    rows = {(r.value, r.n_records) for r in checks.check_unique(column, "v").collect()}
    assert rows == {(1, 3), (51, 2)}


def test_not_null(column):
    assert checks.check_not_null(column, "v").count() == 2


def test_relationships(spark, column):
    parent = spark.createDataFrame([(1,), (50,), (None,), (50,)], "k bigint")
    rows = sorted(r.v for r in checks.check_relationships(column, "v", parent, "k").collect())
    assert rows == [0, 51, 51]
    counted = checks.relationship_failures(column, "v", parent, "k").first().failures
    assert counted == 3


def test_accepted_values(column):
    rows = {(r.value, r.n_records) for r in checks.check_accepted_values(column, "v", [1, 50]).collect()}
    assert rows == {(0, 1), (51, 2)}


def test_accepted_range(column):
    rows = sorted(r.v for r in checks.check_accepted_range(column, "v", 1, 50).collect())
    assert rows == [0, 51, 51]
    assert checks.check_accepted_range(column, "v", 0, None).count() == 0
    assert checks.check_accepted_range(column, "v", None, None).count() == 0


def test_accepted_values_is_case_sensitive(spark):
    df = spark.createDataFrame([("O",), (" O",), ("o",), ("F",), (None,)], "s string")
    rows = {r.value for r in checks.check_accepted_values(df, "s", ["O", "F", "P"]).collect()}
    assert rows == {" O", "o"}


def test_suite_on_single_column(spark, column):
    suite = [
        quality.unique("t", "v"),
        quality.not_null("t", "v"),
        quality.accepted_values("t", "v", [1, 50]),
        quality.accepted_range("t", "v", 1, 50),
        quality.accepted_range("t", "v", 0),
        quality.relationships("t", "v", "p", "k"),
    ]
    parent = spark.createDataFrame([(1,), (50,), (None,)], "k bigint")
    rows = quality.evaluate(suite, {"t": column, "p": parent}).collect()
    assert [r.failures for r in rows] == [2, 2, 2, 3, 0, 3]
    assert [r.status for r in rows] == ["fail"] * 4 + ["pass", "fail"]


CHECK_CASES = [
    ("check_unique", quality.run_check_unique, quality.CHECK_UNIQUE_SQL),
    ("check_not_null", quality.run_check_not_null, quality.CHECK_NOT_NULL_SQL),
    ("check_relationships", quality.run_check_relationships, quality.CHECK_RELATIONSHIPS_SQL),
    ("check_accepted_values", quality.run_check_accepted_values, quality.CHECK_ACCEPTED_VALUES_SQL),
    ("check_accepted_range", quality.run_check_accepted_range, quality.CHECK_ACCEPTED_RANGE_SQL),
    ("source_quality_report", quality.run_source_quality_report, quality.SOURCE_QUALITY_REPORT_SQL),
    ("mart_quality_report", quality.run_mart_quality_report, quality.MART_QUALITY_REPORT_SQL),
]


@pytest.mark.parametrize("name,run,sql", CHECK_CASES, ids=[c[0] for c in CHECK_CASES])
def test_checks_match_reference_sql(spark, sf001, name, run, sql):
    assert_same_rows(run(spark, sf001).collect(), duck_rows(sf001, sql), name)


def test_source_report_on_odd_rows(spark, odd):
    actual = quality.run_source_quality_report(spark, odd).collect()
    assert len(actual) == 30
    assert_same_rows(actual, duck_rows(odd, quality.SOURCE_QUALITY_REPORT_SQL), "odd")


def test_mart_report_on_odd_rows(spark, odd):
    actual = quality.run_mart_quality_report(spark, odd).collect()
    assert len(actual) == 13
    assert_same_rows(actual, duck_rows(odd, quality.MART_QUALITY_REPORT_SQL), "odd")


def test_orphans_are_found_without_shuffling_all_rows(spark):
    parent, child = spark.range(100_000).toDF("id"), spark.range(3, 100_003).toDF("ref")
    before = spark.conf.get("spark.sql.autoBroadcastJoinThreshold")
    spark.conf.set("spark.sql.autoBroadcastJoinThreshold", "50k")
    try:
        orphans = checks.check_relationships(child, "ref", parent, "id")
        plan = orphans._jdf.queryExecution().executedPlan().toString()
        assert "BroadcastHashJoin" in plan and "SortMergeJoin" not in plan
        assert sorted(r.ref for r in orphans.collect()) == [100_000, 100_001, 100_002]
    finally:
        spark.conf.set("spark.sql.autoBroadcastJoinThreshold", before)
