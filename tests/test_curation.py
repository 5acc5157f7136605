"""Curation jobs against reference SQL and brute-force Python versions."""

from __future__ import annotations

import datetime as dt
import decimal
from collections import Counter, defaultdict
from contextlib import contextmanager

import pyarrow.parquet as pq
import pytest

from ordermart.operators import curation as operators
from ordermart.plans import curation as C
from ordermart.session import OPEN_FILES_CONF, open_files_at_once
from ordermart.sources.reader import Sources
from tests.conftest import assert_same_rows, duck_rows

CASES = [
    ("dedupe_order_lines", C.run_dedupe_order_lines, C.DEDUPE_ORDER_LINES_SQL),
    ("dedupe_order_headers", C.run_dedupe_order_headers, C.DEDUPE_ORDER_HEADERS_SQL),
    ("quarantine_order_lines", C.run_quarantine_order_lines, C.QUARANTINE_ORDER_LINES_SQL),
    ("quarantine_order_headers", C.run_quarantine_order_headers, C.QUARANTINE_ORDER_HEADERS_SQL),
    ("order_line_coverage", C.run_order_line_coverage, C.ORDER_LINE_COVERAGE_SQL),
    ("late_arrivals_report", C.run_late_arrivals_report, C.LATE_ARRIVALS_REPORT_SQL),
    ("order_status_history", C.run_order_status_history, C.ORDER_STATUS_HISTORY_SQL),
    ("code_variants_report", C.run_code_variants_report, C.CODE_VARIANTS_REPORT_SQL),
    (
        "conflicting_account_keys",
        C.run_conflicting_account_keys,
        C.CONFLICTING_ACCOUNT_KEYS_SQL,
    ),
]


@pytest.mark.parametrize("name,run,sql", CASES, ids=[c[0] for c in CASES])
def test_matches_reference_sql(spark, sf001, name, run, sql):
    assert_same_rows(run(spark, sf001).collect(), duck_rows(sf001, sql), name)


@pytest.mark.parametrize("name,run,sql", CASES, ids=[c[0] for c in CASES])
def test_matches_reference_sql_on_odd_rows(spark, odd, name, run, sql):
    assert_same_rows(run(spark, odd).collect(), duck_rows(odd, sql), name)


def test_dedupe_keeps_one_row_per_key(spark, sf001):
    rows = C.run_dedupe_order_lines(spark, sf001).collect()
    keys = Counter((r.l_orderkey, r.l_linenumber) for r in rows)
    assert max(keys.values()) == 1


def test_quarantine_tables_split_rows(spark, sf001):
    total = Sources(spark, sf001).order_lines.count()
    C.run_quarantine_order_lines(spark, sf001)
    accepted = spark.table("curated.order_lines_accepted")
    quarantined = spark.table("curated.order_lines_quarantine")
    assert accepted.where("reject_reason IS NOT NULL").count() == 0
    assert quarantined.where("reject_reason IS NULL").count() == 0
    assert accepted.count() + quarantined.count() == total
    reasons = {r.reject_reason for r in C.reason_counts(quarantined).collect()}
    assert reasons <= {"missing_key", "missing_amount", "unknown_order", "bad_date"}


def test_quarantine_is_written_without_sorting(spark, monkeypatch):
    before = spark.conf.get(OPEN_FILES_CONF)
    spark.sql("CREATE TABLE split_rows (id BIGINT, rejected BOOLEAN) USING parquet PARTITIONED BY (rejected)")
    plans = []

    @contextmanager
    def explained(session, files):
        with open_files_at_once(session, files):
            # Spark falls back to sorting once this many files are open.
            assert int(spark.conf.get(OPEN_FILES_CONF)) > 2
            plans.append(spark.sql("EXPLAIN INSERT INTO split_rows SELECT id, id > 5 FROM range(9)").first()[0])
            yield

    monkeypatch.setattr(C, "open_files_at_once", explained)
    tagged = spark.range(9).selectExpr("id", "IF(id > 5, 'bad_date', NULL) AS reject_reason")
    accepted, quarantined = C.write_quarantine(tagged, "split_rows")
    assert len(plans) == 1 and "Sort" not in plans[0]
    assert sorted(r.id for r in accepted.collect()) == [0, 1, 2, 3, 4, 5]
    assert sorted(r.id for r in quarantined.collect()) == [6, 7, 8]
    assert spark.conf.get(OPEN_FILES_CONF) == before


def _py_text(value) -> str | None:
    """Spark's default text form of a value, written out by hand for the test."""
    if value is None:
        return None
    if isinstance(value, dt.datetime):
        text = value.strftime("%Y-%m-%d %H:%M:%S")
        if value.microsecond:
            text += f".{value.microsecond:06d}".rstrip("0")
        return text
    if isinstance(value, dt.date):
        return value.isoformat()
    if isinstance(value, decimal.Decimal):
        return f"{value:f}"
    return str(value)


def _sort_key(value):
    if isinstance(value, str):
        return [ord(ch) for ch in value]
    return value


def test_column_profile_against_python(spark, odd):
    rows = {(r.table_name, r.column_name): r for r in C.run_column_profile(spark, odd).collect()}
    for table in ["order_headers", "accounts", "nation_codes"]:
        data = pq.read_table(f"{odd}/{table}.parquet").to_pylist()
        for column in data[0]:
            values = [row[column] for row in data]
            present = [v for v in values if v is not None]
            got = rows[(table, column)]
            assert got.row_count == len(values)
            assert got.null_count == len(values) - len(present)
            assert got.distinct_count == len(set(present))
            if present:
                assert got.min_value == _py_text(min(present, key=_sort_key)), (table, column)
                assert got.max_value == _py_text(max(present, key=_sort_key)), (table, column)


def test_code_variants_against_python(spark, odd):
    got = {
        (r.table_name, r.column_name, r.raw_value): (r.canonical_value, r.n_records)
        for r in C.run_code_variants_report(spark, odd).collect()
    }
    expected = {}
    for table, column in C.CODED_COLUMNS:
        counts = Counter(r[column] for r in pq.read_table(f"{odd}/{table}.parquet").to_pylist())
        for raw, n in counts.items():
            if raw is not None and raw.strip().upper() != raw:
                expected[(table, column, raw)] = (raw.strip().upper(), n)
    assert got == expected


def test_conflicting_account_keys_against_python(spark, odd):
    data = pq.read_table(f"{odd}/accounts.parquet").to_pylist()
    by_key = defaultdict(list)
    for row in data:
        by_key[row["c_custkey"]].append(row)
    expected = {}
    columns = list(data[0])
    for key, rows in by_key.items():
        versions = {tuple(r.values()) for r in rows}
        if len(versions) > 1:
            differing = [c for c in columns if len({r[c] for r in rows}) > 1]
            expected[key] = (len(rows), len(versions), ",".join(differing))
    got = {
        r.customer_key: (r.total_rows, r.versions, r.differing_columns)
        for r in C.run_conflicting_account_keys(spark, odd).collect()
    }
    assert got == expected


def _intervals_by_hand(rows):
    """Status intervals written out directly: sort each key, keep changes."""
    per_key = defaultdict(set)
    for key, status, at in rows:
        if key is not None:
            per_key[key].add((status, at))
    out = set()
    for key, deliveries in per_key.items():
        ordered = sorted(deliveries, key=lambda d: (d[1], d[0] is not None, d[0] or ""))
        opened = []
        for i, (status, at) in enumerate(ordered):
            if i == 0 or ordered[i - 1][0] != status:
                opened.append((status, at))
        for i, (status, at) in enumerate(opened):
            until = opened[i + 1][1] if i + 1 < len(opened) else None
            out.add((key, status, at, until, until is None))
    return out


def test_status_intervals_split_a_hot_key(spark):
    from ordermart.operators import curation as ops

    base = dt.datetime(2024, 1, 1)
    statuses = ["O", "F", None, "P"]
    rows = []
    # One key holds most deliveries, with repeats, equal times and NULL statuses.
    for i in range(3000):
        rows.append((1, statuses[(i // 7) % 4], base + dt.timedelta(hours=i // 3)))
    rows += rows[:50]
    for key in range(2, 200):
        for j in range(key % 4 + 1):
            rows.append((key, statuses[(key + j // 2) % 4], base + dt.timedelta(days=j)))
    rows.append((None, "O", base))
    df = spark.createDataFrame(rows, "k bigint, s string, t timestamp_ntz").repartition(8)
    got = ops.status_intervals(df, "k", "s", "t")
    assert {tuple(r) for r in got.collect()} == _intervals_by_hand(rows)
    assert got.count() == len(_intervals_by_hand(rows))


def test_only_repeated_keys_are_compared(spark):
    rows = [(1, 1, "a"), (1, 2, "b"), (1, 2, None), (2, 1, "c"), (None, 1, "d"), (None, 3, "e"), (3, None, "f"), (3, None, "f")]
    few = spark.createDataFrame(rows, "k long, version long, text string")
    df = few.unionByName(spark.range(10, 100_000).selectExpr("id AS k", "id AS version", "'x' AS text"))
    latest = operators.latest_of_few_versions(df, ["k"], ["version"])
    plan = latest._jdf.queryExecution().executedPlan().toString()
    assert "BroadcastHashJoin" in plan and "SortMergeJoin" not in plan
    assert Counter(map(tuple, latest.collect())) == Counter(map(tuple, operators.latest_version(df, ["k"], ["version"]).collect()))
