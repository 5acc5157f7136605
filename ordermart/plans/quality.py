"""Declared quality checks on the sources and the marts, evaluated as suites.

A suite is a list of ``Check`` declarations.  Evaluating it returns one row
per check: ``(table_name, column_name, check_name, failures, status)``.

For each table, all not-null and accepted-range checks are folded into a
single aggregate, so the table is scanned once for them.  Accepted-values
checks count distinct failing values in their own filtered aggregate.
Uniqueness and relationships read per-key row counts (a combined aggregate),
computed once per column and shared: a key column that is both checked for
uniqueness and referenced by a child table is shuffled once, and the
anti-join reuses that partitioning.
"""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ordermart.operators import checks
from ordermart.plans.layers import stored_marts
from ordermart.sources.reader import Sources

@dataclass(frozen=True)
class Check:
    table: str
    column: str
    kind: str
    values: tuple = ()
    min_value: object = None
    max_value: object = None
    parent: tuple[str, str] | None = None


def unique(table, column):
    return Check(table, column, "unique")


def not_null(table, column):
    return Check(table, column, "not_null")


def relationships(table, column, to_table, to_field):
    return Check(table, column, "relationships", parent=(to_table, to_field))


def accepted_values(table, column, values):
    return Check(table, column, "accepted_values", values=tuple(values))


def accepted_range(table, column, min_value=None, max_value=None):
    return Check(table, column, "accepted_range", min_value=min_value, max_value=max_value)


ORDER_STATUSES = ("O", "F", "P")
VALUE_TIERS = ("no_orders", "standard", "valuable", "high_value")
MARKET_SEGMENTS = ("AUTOMOBILE", "BUILDING", "FURNITURE", "HOUSEHOLD", "MACHINERY")

# The 30 checks declared on the raw sources.
SOURCE_CHECKS = [
    unique("order_headers", "o_orderkey"),
    not_null("order_headers", "o_orderkey"),
    not_null("order_headers", "o_custkey"),
    relationships("order_headers", "o_custkey", "accounts", "c_custkey"),
    accepted_values("order_headers", "o_orderstatus", ORDER_STATUSES),
    not_null("order_headers", "o_totalprice"),
    not_null("order_headers", "o_orderdate"),
    not_null("order_lines", "l_orderkey"),
    relationships("order_lines", "l_orderkey", "order_headers", "o_orderkey"),
    not_null("order_lines", "l_linenumber"),
    not_null("order_lines", "l_quantity"),
    not_null("order_lines", "l_extendedprice"),
    not_null("order_lines", "l_discount"),
    unique("accounts", "c_custkey"),
    not_null("accounts", "c_custkey"),
    not_null("accounts", "c_name"),
    not_null("accounts", "c_nationkey"),
    relationships("accounts", "c_nationkey", "nation_codes", "n_nationkey"),
    unique("nation_codes", "n_nationkey"),
    not_null("nation_codes", "n_nationkey"),
    not_null("nation_codes", "n_name"),
    not_null("nation_codes", "n_regionkey"),
    relationships("nation_codes", "n_regionkey", "region_codes", "r_regionkey"),
    unique("region_codes", "r_regionkey"),
    not_null("region_codes", "r_regionkey"),
    not_null("region_codes", "r_name"),
    unique("providers", "s_suppkey"),
    not_null("providers", "s_suppkey"),
    unique("part_catalog", "p_partkey"),
    not_null("part_catalog", "p_partkey"),
]

# The 13 checks declared on the marts.
MART_CHECKS = [
    unique("fct_orders", "order_key"),
    not_null("fct_orders", "order_key"),
    not_null("fct_orders", "customer_key"),
    relationships("fct_orders", "customer_key", "dim_customers", "customer_key"),
    accepted_values("fct_orders", "order_status", ORDER_STATUSES),
    not_null("fct_orders", "net_revenue"),
    not_null("fct_orders", "num_line_items"),
    accepted_range("fct_orders", "num_line_items", 1, 50),
    unique("dim_customers", "customer_key"),
    not_null("dim_customers", "customer_key"),
    accepted_values("dim_customers", "customer_value_tier", VALUE_TIERS),
    accepted_values("dim_customers", "market_segment", MARKET_SEGMENTS),
    accepted_range("dim_customers", "lifetime_order_count", 0),
]

ROW_CHECK_KINDS = {"not_null", "accepted_range"}


def _row_check_failures(check: Check):
    if check.kind == "not_null":
        return checks.not_null_failures(check.column)
    return checks.accepted_range_failures(check.column, check.min_value, check.max_value)


def evaluate(suite: list[Check], tables: dict[str, DataFrame]) -> DataFrame:
    """Evaluate ``suite`` over ``tables``; one row per check in declared order."""
    parts: list[DataFrame] = []
    shared: dict[tuple[str, str], DataFrame] = {}

    def counts(table: str, column: str) -> DataFrame:
        # One per-key count per column, shared by its uniqueness and
        # relationship checks so the column is shuffled once.
        if (table, column) not in shared:
            shared[(table, column)] = checks.key_counts(tables[table], column)
        return shared[(table, column)]

    by_table: dict[str, list[tuple[int, Check]]] = {}
    for position, check in enumerate(suite):
        by_table.setdefault(check.table, []).append((position, check))

    for table, declared in by_table.items():
        df = tables[table]
        row_checks = [(p, c) for p, c in declared if c.kind in ROW_CHECK_KINDS]
        if row_checks:
            aggs = [_row_check_failures(c).alias(f"f{p}") for p, c in row_checks]
            stack = ", ".join(f"{p}, f{p}" for p, _ in row_checks)
            parts.append(
                df.agg(*aggs).selectExpr(
                    f"stack({len(row_checks)}, {stack}) AS (position, failures)"
                )
            )
        for position, check in declared:
            if check.kind == "unique":
                counted = checks.repeated_keys(counts(table, check.column))
            elif check.kind == "accepted_values":
                counted = checks.accepted_values_failures(df, check.column, check.values)
            elif check.kind == "relationships":
                parent_table, parent_field = check.parent
                counted = checks.orphan_rows(
                    counts(table, check.column), counts(parent_table, parent_field)
                )
            else:
                continue
            parts.append(counted.select(F.lit(position).alias("position"), "failures"))

    failures = parts[0]
    for part in parts[1:]:
        failures = failures.unionByName(part)
    failures = failures.select(
        F.col("position").cast("int").alias("position"), F.col("failures").cast("bigint")
    )
    spark = failures.sparkSession
    declared_rows = spark.createDataFrame(
        [(p, c.table, c.column, c.kind) for p, c in enumerate(suite)],
        "position int, table_name string, column_name string, check_name string",
    )
    report = declared_rows.join(failures, "position").orderBy("position")
    return report.select(
        "table_name",
        "column_name",
        "check_name",
        "failures",
        F.when(F.col("failures") == 0, "pass").otherwise("fail").alias("status"),
    )


def source_quality_report(sources: Sources) -> DataFrame:
    """The 30 source checks over the raw tables."""
    needed = {c.table for c in SOURCE_CHECKS} | {c.parent[0] for c in SOURCE_CHECKS if c.parent}
    return evaluate(SOURCE_CHECKS, {name: sources[name] for name in needed})


def mart_quality_report(fct: DataFrame, dim: DataFrame) -> DataFrame:
    """The 13 mart checks over a built order fact and customer dimension."""
    return evaluate(MART_CHECKS, {"fct_orders": fct, "dim_customers": dim})


def run_check_unique(
    spark: SparkSession, source_dir: str, table: str = "order_headers", column: str = "o_orderkey"
) -> DataFrame:
    """Values of ``table.column`` found in more than one row, with their counts."""
    return checks.check_unique(Sources(spark, source_dir)[table], column)


def run_check_not_null(
    spark: SparkSession, source_dir: str, table: str = "order_headers", column: str = "o_custkey"
) -> DataFrame:
    """Rows of ``table`` whose ``column`` is NULL."""
    return checks.check_not_null(Sources(spark, source_dir)[table], column)


def run_check_relationships(
    spark: SparkSession,
    source_dir: str,
    table: str = "order_lines",
    column: str = "l_orderkey",
    to_table: str = "order_headers",
    to_field: str = "o_orderkey",
) -> DataFrame:
    """Child rows of ``table`` whose key has no parent in ``to_table``."""
    sources = Sources(spark, source_dir)
    return checks.check_relationships(sources[table], column, sources[to_table], to_field)


def run_check_accepted_values(
    spark: SparkSession,
    source_dir: str,
    table: str = "order_headers",
    column: str = "o_orderstatus",
    values=ORDER_STATUSES,
) -> DataFrame:
    """Values of ``table.column`` outside ``values``, with their counts."""
    return checks.check_accepted_values(Sources(spark, source_dir)[table], column, values)


def run_check_accepted_range(
    spark: SparkSession,
    source_dir: str,
    table: str = "order_lines",
    column: str = "l_linenumber",
    min_value=1,
    max_value=50,
) -> DataFrame:
    """Rows of ``table`` whose ``column`` lies outside the inclusive bounds."""
    return checks.check_accepted_range(
        Sources(spark, source_dir)[table], column, min_value, max_value
    )


def run_source_quality_report(spark: SparkSession, source_dir: str) -> DataFrame:
    """Run the 30 declared source checks and report each one's violations."""
    return source_quality_report(Sources(spark, source_dir))


def run_mart_quality_report(spark: SparkSession, source_dir: str, as_of=None) -> DataFrame:
    """Run the 13 mart checks on the stored marts of ``source_dir``; both are built only where missing."""
    stored = stored_marts(spark, source_dir, as_of)
    return mart_quality_report(stored["fct_orders"], stored["dim_customers"])


# Reference SQL (DuckDB dialect) of the source checks over the raw tables.
SOURCE_QUALITY_REPORT_SQL = """
WITH f AS (
  SELECT 'order_headers' AS table_name, 'o_orderkey' AS column_name, 'unique' AS check_name,
         (SELECT count(*) FROM (SELECT o_orderkey FROM order_headers WHERE o_orderkey IS NOT NULL
                                GROUP BY o_orderkey HAVING count(*) > 1)) AS failures
  UNION ALL SELECT 'order_headers', 'o_orderkey', 'not_null',
         (SELECT count(*) FROM order_headers WHERE o_orderkey IS NULL)
  UNION ALL SELECT 'order_headers', 'o_custkey', 'not_null',
         (SELECT count(*) FROM order_headers WHERE o_custkey IS NULL)
  UNION ALL SELECT 'order_headers', 'o_custkey', 'relationships',
         (SELECT count(*) FROM order_headers h WHERE o_custkey IS NOT NULL
            AND NOT EXISTS (SELECT 1 FROM accounts a WHERE a.c_custkey = h.o_custkey))
  UNION ALL SELECT 'order_headers', 'o_orderstatus', 'accepted_values',
         (SELECT count(DISTINCT o_orderstatus) FROM order_headers
           WHERE o_orderstatus IS NOT NULL AND o_orderstatus NOT IN ('O', 'F', 'P'))
  UNION ALL SELECT 'order_headers', 'o_totalprice', 'not_null',
         (SELECT count(*) FROM order_headers WHERE o_totalprice IS NULL)
  UNION ALL SELECT 'order_headers', 'o_orderdate', 'not_null',
         (SELECT count(*) FROM order_headers WHERE o_orderdate IS NULL)
  UNION ALL SELECT 'order_lines', 'l_orderkey', 'not_null',
         (SELECT count(*) FROM order_lines WHERE l_orderkey IS NULL)
  UNION ALL SELECT 'order_lines', 'l_orderkey', 'relationships',
         (SELECT count(*) FROM order_lines l WHERE l_orderkey IS NOT NULL
            AND NOT EXISTS (SELECT 1 FROM order_headers h WHERE h.o_orderkey = l.l_orderkey))
  UNION ALL SELECT 'order_lines', 'l_linenumber', 'not_null',
         (SELECT count(*) FROM order_lines WHERE l_linenumber IS NULL)
  UNION ALL SELECT 'order_lines', 'l_quantity', 'not_null',
         (SELECT count(*) FROM order_lines WHERE l_quantity IS NULL)
  UNION ALL SELECT 'order_lines', 'l_extendedprice', 'not_null',
         (SELECT count(*) FROM order_lines WHERE l_extendedprice IS NULL)
  UNION ALL SELECT 'order_lines', 'l_discount', 'not_null',
         (SELECT count(*) FROM order_lines WHERE l_discount IS NULL)
  UNION ALL SELECT 'accounts', 'c_custkey', 'unique',
         (SELECT count(*) FROM (SELECT c_custkey FROM accounts WHERE c_custkey IS NOT NULL
                                GROUP BY c_custkey HAVING count(*) > 1))
  UNION ALL SELECT 'accounts', 'c_custkey', 'not_null',
         (SELECT count(*) FROM accounts WHERE c_custkey IS NULL)
  UNION ALL SELECT 'accounts', 'c_name', 'not_null',
         (SELECT count(*) FROM accounts WHERE c_name IS NULL)
  UNION ALL SELECT 'accounts', 'c_nationkey', 'not_null',
         (SELECT count(*) FROM accounts WHERE c_nationkey IS NULL)
  UNION ALL SELECT 'accounts', 'c_nationkey', 'relationships',
         (SELECT count(*) FROM accounts a WHERE c_nationkey IS NOT NULL
            AND NOT EXISTS (SELECT 1 FROM nation_codes n WHERE n.n_nationkey = a.c_nationkey))
  UNION ALL SELECT 'nation_codes', 'n_nationkey', 'unique',
         (SELECT count(*) FROM (SELECT n_nationkey FROM nation_codes WHERE n_nationkey IS NOT NULL
                                GROUP BY n_nationkey HAVING count(*) > 1))
  UNION ALL SELECT 'nation_codes', 'n_nationkey', 'not_null',
         (SELECT count(*) FROM nation_codes WHERE n_nationkey IS NULL)
  UNION ALL SELECT 'nation_codes', 'n_name', 'not_null',
         (SELECT count(*) FROM nation_codes WHERE n_name IS NULL)
  UNION ALL SELECT 'nation_codes', 'n_regionkey', 'not_null',
         (SELECT count(*) FROM nation_codes WHERE n_regionkey IS NULL)
  UNION ALL SELECT 'nation_codes', 'n_regionkey', 'relationships',
         (SELECT count(*) FROM nation_codes n WHERE n_regionkey IS NOT NULL
            AND NOT EXISTS (SELECT 1 FROM region_codes r WHERE r.r_regionkey = n.n_regionkey))
  UNION ALL SELECT 'region_codes', 'r_regionkey', 'unique',
         (SELECT count(*) FROM (SELECT r_regionkey FROM region_codes WHERE r_regionkey IS NOT NULL
                                GROUP BY r_regionkey HAVING count(*) > 1))
  UNION ALL SELECT 'region_codes', 'r_regionkey', 'not_null',
         (SELECT count(*) FROM region_codes WHERE r_regionkey IS NULL)
  UNION ALL SELECT 'region_codes', 'r_name', 'not_null',
         (SELECT count(*) FROM region_codes WHERE r_name IS NULL)
  UNION ALL SELECT 'providers', 's_suppkey', 'unique',
         (SELECT count(*) FROM (SELECT s_suppkey FROM providers WHERE s_suppkey IS NOT NULL
                                GROUP BY s_suppkey HAVING count(*) > 1))
  UNION ALL SELECT 'providers', 's_suppkey', 'not_null',
         (SELECT count(*) FROM providers WHERE s_suppkey IS NULL)
  UNION ALL SELECT 'part_catalog', 'p_partkey', 'unique',
         (SELECT count(*) FROM (SELECT p_partkey FROM part_catalog WHERE p_partkey IS NOT NULL
                                GROUP BY p_partkey HAVING count(*) > 1))
  UNION ALL SELECT 'part_catalog', 'p_partkey', 'not_null',
         (SELECT count(*) FROM part_catalog WHERE p_partkey IS NULL)
)
SELECT table_name, column_name, check_name, CAST(failures AS BIGINT) AS failures,
       CASE WHEN failures = 0 THEN 'pass' ELSE 'fail' END AS status
FROM f
"""

# Reference SQL (DuckDB dialect) of the mart checks, over marts rebuilt from
# the raw tables by their own reference SQL.
MART_QUALITY_REPORT_SQL = """
WITH f AS (
  SELECT 'fct_orders' AS table_name, 'order_key' AS column_name, 'unique' AS check_name,
         (SELECT count(*) FROM (SELECT order_key FROM fct_orders WHERE order_key IS NOT NULL
                                GROUP BY order_key HAVING count(*) > 1)) AS failures
  UNION ALL SELECT 'fct_orders', 'order_key', 'not_null',
         (SELECT count(*) FROM fct_orders WHERE order_key IS NULL)
  UNION ALL SELECT 'fct_orders', 'customer_key', 'not_null',
         (SELECT count(*) FROM fct_orders WHERE customer_key IS NULL)
  UNION ALL SELECT 'fct_orders', 'customer_key', 'relationships',
         (SELECT count(*) FROM fct_orders o WHERE customer_key IS NOT NULL
            AND NOT EXISTS (SELECT 1 FROM dim_customers d WHERE d.customer_key = o.customer_key))
  UNION ALL SELECT 'fct_orders', 'order_status', 'accepted_values',
         (SELECT count(DISTINCT order_status) FROM fct_orders
           WHERE order_status IS NOT NULL AND order_status NOT IN ('O', 'F', 'P'))
  UNION ALL SELECT 'fct_orders', 'net_revenue', 'not_null',
         (SELECT count(*) FROM fct_orders WHERE net_revenue IS NULL)
  UNION ALL SELECT 'fct_orders', 'num_line_items', 'not_null',
         (SELECT count(*) FROM fct_orders WHERE num_line_items IS NULL)
  UNION ALL SELECT 'fct_orders', 'num_line_items', 'accepted_range',
         (SELECT count(*) FROM fct_orders
           WHERE num_line_items IS NOT NULL AND (num_line_items < 1 OR num_line_items > 50))
  UNION ALL SELECT 'dim_customers', 'customer_key', 'unique',
         (SELECT count(*) FROM (SELECT customer_key FROM dim_customers WHERE customer_key IS NOT NULL
                                GROUP BY customer_key HAVING count(*) > 1))
  UNION ALL SELECT 'dim_customers', 'customer_key', 'not_null',
         (SELECT count(*) FROM dim_customers WHERE customer_key IS NULL)
  UNION ALL SELECT 'dim_customers', 'customer_value_tier', 'accepted_values',
         (SELECT count(DISTINCT customer_value_tier) FROM dim_customers
           WHERE customer_value_tier IS NOT NULL
             AND customer_value_tier NOT IN ('no_orders', 'standard', 'valuable', 'high_value'))
  UNION ALL SELECT 'dim_customers', 'market_segment', 'accepted_values',
         (SELECT count(DISTINCT market_segment) FROM dim_customers
           WHERE market_segment IS NOT NULL
             AND market_segment NOT IN ('AUTOMOBILE', 'BUILDING', 'FURNITURE', 'HOUSEHOLD', 'MACHINERY'))
  UNION ALL SELECT 'dim_customers', 'lifetime_order_count', 'accepted_range',
         (SELECT count(*) FROM dim_customers
           WHERE lifetime_order_count IS NOT NULL AND lifetime_order_count < 0)
)
SELECT table_name, column_name, check_name, CAST(failures AS BIGINT) AS failures,
       CASE WHEN failures = 0 THEN 'pass' ELSE 'fail' END AS status
FROM f
"""

# Reference SQL (DuckDB dialect) of each check with its default arguments.
CHECK_UNIQUE_SQL = """
SELECT o_orderkey AS value, count(*) AS n_records FROM order_headers
WHERE o_orderkey IS NOT NULL GROUP BY o_orderkey HAVING count(*) > 1
"""

CHECK_NOT_NULL_SQL = "SELECT * FROM order_headers WHERE o_custkey IS NULL"

CHECK_RELATIONSHIPS_SQL = """
SELECT * FROM order_lines l WHERE l_orderkey IS NOT NULL
  AND NOT EXISTS (SELECT 1 FROM order_headers h WHERE h.o_orderkey = l.l_orderkey)
"""

CHECK_ACCEPTED_VALUES_SQL = """
SELECT o_orderstatus AS value, count(*) AS n_records FROM order_headers
WHERE o_orderstatus IS NOT NULL AND o_orderstatus NOT IN ('O', 'F', 'P') GROUP BY o_orderstatus
"""

CHECK_ACCEPTED_RANGE_SQL = """
SELECT * FROM order_lines WHERE l_linenumber IS NOT NULL AND (l_linenumber < 1 OR l_linenumber > 50)
"""
