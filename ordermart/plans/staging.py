"""Staging models: business column names over the raw sources.

Staging neither filters, deduplicates, trims nor re-cases anything: one output
row per input row, so every later figure can be traced to a delivered row.
The models are plain projections; Catalyst inlines them into whatever reads
them and prunes the columns that reader does not use.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ordermart.functions import expressions as E

# Source column -> business name, in output order.
ORDER_COLUMNS = [
    ("o_orderkey", "order_key"),
    ("o_custkey", "customer_key"),
    ("o_orderstatus", "status_code"),
    ("o_totalprice", "total_price"),
    ("o_orderdate", "order_date"),
    ("o_orderpriority", "order_priority"),
    ("o_clerk", "clerk_name"),
    ("o_shippriority", "ship_priority"),
    ("o_comment", "order_comment"),
]

LINE_COLUMNS = [
    ("l_orderkey", "order_key"),
    ("l_partkey", "part_key"),
    ("l_suppkey", "supplier_key"),
    ("l_linenumber", "line_number"),
    ("l_quantity", "quantity"),
    ("l_extendedprice", "extended_price"),
    ("l_discount", "discount_percentage"),
    ("l_tax", "tax_rate"),
    ("l_returnflag", "return_flag"),
    ("l_linestatus", "line_status"),
    ("l_shipdate", "ship_date"),
    ("l_commitdate", "commit_date"),
    ("l_receiptdate", "receipt_date"),
    ("l_shipinstruct", "ship_instructions"),
    ("l_shipmode", "ship_mode"),
    ("l_comment", "line_comment"),
]

CUSTOMER_COLUMNS = [
    ("c_custkey", "customer_key"),
    ("c_name", "customer_name"),
    ("c_address", "customer_address"),
    ("c_nationkey", "nation_key"),
    ("c_phone", "phone_number"),
    ("c_acctbal", "account_balance"),
    ("c_mktsegment", "market_segment"),
    ("c_comment", "customer_comment"),
]


def rename_columns(df: DataFrame, mapping: list[tuple[str, str]]) -> list:
    """Select expressions giving each source column its business name."""
    return [F.col(old).alias(new) for old, new in mapping]


def stg_orders(order_headers: DataFrame) -> DataFrame:
    """Order headers with business names plus calendar month, year and month number."""
    return order_headers.select(
        *rename_columns(order_headers, ORDER_COLUMNS),
        E.month_start("o_orderdate").alias("order_month"),
        E.calendar_year("o_orderdate").alias("order_year"),
        E.calendar_month("o_orderdate").alias("order_month_num"),
    )


def stg_lineitems(order_lines: DataFrame) -> DataFrame:
    """Order lines with business names, a hashed line key, net price and ship delay."""
    return order_lines.select(
        E.surrogate_key("l_orderkey", "l_linenumber").alias("order_item_key"),
        *rename_columns(order_lines, LINE_COLUMNS),
        E.net_price("l_extendedprice", "l_discount").alias("net_price"),
        E.ship_delay_days("l_shipdate", "l_commitdate").alias("days_to_ship_vs_commit"),
    )


def stg_customers(accounts: DataFrame) -> DataFrame:
    """Accounts with business names and a balance tier."""
    return accounts.select(
        *rename_columns(accounts, CUSTOMER_COLUMNS),
        E.balance_tier("c_acctbal").alias("balance_tier"),
    )


# Reference SQL (DuckDB dialect) over the raw tables registered under their
# source names; tests compare each staging model with it.
STG_ORDERS_SQL = """
SELECT o_orderkey AS order_key, o_custkey AS customer_key, o_orderstatus AS status_code,
       o_totalprice AS total_price, o_orderdate AS order_date, o_orderpriority AS order_priority,
       o_clerk AS clerk_name, o_shippriority AS ship_priority, o_comment AS order_comment,
       CAST(date_trunc('month', o_orderdate) AS DATE) AS order_month,
       CAST(year(o_orderdate) AS INTEGER) AS order_year,
       CAST(month(o_orderdate) AS INTEGER) AS order_month_num
FROM order_headers
"""

STG_LINEITEMS_SQL = """
SELECT md5(coalesce(CAST(l_orderkey AS VARCHAR), '_dbt_utils_surrogate_key_null_') || '-' ||
           coalesce(CAST(l_linenumber AS VARCHAR), '_dbt_utils_surrogate_key_null_')) AS order_item_key,
       l_orderkey AS order_key, l_partkey AS part_key, l_suppkey AS supplier_key,
       l_linenumber AS line_number, l_quantity AS quantity, l_extendedprice AS extended_price,
       l_discount AS discount_percentage, l_tax AS tax_rate, l_returnflag AS return_flag,
       l_linestatus AS line_status, l_shipdate AS ship_date, l_commitdate AS commit_date,
       l_receiptdate AS receipt_date, l_shipinstruct AS ship_instructions, l_shipmode AS ship_mode,
       l_comment AS line_comment,
       CAST(l_extendedprice * (1 - l_discount) AS DECIMAL(26, 4)) AS net_price,
       CAST(l_shipdate - l_commitdate AS INTEGER) AS days_to_ship_vs_commit
FROM order_lines
"""

STG_CUSTOMERS_SQL = """
SELECT c_custkey AS customer_key, c_name AS customer_name, c_address AS customer_address,
       c_nationkey AS nation_key, c_phone AS phone_number, c_acctbal AS account_balance,
       c_mktsegment AS market_segment, c_comment AS customer_comment,
       CASE WHEN c_acctbal < 0 THEN 'negative' WHEN c_acctbal < 1000 THEN 'low'
            WHEN c_acctbal < 5000 THEN 'medium' ELSE 'high' END AS balance_tier
FROM accounts
"""
