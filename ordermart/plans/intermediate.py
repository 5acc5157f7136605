"""Intermediate model: order lines enriched with their order header.

``int_order_items`` is the line-grain input of most reports.  It is an inner
equi-join on ``order_key``: lines without a header, headers without lines and
NULL keys drop out, and a key delivered with several header rows pairs every
line with each of them.  Neither side has a size bound, so no broadcast is
forced; adaptive execution picks the strategy and splits skewed keys.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ordermart.functions import expressions as E

LINE_SIDE = [
    "order_item_key",
    "order_key",
    "part_key",
    "supplier_key",
    "line_number",
]
HEADER_SIDE = [
    "customer_key",
    "order_status",
    "order_date",
    "order_month",
    "order_year",
    "order_priority",
]
LINE_MEASURES = [
    "quantity",
    "extended_price",
    "discount_percentage",
    "tax_rate",
    "return_flag",
    "ship_date",
    "ship_mode",
    "days_to_ship_vs_commit",
]
DERIVED = ["discount_amount", "net_item_price", "gross_item_price", "shipping_performance"]

INT_ORDER_ITEMS_COLUMNS = LINE_SIDE + HEADER_SIDE + LINE_MEASURES + DERIVED


def line_amounts(lines: DataFrame) -> DataFrame:
    """Add the per-line amounts and shipping class to staged lines."""
    return lines.select(
        "*",
        E.discounted_amount("extended_price", "discount_percentage").alias("discount_amount"),
        E.net_price("extended_price", "discount_percentage").alias("net_item_price"),
        E.gross_item_price("extended_price", "discount_percentage", "tax_rate").alias(
            "gross_item_price"
        ),
        E.shipping_performance("days_to_ship_vs_commit").alias("shipping_performance"),
    )


def order_attributes(orders: DataFrame, also: Sequence[str] = ()) -> DataFrame:
    """Header attributes a line inherits, keyed by order, and the columns ``also``."""
    return orders.where(F.col("order_key").isNotNull()).select(
        "order_key",
        "customer_key",
        F.col("status_code").alias("order_status"),
        "order_date",
        "order_month",
        "order_year",
        "order_priority",
        *also,
    )


def int_order_items(stg_lines: DataFrame, stg_orders: DataFrame, also: Sequence[str] = ()) -> DataFrame:
    """One row per (line row, header row) pair sharing an order key; ``also`` names further header columns to keep."""
    lines = line_amounts(stg_lines.where(F.col("order_key").isNotNull()))
    joined = lines.join(order_attributes(stg_orders, also), "order_key", "inner")
    return joined.select(*INT_ORDER_ITEMS_COLUMNS, *also)

