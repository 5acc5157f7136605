"""The four standard reports over the marts.

Each report is a small aggregate of a mart followed by a total order on one
column.  The sort key is followed by the group key so the order is total and
repeatable; NULL sorts as the largest value.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from ordermart.plans.layers import Layers


def revenue_by_segment(fct: DataFrame) -> DataFrame:
    """Orders, net revenue and mean order discount % per segment, most orders first."""
    return (
        fct.groupBy("market_segment")
        .agg(
            F.count(F.lit(1)).alias("total_orders"),
            F.sum("net_revenue").alias("total_net_revenue"),
            F.avg("order_discount_pct").alias("avg_discount_pct"),
        )
        .orderBy(F.col("total_orders").desc(), F.col("market_segment").asc_nulls_last())
    )


def monthly_revenue(fct: DataFrame) -> DataFrame:
    """Orders and net revenue per order month, oldest first."""
    return (
        fct.groupBy("order_month")
        .agg(
            F.count(F.lit(1)).alias("orders"),
            F.sum("net_revenue").alias("monthly_revenue"),
        )
        .orderBy(F.col("order_month").asc_nulls_last())
    )


def shipping_breakdown(fct: DataFrame) -> DataFrame:
    """Line totals per shipping class and on-time lines per hundred orders.

    The percentage divides lines by orders, so it can exceed 100.  It is
    computed in exact decimals and rounded half away from zero to 1 place.
    """
    totals = fct.agg(
        F.sum("items_on_time").alias("on_time"),
        F.sum("items_slightly_late").alias("slightly_late"),
        F.sum("items_late").alias("late"),
        F.count(F.lit(1)).alias("orders"),
    )
    pct = F.round(
        F.col("on_time").cast(T.DecimalType(20, 0))
        * 100
        / F.nullif(F.col("orders"), F.lit(0)).cast(T.DecimalType(20, 0)),
        1,
    ).cast("double")
    return totals.select("on_time", "slightly_late", "late", pct.alias("on_time_pct"))


def value_tier_distribution(dim: DataFrame) -> DataFrame:
    """Customers and lifetime revenue per value tier, highest revenue first."""
    return (
        dim.groupBy("customer_value_tier")
        .agg(
            F.count(F.lit(1)).alias("customer_count"),
            F.sum("lifetime_revenue").alias("total_revenue"),
        )
        .orderBy(
            F.col("total_revenue").desc_nulls_first(),
            F.col("customer_value_tier").asc_nulls_last(),
        )
    )


REPORTS = {
    "revenue_by_segment": ("fct_orders", revenue_by_segment),
    "monthly_revenue": ("fct_orders", monthly_revenue),
    "shipping_breakdown": ("fct_orders", shipping_breakdown),
    "value_tier_distribution": ("dim_customers", value_tier_distribution),
}


def run_revenue_by_segment(spark: SparkSession, source_dir: str) -> DataFrame:
    return revenue_by_segment(Layers.from_folder(spark, source_dir).fct_orders)


def run_monthly_revenue(spark: SparkSession, source_dir: str) -> DataFrame:
    return monthly_revenue(Layers.from_folder(spark, source_dir).fct_orders)


def run_shipping_breakdown(spark: SparkSession, source_dir: str) -> DataFrame:
    return shipping_breakdown(Layers.from_folder(spark, source_dir).fct_orders)


def run_value_tier_distribution(spark: SparkSession, source_dir: str, as_of=None) -> DataFrame:
    return value_tier_distribution(Layers.from_folder(spark, source_dir, as_of).dim_customers)


# Reference SQL (DuckDB dialect) of the reports over the marts.

REVENUE_BY_SEGMENT_SQL = """
SELECT market_segment, count(*) AS total_orders,
       CAST(sum(net_revenue) AS DECIMAL(38, 4)) AS total_net_revenue,
       CAST(avg(order_discount_pct) AS DECIMAL(37, 6)) AS avg_discount_pct
FROM fct_orders GROUP BY market_segment ORDER BY total_orders DESC
"""

MONTHLY_REVENUE_SQL = """
SELECT order_month, count(*) AS orders, CAST(sum(net_revenue) AS DECIMAL(38, 4)) AS monthly_revenue
FROM fct_orders GROUP BY order_month ORDER BY order_month
"""

SHIPPING_BREAKDOWN_SQL = """
SELECT CAST(sum(items_on_time) AS BIGINT) AS on_time,
       CAST(sum(items_slightly_late) AS BIGINT) AS slightly_late,
       CAST(sum(items_late) AS BIGINT) AS late,
       CAST(round(CAST(sum(items_on_time) AS DECIMAL(38, 10)) * 100 / nullif(count(*), 0), 1) AS DOUBLE)
           AS on_time_pct
FROM fct_orders
"""

VALUE_TIER_DISTRIBUTION_SQL = """
SELECT customer_value_tier, count(*) AS customer_count,
       CAST(sum(lifetime_revenue) AS DECIMAL(32, 2)) AS total_revenue
FROM dim_customers GROUP BY customer_value_tier ORDER BY total_revenue DESC
"""
