"""What was known at past months' ends, as deliveries arrive late and are corrected.

Rather than computing the state of every month's end anew, each delivered
version counts from the month it arrived in until the month in which another
one replaces it.  Months then follow from sums of what came and what went.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from ordermart.functions import expressions as E
from ordermart.plans import curation
from ordermart.plans.incremental import latest_delivery
from ordermart.sources.reader import Sources


def monthly_versions(rows: DataFrame, keys: list[str], order: list[str]) -> DataFrame:
    """The version of each key at the end of every month in which it was delivered.

    It is the greatest one by ``order``, which starts with ``loaded_at``, so
    it replaces all earlier ones.  It holds ``since`` its month and ``until`` the
    next month with a delivery, NULL for the present version.
    """
    month = E.month_start(F.to_date("loaded_at"))
    versions = (
        rows.groupBy(*keys, month.alias("since"))
        .agg(F.max(F.struct(*order)).alias("version"))
        .withColumn("until", F.lead("since").over(Window.partitionBy(*keys).orderBy("since")))
    )
    return versions.select(*keys, "version.*", "since", "until")


def revenue_restatements(order_lines: DataFrame, order_headers: DataFrame) -> DataFrame:
    """Lines and net revenue of each order month, as known at every month's end with deliveries."""
    # Rows that agree in these columns have the same revenue and date, so later tie-breaks don't matter.
    lines = monthly_versions(order_lines, curation.LINE_KEYS, curation.LINE_ORDER[:4]).select(
        F.col("l_orderkey").alias("order_key"),
        F.coalesce(E.net_price("l_extendedprice", "l_discount"), F.lit(0)).alias("net"),
        "since",
        "until",
    )
    headers = monthly_versions(order_headers, curation.HEADER_KEYS, curation.HEADER_ORDER[:4]).select(
        F.col("o_orderkey").alias("header_key"),
        E.month_start("o_orderdate").alias("order_month"),
        F.col("since").alias("header_since"),
        F.col("until").alias("header_until"),
    )
    met = (
        lines.join(headers.where(F.col("order_month").isNotNull()), F.col("order_key") == F.col("header_key"))
        .select(
            "order_month",
            "net",
            F.greatest("since", "header_since").alias("since"),
            F.least("until", "header_until").alias("until"),
        )
        .where(F.col("until").isNull() | (F.col("since") < F.col("until")))
    )
    changes = (
        met.select(
            "order_month",
            F.explode(
                F.array(
                    F.struct(F.col("since").alias("month"), F.lit(1).alias("lines"), F.col("net").alias("net")),
                    F.struct(F.col("until").alias("month"), F.lit(-1).alias("lines"), (-F.col("net")).alias("net")),
                )
            ).alias("change"),
        )
        .where(F.col("change.month").isNotNull())
        .groupBy("order_month", F.col("change.month").alias("month"))
        .agg(F.sum("change.lines").alias("lines"), F.sum("change.net").cast("decimal(38,4)").alias("net"))
    )
    # From here on there is at most one row per pair of calendar months.
    by_month = Window.partitionBy("order_month").orderBy("month")
    so_far = by_month.rowsBetween(Window.unboundedPreceding, Window.currentRow)
    latest = latest_delivery(order_lines, order_headers)
    last_month = F.lit(latest.date().replace(day=1) if latest else None).cast("date")
    delivered = (
        order_lines.select("loaded_at").unionByName(order_headers.select("loaded_at"))
        .select(E.month_start(F.to_date("loaded_at")).alias("as_of_month"))
        .distinct()
    )
    known = changes.select(
        "order_month",
        "month",
        F.coalesce(F.add_months(F.lead("month").over(by_month), -1), last_month).alias("last"),
        F.sum("lines").over(so_far).alias("lines"),
        F.sum("net").over(so_far).cast("decimal(38,4)").alias("net_revenue"),
    ).withColumn("as_of_month", F.explode(F.sequence("month", "last", F.expr("interval 1 month"))))
    reported = known.where(F.col("lines") > 0).join(delivered, "as_of_month", "left_semi")
    before = F.lag("net_revenue").over(Window.partitionBy("order_month").orderBy("as_of_month"))
    return reported.select(
        "order_month",
        "as_of_month",
        "lines",
        "net_revenue",
        (F.col("net_revenue") - before).cast("decimal(38,4)").alias("change"),
    )


def run_revenue_restatements(spark: SparkSession, source_dir: str) -> DataFrame:
    s = Sources(spark, source_dir)
    return revenue_restatements(s.order_lines, s.order_headers)


# Reference SQL (DuckDB dialect) over the raw tables: every month's end computed anew.
REVENUE_RESTATEMENTS_SQL = """
WITH months AS (SELECT DISTINCT date_trunc('month', loaded_at)::DATE AS m
                FROM (SELECT loaded_at FROM order_lines UNION ALL SELECT loaded_at FROM order_headers)),
l AS (SELECT m, l_orderkey, arg_max(coalesce(l_extendedprice * (1 - l_discount), 0),
                                    (loaded_at, coalesce(l_quantity, -1), coalesce(l_extendedprice, -1), coalesce(l_discount, -1))) AS net
      FROM order_lines JOIN months ON loaded_at < m + INTERVAL 1 MONTH GROUP BY m, l_orderkey, l_linenumber),
h AS (SELECT m, o_orderkey, (max((loaded_at, coalesce(o_orderstatus, ''), coalesce(o_totalprice, -1e9),
                                  coalesce(o_orderdate, DATE '0001-01-01'))))[4] AS d
      FROM order_headers JOIN months ON loaded_at < m + INTERVAL 1 MONTH GROUP BY m, o_orderkey),
r AS (SELECT date_trunc('month', d)::DATE AS order_month, l.m AS as_of_month, count(*) AS lines,
             sum(net)::DECIMAL(38, 4) AS net_revenue
      FROM l JOIN h ON h.m = l.m AND o_orderkey = l_orderkey WHERE d > DATE '0001-01-01' GROUP BY ALL)
SELECT *, net_revenue - lag(net_revenue) OVER (PARTITION BY order_month ORDER BY as_of_month) AS change FROM r
"""
