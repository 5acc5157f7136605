"""What to keep in stock, and what providers still owe."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ordermart.functions import expressions as E
from ordermart.operators.ranking import with_total_before
from ordermart.plans import curation
from ordermart.sources.reader import Sources

#: Share of all revenue, in percent, that the parts before one of class A or B hold at most.
CLASS_A, CLASS_B = 80, 95
#: Months per demand month, and squared variation of the quantity, below which demand is regular.
REGULAR_INTERVAL, REGULAR_SIZE = 1.32, 0.49


def dated_lines(order_lines: DataFrame, order_headers: DataFrame) -> DataFrame:
    """The current version of each line, with the order date of its current header; undated ones are left out."""
    headers = curation.current_order_headers(order_headers).where(F.col("o_orderdate").isNotNull())
    dates = headers.select(F.col("o_orderkey").alias("l_orderkey"), "o_orderdate")
    return curation.current_order_lines(order_lines).join(dates, "l_orderkey")


def order_backlog_history(order_lines: DataFrame, order_headers: DataFrame) -> DataFrame:
    """Lines ordered but not shipped at each month's end, per provider.

    A line is open from the month it is ordered in until before the month it
    ships in.  Lines are added up per provider and span of months first, as
    most lines of a provider share few spans.
    """
    lines = dated_lines(order_lines, order_headers).where(F.col("l_shipdate").isNotNull())
    months = [E.month_start(c) for c in ("o_orderdate", "l_shipdate")]
    value = F.coalesce(E.net_price("l_extendedprice", "l_discount"), F.lit(0))
    spans = (
        lines.select("*", *[m.alias(name) for m, name in zip(months, ("ordered", "shipped"))])
        .groupBy(F.col("l_suppkey").alias("provider_key"), "ordered", "shipped", E.month_start("l_commitdate").alias("due"))
        .agg(
            F.count(F.lit(1)).alias("lines"),
            F.sum(F.coalesce("l_quantity", F.lit(0))).alias("quantity"),
            F.sum(value).alias("value"),
            F.min("o_orderdate").alias("oldest"),
        )
    )
    active = spans.select(F.explode(F.array("ordered", "shipped")).alias("month")).distinct()
    return (
        spans.where(F.col("ordered") < F.col("shipped"))
        .withColumn("month", F.explode(F.sequence("ordered", F.add_months("shipped", -1), F.expr("interval 1 month"))))
        .join(active, "month", "left_semi")
        .groupBy("month", "provider_key")
        .agg(
            F.sum("lines").alias("open_lines"),
            F.sum("quantity").cast("decimal(22,2)").alias("open_quantity"),
            F.sum("value").cast("decimal(38,4)").alias("open_value"),
            # Due by the last day of the month means due in it or earlier.
            F.sum(F.when(F.col("due") <= F.col("month"), F.col("lines")).otherwise(0)).alias("overdue_lines"),
            F.min("oldest").alias("oldest_order_date"),
        )
    )


def part_stock_classes(order_lines: DataFrame, order_headers: DataFrame, part_catalog: DataFrame) -> DataFrame:
    """Every part of the catalogue by its share of revenue and the regularity of its demand."""
    parts = part_catalog.select(F.col("p_partkey").alias("part_key"))
    monthly = (
        dated_lines(order_lines, order_headers)
        .groupBy(F.col("l_partkey").alias("part_key"), E.month_start("o_orderdate").alias("month"))
        .agg(
            F.sum(F.coalesce(E.net_price("l_extendedprice", "l_discount"), F.lit(0))).alias("revenue"),
            F.sum("l_quantity").alias("quantity"),
        )
        .join(parts, "part_key")
    )
    demand = F.when(F.col("quantity") > 0, F.col("quantity").cast("double"))
    number = F.year("month") * 12 + F.month("month")
    per_part = monthly.groupBy("part_key").agg(
        F.sum("revenue").alias("revenue"),
        F.count(demand).alias("demand_months"),
        F.var_pop(demand).alias("variance"),
        F.avg(demand).alias("mean"),
        F.min(number).alias("first_month"),
        F.max(number).alias("last_month"),
    )
    earned = parts.join(per_part, "part_key", "left").withColumn(
        "net_revenue", F.coalesce("revenue", F.lit(0)).cast("decimal(38,4)")
    )
    ranked = with_total_before(earned, [F.desc("net_revenue"), F.col("part_key")], "net_revenue", "before")
    everything = ranked.agg(F.sum("net_revenue"), F.min("first_month"), F.max("last_month")).first()
    total, months = everything[0] or 0, (everything[2] or 0) - (everything[1] or 0) + 1

    def under(percent: int):
        return F.col("before") < F.lit(total * percent / 100)

    interval = F.when(F.col("demand_months") > 0, months / F.col("demand_months"))
    variation = F.col("variance") / (F.col("mean") * F.col("mean"))
    regular, steady = F.col("demand_interval") < REGULAR_INTERVAL, F.col("size_variation") < REGULAR_SIZE
    return ranked.select(
        "part_key",
        "net_revenue",
        F.when(under(CLASS_A), "A").when(under(CLASS_B), "B").otherwise("C").alias("value_class"),
        interval.alias("demand_interval"),
        variation.alias("size_variation"),
    ).withColumn(
        "demand_class",
        F.when(regular & steady, "smooth")
        .when(regular, "erratic")
        .when(steady, "intermittent")
        .when(F.col("demand_interval").isNotNull(), "lumpy"),
    )


def run_order_backlog_history(spark: SparkSession, source_dir: str) -> DataFrame:
    s = Sources(spark, source_dir)
    return order_backlog_history(s.order_lines, s.order_headers)


def run_part_stock_classes(spark: SparkSession, source_dir: str) -> DataFrame:
    s = Sources(spark, source_dir)
    return part_stock_classes(s.order_lines, s.order_headers, s.part_catalog)


# Reference SQL (DuckDB dialect) over the raw tables.
_DATED_LINES_SQL = (
    "l AS (SELECT l.*, o_orderdate, coalesce(l_extendedprice * (1 - l_discount), 0) AS net FROM ("
    + curation.DEDUPE_ORDER_LINES_SQL + ") l JOIN (" + curation.DEDUPE_ORDER_HEADERS_SQL
    + ") ON o_orderkey = l_orderkey WHERE o_orderdate IS NOT NULL)"
)

ORDER_BACKLOG_HISTORY_SQL = "WITH " + _DATED_LINES_SQL + """,
s AS (SELECT * FROM l WHERE l_shipdate IS NOT NULL),
m AS (SELECT DISTINCT date_trunc('month', d)::DATE AS month, last_day(d) AS month_end
      FROM (SELECT o_orderdate AS d FROM s UNION ALL SELECT l_shipdate FROM s))
SELECT month, l_suppkey AS provider_key, count(*) AS open_lines,
       sum(coalesce(l_quantity, 0))::DECIMAL(22, 2) AS open_quantity, sum(net)::DECIMAL(38, 4) AS open_value,
       count(*) FILTER (WHERE l_commitdate <= month_end) AS overdue_lines, min(o_orderdate) AS oldest_order_date
FROM s JOIN m ON o_orderdate <= month_end AND l_shipdate > month_end GROUP BY ALL
"""

PART_STOCK_CLASSES_SQL = "WITH " + _DATED_LINES_SQL + """,
c AS (SELECT * FROM l JOIN part_catalog ON p_partkey = l_partkey),
months AS (SELECT date_diff('month', min(o_orderdate), max(o_orderdate)) + 1 AS n FROM c),
d AS (SELECT l_partkey, date_trunc('month', o_orderdate) AS m, sum(l_quantity)::DOUBLE AS q FROM c
      GROUP BY ALL HAVING sum(l_quantity) > 0),
p AS (SELECT l_partkey, (SELECT n FROM months) / count(*) AS demand_interval, var_pop(q) / avg(q) ** 2 AS size_variation
      FROM d GROUP BY l_partkey),
r AS (SELECT p_partkey AS part_key, coalesce(sum(net), 0)::DECIMAL(38, 4) AS net_revenue
      FROM part_catalog LEFT JOIN l ON l_partkey = p_partkey GROUP BY p_partkey),
s AS (SELECT *, coalesce(sum(net_revenue) OVER (ORDER BY net_revenue DESC, part_key
                         ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING), 0) AS before FROM r)
SELECT part_key, net_revenue,
       CASE WHEN 100 * before < 80 * (SELECT sum(net_revenue) FROM r) THEN 'A'
            WHEN 100 * before < 95 * (SELECT sum(net_revenue) FROM r) THEN 'B' ELSE 'C' END AS value_class,
       demand_interval, size_variation,
       CASE WHEN demand_interval < 1.32 AND size_variation < 0.49 THEN 'smooth' WHEN demand_interval < 1.32 THEN 'erratic'
            WHEN size_variation < 0.49 THEN 'intermittent' WHEN demand_interval IS NOT NULL THEN 'lumpy' END AS demand_class
FROM s LEFT JOIN p ON l_partkey = part_key
"""
