"""Figures of each customer as they were known at past months' ends, to train models on.

A model that is trained on today's figures learns from deliveries that nobody
had at the time.  Here every delivered version of an order counts from the month
it arrived in until the month that replaced it.  Each version becomes a few
changes of its customer's figures; running sums of the changes give the figures
of all months in one pass.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from ordermart.functions import expressions as E
from ordermart.plans import curation
from ordermart.plans.incremental import latest_delivery, source_tag
from ordermart.plans.known_history import monthly_versions
from ordermart.sources.reader import Sources
from ordermart.sources.tables import materialize_table

FEATURES_DATABASE = "features"
LABEL_MONTHS = 6

#: What a change adds to the running sums, with types.
SUMS = {
    "orders": "bigint",
    "orders_365d": "bigint",
    "revenue_365d": "decimal(22,2)",
    "returned_lines_365d": "bigint",
    "late_lines_365d": "bigint",
    "coming_orders": "bigint",
}
#: Order dates that stay known from the change's month on, and that are known in that month only.
DATES = ["lasting_date", "passing_date"]


def _change(month: Column, **figures: Column) -> Column:
    sums = [figures.get(name, F.lit(0)).cast(kind).alias(name) for name, kind in SUMS.items()]
    dates = [figures.get(name, F.lit(None)).cast("date").alias(name) for name in DATES]
    return F.struct(month.alias("month"), *sums, *dates)


def _header_changes(headers: DataFrame) -> DataFrame:
    start, until, year_end = F.col("start"), F.col("until"), F.col("year_end")
    value = F.coalesce("o_totalprice", F.lit(0))
    in_year = F.when(start < year_end, 1).otherwise(0)
    lasting = until.isNull()
    order_month = E.month_start("o_orderdate")
    counted = lasting | (start < until)
    changes = F.array(
        _change(
            F.when(counted, start),
            orders=F.lit(1),
            orders_365d=in_year,
            revenue_365d=in_year * value,
            lasting_date=F.when(lasting, F.col("o_orderdate")),
        ),
        _change(F.when(counted, until), orders=F.lit(-1)),
        _change(F.when(counted, year_end), orders_365d=-in_year, revenue_365d=-in_year * value),
        # The present version tells which months the order follows within the label's span.
        _change(F.when(lasting, F.add_months(order_month, -LABEL_MONTHS)), coming_orders=F.lit(1)),
        _change(F.when(lasting, order_month), coming_orders=F.lit(-1)),
    )
    # A replaced version's date can't be kept in a running maximum, so it is told month by month.
    months = F.when(start < until, F.sequence(start, F.add_months(until, -1), F.expr("interval 1 month")))
    passing = F.transform(months, lambda month: _change(month, passing_date=F.col("o_orderdate")))
    told = F.concat(changes, F.coalesce(passing, F.slice(changes, 1, 0)))
    return headers.select("o_custkey", F.explode(told).alias("change"))


def _line_changes(lines: DataFrame, headers: DataFrame) -> DataFrame:
    returned = F.coalesce(F.col("l_returnflag") == "R", F.lit(False)).cast("int")
    late = F.coalesce(F.col("l_shipdate") > F.col("l_commitdate"), F.lit(False)).cast("int")
    flagged = lines.select(
        "l_orderkey",
        returned.alias("returned"),
        late.alias("late"),
        F.col("since").alias("line_since"),
        F.col("until").alias("line_until"),
    ).where("returned + late > 0")
    met = (
        flagged.join(headers, F.col("l_orderkey") == F.col("o_orderkey"))
        .withColumn("start", F.greatest("start", "line_since"))
        .withColumn("end", F.least("year_end", "line_until"))
        .where(F.col("start") < F.col("end"))
    )
    changes = F.array(
        _change(F.col("start"), returned_lines_365d=F.col("returned"), late_lines_365d=F.col("late")),
        _change(F.col("end"), returned_lines_365d=-F.col("returned"), late_lines_365d=-F.col("late")),
    )
    return met.select("o_custkey", F.explode(changes).alias("change"))


def customer_month_features(order_lines: DataFrame, order_headers: DataFrame) -> DataFrame:
    """One row per customer and month with header deliveries, from the customer's first known order on.

    ``ordered_next_6_months`` is the only column that later deliveries can
    change.  It is NULL while the six months aren't over.
    """
    last_arrival = latest_delivery(order_headers)
    last_month = F.lit(last_arrival.date().replace(day=1) if last_arrival else None).cast("date")
    last_order = curation.current_order_headers(order_headers).agg(F.max("o_orderdate")).first()[0]

    # An order is among the last 365 days of a month until the month that its 365th day after falls in.
    headers = (
        monthly_versions(order_headers, curation.HEADER_KEYS, curation.HEADER_ORDER)
        .where(F.col("o_custkey").isNotNull() & F.col("o_orderdate").isNotNull())
        .select(
            "o_orderkey",
            "o_custkey",
            "o_orderdate",
            "o_totalprice",
            F.greatest("since", E.month_start("o_orderdate")).alias("start"),
            "until",
            F.least("until", E.month_start(F.date_add("o_orderdate", 365))).alias("year_end"),
        )
    )
    lines = monthly_versions(order_lines, curation.LINE_KEYS, curation.LINE_ORDER)
    changes = (
        _header_changes(headers)
        .unionByName(_line_changes(lines, headers))
        .select(F.col("o_custkey").alias("customer_key"), "change.*")
        .where(F.col("month") <= last_month)
        .groupBy("customer_key", "month")
        .agg(*[F.sum(c).alias(c) for c in SUMS], *[F.max(c).alias(c) for c in DATES])
    )
    # From here on a customer has at most one row per calendar month.
    by_month = Window.partitionBy("customer_key").orderBy("month")
    so_far = by_month.rowsBetween(Window.unboundedPreceding, Window.currentRow)
    known = changes.select(
        "customer_key",
        "month",
        F.coalesce(F.add_months(F.lead("month").over(by_month), -1), last_month).alias("last"),
        *[F.sum(c).over(so_far).cast(kind).alias(c) for c, kind in SUMS.items()],
        F.greatest(F.max("lasting_date").over(so_far), "passing_date").alias("last_order_date"),
    ).where(F.col("orders") > 0)
    arrivals = order_headers.select(E.month_start(F.to_date("loaded_at")).alias("as_of_month")).distinct()
    label_end = F.add_months("as_of_month", LABEL_MONTHS + 1)
    return (
        known.withColumn("as_of_month", F.explode(F.sequence("month", "last", F.expr("interval 1 month"))))
        .join(arrivals, "as_of_month", "left_semi")
        .select(
            "customer_key",
            "as_of_month",
            *[c for c in SUMS if c != "coming_orders"],
            F.date_diff(F.last_day("as_of_month"), "last_order_date").alias("days_since_last_order"),
            F.when(F.lit(last_order).cast("date") >= label_end, F.col("coming_orders") > 0).alias(
                f"ordered_next_{LABEL_MONTHS}_months"
            ),
        )
    )


def run_customer_month_features(spark: SparkSession, source_dir: str) -> DataFrame:
    """Build the training table and store it for model jobs, one table per source folder."""
    s = Sources(spark, source_dir)
    table = f"customer_months_{source_tag(source_dir)}"
    return materialize_table(
        customer_month_features(s.order_lines, s.order_headers), table, FEATURES_DATABASE, "as_of_month", source_dir
    )


# Reference SQL (DuckDB dialect) over the raw tables: every month's end computed anew.
_ORDER = ", ".join(f"{c} DESC NULLS LAST" for c in curation.HEADER_ORDER)
_LINE_ORDER = ", ".join(f"{c} DESC NULLS LAST" for c in curation.LINE_ORDER)
CUSTOMER_MONTH_FEATURES_SQL = f"""
WITH months AS (SELECT DISTINCT date_trunc('month', loaded_at)::DATE AS m FROM order_headers),
h AS (SELECT * FROM order_headers JOIN months ON loaded_at < m + INTERVAL 1 MONTH
      QUALIFY row_number() OVER (PARTITION BY m, o_orderkey ORDER BY {_ORDER}) = 1),
l AS (SELECT * FROM order_lines JOIN months ON loaded_at < m + INTERVAL 1 MONTH
      QUALIFY row_number() OVER (PARTITION BY m, l_orderkey, l_linenumber ORDER BY {_LINE_ORDER}) = 1),
flags AS (SELECT m, l_orderkey, count(*) FILTER (l_returnflag = 'R') AS returned,
                 count(*) FILTER (l_shipdate > l_commitdate) AS late FROM l GROUP BY ALL),
k AS (SELECT h.m, o_custkey, o_orderdate, o_totalprice, returned, late, last_day(h.m) AS ends,
             o_orderdate > last_day(h.m) - 365 AS recent
      FROM h LEFT JOIN flags ON flags.m = h.m AND l_orderkey = o_orderkey
      WHERE o_custkey IS NOT NULL AND o_orderdate < h.m + INTERVAL 1 MONTH),
present AS (SELECT * FROM order_headers QUALIFY row_number() OVER (PARTITION BY o_orderkey ORDER BY {_ORDER}) = 1),
later AS (SELECT DISTINCT m, o_custkey FROM present JOIN months
          ON o_orderdate >= m + INTERVAL 1 MONTH AND o_orderdate < m + INTERVAL 7 MONTH)
SELECT k.o_custkey AS customer_key, k.m AS as_of_month, count(*) AS orders, count(*) FILTER (recent) AS orders_365d,
       coalesce(sum(o_totalprice) FILTER (recent), 0)::DECIMAL(22, 2) AS revenue_365d,
       coalesce(sum(returned) FILTER (recent), 0)::BIGINT AS returned_lines_365d,
       coalesce(sum(late) FILTER (recent), 0)::BIGINT AS late_lines_365d,
       (max(ends) - max(o_orderdate))::INT AS days_since_last_order,
       CASE WHEN (SELECT max(o_orderdate) FROM present) >= k.m + INTERVAL 7 MONTH
            THEN bool_or(later.m IS NOT NULL) END AS ordered_next_6_months
FROM k LEFT JOIN later ON later.m = k.m AND later.o_custkey = k.o_custkey GROUP BY k.o_custkey, k.m
"""
