"""Analytic reports over the line grain, the order fact and the customer dimension.

Every report is a pure function of DataFrames plus a ``run_*`` job taking a
session and the source folder.  Plans are shaped for large inputs:

* measures are aggregated to the smallest grain a report needs before any
  join (lines per order, facts per customer, lines per part), so joins move
  one row per key instead of one row per line;
* no join carries a broadcast hint: the planner broadcasts a side only while
  its measured size is below the broadcast threshold (the code tables stay
  far below it), and adaptive execution splits skewed keys of the others;
* windows run over already-aggregated rows whose count is bounded by the
  calendar or by distinct counts, or use a group limit / distributed rank
  (``ordermart.operators.ranking``) so no large group lands in one task.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql import types as T

from ordermart.functions import expressions as E
from ordermart.operators.ranking import competition_rank, top_k_within
from ordermart.plans import marts
from ordermart.plans.layers import Layers
from ordermart.plans.quality import MARKET_SEGMENTS
from ordermart.sources.reader import Sources

DEC_22_2 = T.DecimalType(22, 2)
DEC_36_4 = T.DecimalType(36, 4)
DEC_38_4 = T.DecimalType(38, 4)


def _rows():
    """Row count of a group."""
    return F.count(F.lit(1))


def _layers(spark: SparkSession, source_dir: str, as_of=None) -> tuple[Sources, Layers]:
    sources = Sources(spark, source_dir)
    return sources, Layers.from_sources(sources, as_of)


# -- lookups ---------------------------------------------------------------


def customer_nations(accounts: DataFrame) -> DataFrame:
    """``customer_key -> nation_key``: the smallest non-NULL code among a key's rows."""
    return (
        accounts.where(F.col("c_custkey").isNotNull())
        .groupBy(F.col("c_custkey").alias("customer_key"))
        .agg(F.min("c_nationkey").alias("nation_key"))
    )


def nation_names(nations: DataFrame) -> DataFrame:
    """The nation code table.

    No broadcast hint: the planner broadcasts it only while its measured size
    stays below the broadcast threshold and falls back to a sort-merge join
    otherwise, so a code table that grows cannot overflow executor memory.
    """
    return nations.select(
        F.col("n_nationkey").alias("nation_key"),
        F.col("n_name").alias("nation_name"),
        F.col("n_regionkey").alias("region_key"),
    )


def region_names(regions: DataFrame) -> DataFrame:
    """The region code table; joined like ``nation_names``."""
    return regions.select(
        F.col("r_regionkey").alias("region_key"), F.col("r_name").alias("region_name")
    )


# -- reports over the order fact ---------------------------------------------


def revenue_by_nation(
    fct: DataFrame, accounts: DataFrame, nations: DataFrame, regions: DataFrame
) -> DataFrame:
    """Orders, net revenue and distinct customers per customer region and nation."""
    per_customer = fct.groupBy("customer_key").agg(
        _rows().alias("orders"), F.sum("net_revenue").alias("net_revenue")
    )
    named = (
        per_customer.join(customer_nations(accounts), "customer_key", "left")
        .join(nation_names(nations), "nation_key", "left")
        .join(region_names(regions), "region_key", "left")
    )
    return named.groupBy("region_name", "nation_name").agg(
        F.sum("orders").cast("bigint").alias("orders"),
        F.sum("net_revenue").cast(DEC_38_4).alias("net_revenue"),
        F.count("customer_key").alias("customers"),
    )


def cumulative_monthly_revenue(fct: DataFrame) -> DataFrame:
    """Monthly orders and net revenue with a running total, oldest month first."""
    monthly = (
        fct.where(F.col("order_month").isNotNull())
        .groupBy("order_month")
        .agg(_rows().alias("orders"), F.sum("net_revenue").alias("monthly_revenue"))
    )
    # One row per calendar month, so a single ordered window is small.
    running = Window.orderBy("order_month").rowsBetween(Window.unboundedPreceding, Window.currentRow)
    return monthly.withColumn(
        "running_revenue", F.sum("monthly_revenue").over(running).cast(DEC_38_4)
    ).orderBy("order_month")


def order_size_distribution(fct: DataFrame) -> DataFrame:
    """Orders per number of line items, with each size's share of all orders."""
    sizes = fct.groupBy("num_line_items").agg(_rows().alias("orders"))
    # One row per distinct order size, a handful of rows.
    everything = Window.partitionBy()
    return sizes.withColumn("share", F.col("orders") / F.sum("orders").over(everything))


def segment_year_growth(fct: DataFrame) -> DataFrame:
    """Net revenue per segment and year with growth over the previous year."""
    yearly = (
        fct.where(F.col("order_year").isNotNull())
        .groupBy("market_segment", "order_year")
        .agg(F.sum("net_revenue").cast(DEC_38_4).alias("net_revenue"))
    )
    by_year = Window.partitionBy("market_segment").orderBy("order_year")
    prev_year = F.lag("order_year").over(by_year)
    prev_revenue = F.lag("net_revenue").over(by_year)
    out = yearly.select(
        "market_segment",
        "order_year",
        "net_revenue",
        F.when(prev_year == F.col("order_year") - 1, prev_revenue).alias("prev_year_revenue"),
    )
    growth = E.safe_divide(
        F.col("net_revenue").cast("double") - F.col("prev_year_revenue").cast("double"),
        F.col("prev_year_revenue").cast("double"),
    ) * F.lit(100.0)
    return out.withColumn("growth_pct", growth)


def segment_month_pivot(fct: DataFrame, segments=MARKET_SEGMENTS) -> DataFrame:
    """Net revenue per month with one column per market segment and an ``other`` column."""
    names = list(segments)
    seg = F.col("market_segment")
    sums = [
        F.sum(F.when(seg == name, F.col("net_revenue"))).cast(DEC_38_4).alias(name.lower())
        for name in names
    ]
    other = F.sum(F.when(seg.isNull() | ~seg.isin(names), F.col("net_revenue")))
    return (
        fct.where(F.col("order_month").isNotNull())
        .groupBy("order_month")
        .agg(*sums, other.cast(DEC_38_4).alias("other"))
    )


def approx_order_value_quantiles(fct: DataFrame, accuracy: int = 10000) -> DataFrame:
    """Estimated median, 90th and 99th percentile of order net revenue per segment."""
    q = F.percentile_approx("net_revenue", [0.5, 0.9, 0.99], accuracy)
    return (
        fct.where(F.col("net_revenue").isNotNull())
        .groupBy("market_segment")
        .agg(q.alias("q"))
        .select(
            "market_segment",
            F.col("q")[0].cast("double").alias("p50"),
            F.col("q")[1].cast("double").alias("p90"),
            F.col("q")[2].cast("double").alias("p99"),
        )
    )


def mart_reconciliation(fct: DataFrame, dim: DataFrame) -> DataFrame:
    """Header-based lifetime revenue (dimension) against line-based net revenue (fact)."""
    per_dim = dim.groupBy("customer_key").agg(
        _rows().alias("dim_rows"), F.max("lifetime_revenue").alias("lifetime_revenue")
    )
    per_fact = (
        fct.where(F.col("customer_key").isNotNull())
        .groupBy("customer_key")
        .agg(_rows().alias("fact_orders"), F.sum("net_revenue").alias("fact_net_revenue"))
    )
    joined = per_dim.join(per_fact, "customer_key", "left")
    fact_net = F.coalesce(F.col("fact_net_revenue"), F.lit(0)).cast(DEC_38_4)
    return joined.select(
        "customer_key",
        "dim_rows",
        "lifetime_revenue",
        F.coalesce(F.col("fact_orders"), F.lit(0)).alias("fact_orders"),
        fact_net.alias("fact_net_revenue"),
        (F.col("lifetime_revenue") - fact_net).cast(DEC_38_4).alias("difference"),
    )


# -- reports over the line grain ---------------------------------------------


def trade_flows(
    items: DataFrame, providers: DataFrame, accounts: DataFrame, nations: DataFrame
) -> DataFrame:
    """Lines and net revenue between provider nations and customer nations."""
    pairs = items.groupBy("supplier_key", "customer_key").agg(
        _rows().alias("lines"), F.sum("net_item_price").alias("net_revenue")
    )
    names = nation_names(nations)
    provider_nation = (
        providers.where(F.col("s_suppkey").isNotNull())
        .groupBy(F.col("s_suppkey").alias("supplier_key"))
        .agg(F.min("s_nationkey").alias("nation_key"))
        .join(names, "nation_key", "left")
        .select("supplier_key", F.col("nation_name").alias("provider_nation"))
    )
    customer_nation = (
        customer_nations(accounts)
        .join(names, "nation_key", "left")
        .select("customer_key", F.col("nation_name").alias("customer_nation"))
    )
    joined = pairs.join(provider_nation, "supplier_key", "left").join(
        customer_nation, "customer_key", "left"
    )
    return joined.groupBy("provider_nation", "customer_nation").agg(
        F.sum("lines").cast("bigint").alias("lines"),
        F.sum("net_revenue").cast(DEC_36_4).alias("net_revenue"),
    )


def _class_counts():
    perf = F.col("shipping_performance")
    return [
        E.count_where(perf == "on_time").alias("on_time"),
        E.count_where(perf == "slightly_late").alias("slightly_late"),
        E.count_where(perf == "late").alias("late"),
    ]


def provider_shipping_performance(items: DataFrame, providers: DataFrame) -> DataFrame:
    """Per provider: lines, lines per shipping class and on-time share."""
    per_provider = items.groupBy("supplier_key").agg(_rows().alias("lines"), *_class_counts())
    names = (
        providers.where(F.col("s_suppkey").isNotNull())
        .groupBy(F.col("s_suppkey").alias("supplier_key"))
        .agg(F.min("s_name").alias("provider_name"))
    )
    return per_provider.join(names, "supplier_key", "left").select(
        "supplier_key",
        "provider_name",
        "lines",
        "on_time",
        "slightly_late",
        "late",
        E.ratio("on_time", "lines").alias("on_time_share"),
    )


def part_type_revenue(items: DataFrame, parts: DataFrame) -> DataFrame:
    """Lines, quantity and net revenue per part type."""
    per_part = items.groupBy("part_key").agg(
        _rows().alias("lines"),
        F.sum("quantity").alias("total_quantity"),
        F.sum("net_item_price").alias("net_revenue"),
    )
    types = (
        parts.where(F.col("p_partkey").isNotNull())
        .groupBy(F.col("p_partkey").alias("part_key"))
        .agg(F.min("p_type").alias("part_type"))
    )
    return (
        per_part.join(types, "part_key", "left")
        .groupBy("part_type")
        .agg(
            F.sum("lines").cast("bigint").alias("lines"),
            F.sum("total_quantity").cast(DEC_22_2).alias("total_quantity"),
            F.sum("net_revenue").cast(DEC_36_4).alias("net_revenue"),
        )
    )


def part_provider_concentration(lines: DataFrame) -> DataFrame:
    """How much of each part's ordered quantity comes from its largest provider.

    Per part: the number of known providers, lines and summed quantity, the
    provider with the largest summed quantity (ties go to the smaller
    provider key) and its share of the part's quantity.  A part bought from a
    single provider is flagged, since losing that provider stops its supply.
    Lines with an unknown provider count towards the part's totals but never
    as its largest provider.

    Both steps are combined aggregates (per part and provider, then per
    part), so a part holding a large share of all lines is reduced inside
    each map task before any shuffle.
    """
    per_pair = (
        lines.where(F.col("part_key").isNotNull())
        .groupBy("part_key", "supplier_key")
        .agg(_rows().alias("lines"), F.sum("quantity").alias("quantity"))
    )
    candidate = F.when(
        F.col("supplier_key").isNotNull() & F.col("quantity").isNotNull(),
        F.struct((-F.col("quantity")).alias("neg_quantity"), F.col("supplier_key")),
    )
    per_part = per_pair.groupBy("part_key").agg(
        F.count("supplier_key").alias("providers"),
        F.sum("lines").cast("bigint").alias("lines"),
        F.sum("quantity").cast(DEC_22_2).alias("total_quantity"),
        F.min(candidate).alias("__top"),
    )
    top_quantity = (-F.col("__top.neg_quantity")).cast(DEC_22_2)
    return per_part.select(
        "part_key",
        F.col("providers").cast("bigint").alias("providers"),
        "lines",
        "total_quantity",
        F.col("__top.supplier_key").alias("top_provider_key"),
        top_quantity.alias("top_provider_quantity"),
        E.ratio(top_quantity, "total_quantity").alias("top_provider_share"),
        (F.col("providers") == 1).alias("single_source"),
    )


def ship_mode_performance(items: DataFrame) -> DataFrame:
    """Delay and lateness per tidied shipping mode."""
    return items.groupBy(E.canonical_code("ship_mode").alias("ship_mode")).agg(
        _rows().alias("lines"),
        F.avg("days_to_ship_vs_commit").cast("double").alias("avg_delay_days"),
        E.count_where(F.col("shipping_performance") == "late").alias("late_lines"),
    ).withColumn("late_share", E.ratio("late_lines", "lines"))


def monthly_return_rate(items: DataFrame) -> DataFrame:
    """Share of lines returned per order month."""
    return items.groupBy("order_month").agg(
        _rows().alias("lines"),
        E.count_where(F.col("return_flag") == "R").alias("returned_lines"),
    ).withColumn("return_rate", E.ratio("returned_lines", "lines"))


def discount_band_revenue(items: DataFrame) -> DataFrame:
    """Lines, list revenue, discount and net revenue per discount rate."""
    return items.groupBy("discount_percentage").agg(
        _rows().alias("lines"),
        F.sum("extended_price").alias("gross_revenue"),
        F.sum("discount_amount").alias("total_discount"),
        F.sum("net_item_price").alias("net_revenue"),
    )


def priority_shipping(items: DataFrame) -> DataFrame:
    """On-time share and mean delay per tidied order priority."""
    return items.groupBy(E.canonical_code("order_priority").alias("order_priority")).agg(
        _rows().alias("lines"),
        E.count_where(F.col("shipping_performance") == "on_time").alias("__on_time"),
        F.avg("days_to_ship_vs_commit").cast("double").alias("avg_delay_days"),
    ).select(
        "order_priority",
        "lines",
        E.ratio("__on_time", "lines").alias("on_time_share"),
        "avg_delay_days",
    )


def top_parts_by_year(items: DataFrame, k: int = 20) -> DataFrame:
    """The ``k`` parts with the largest ordered quantity in each order year."""
    per_part = (
        items.where(F.col("order_year").isNotNull() & F.col("part_key").isNotNull())
        .groupBy("order_year", "part_key")
        .agg(
            F.coalesce(F.sum("quantity"), F.lit(0)).cast(DEC_22_2).alias("total_quantity"),
            _rows().alias("lines"),
        )
    )
    ranked = top_k_within(
        per_part, ["order_year"], [F.col("total_quantity").desc(), F.col("part_key").asc()], k
    )
    return ranked.select("order_year", "rank", "part_key", "total_quantity", "lines")


def heavy_hitter_providers(items: DataFrame, min_share: float = 0.01) -> DataFrame:
    """Providers handling at least ``min_share`` of all lines, with their line counts.

    Counts are exact: a grouped count with map-side combining costs no more
    than a sketch here, and the total is one number.
    """
    per_provider = items.groupBy("supplier_key").agg(_rows().alias("lines"))
    total = per_provider.agg(F.sum("lines")).first()[0] or 0
    return per_provider.where(F.col("lines") >= F.lit(min_share * total)).select(
        "supplier_key",
        F.col("lines").cast("double").alias("approx_lines"),
        (F.col("lines") / F.lit(float(total) if total else None)).alias("share"),
    )


def fulfilment_lead_times(order_lines: DataFrame, order_headers: DataFrame) -> DataFrame:
    """Mean days from order to shipment and shipment to receipt per order month.

    Lines are summarised per order key first (ship-date day numbers and
    transit days with their counts), so the join with the headers moves one
    row per order; the order-to-ship days are recovered exactly from the sums.
    """
    transit = F.datediff("l_receiptdate", "l_shipdate")
    per_order = (
        order_lines.where(F.col("l_orderkey").isNotNull())
        .groupBy(F.col("l_orderkey").alias("order_key"))
        .agg(
            _rows().alias("n"),
            F.sum(F.unix_date("l_shipdate")).alias("ship_day_sum"),
            F.count("l_shipdate").alias("ship_count"),
            F.sum(transit).alias("transit_sum"),
            F.count(transit).alias("transit_count"),
        )
    )
    headers = order_headers.where(F.col("o_orderkey").isNotNull()).select(
        F.col("o_orderkey").alias("order_key"),
        E.month_start("o_orderdate").alias("order_month"),
        F.unix_date("o_orderdate").alias("order_day"),
    )
    pairs = headers.join(per_order, "order_key")
    has_date = F.col("order_day").isNotNull()
    to_ship = F.when(has_date, F.col("ship_day_sum") - F.col("ship_count") * F.col("order_day"))
    to_ship_count = F.when(has_date, F.col("ship_count")).otherwise(F.lit(0))
    return pairs.groupBy("order_month").agg(
        F.sum("n").cast("bigint").alias("lines"),
        E.ratio(F.sum(to_ship), F.sum(to_ship_count)).alias("avg_days_to_ship"),
        E.ratio(F.sum("transit_sum"), F.sum("transit_count")).alias("avg_days_in_transit"),
    )


# -- reports over the customer dimension --------------------------------------


def top_customers_by_segment(dim: DataFrame, k: int = 10) -> DataFrame:
    """The ``k`` customers with the highest lifetime revenue in each segment."""
    ranked = top_k_within(
        dim,
        ["market_segment"],
        [F.col("lifetime_revenue").desc(), F.col("customer_key").asc()],
        k,
    )
    return ranked.select(
        "market_segment",
        "rank",
        "customer_key",
        "customer_name",
        "lifetime_revenue",
        "lifetime_order_count",
    )


def balance_value_matrix(dim: DataFrame) -> DataFrame:
    """Customers and lifetime revenue per (balance tier, value tier)."""
    return dim.groupBy("balance_tier", "customer_value_tier").agg(
        _rows().alias("customers"), F.sum("lifetime_revenue").alias("total_lifetime_revenue")
    )


def customer_nation_percentile(dim_with_nation: DataFrame) -> DataFrame:
    """Each customer's lifetime-revenue rank and percentile within their nation."""
    ranked = competition_rank(
        dim_with_nation.select("customer_key", "nation_key", "lifetime_revenue"),
        ["nation_key"],
        "lifetime_revenue",
        rank_col="revenue_rank",
        size_col="nation_rows",
    )
    percentile = F.when(F.col("nation_rows") <= 1, F.lit(0.0)).otherwise(
        (F.col("revenue_rank") - 1) / (F.col("nation_rows") - 1)
    )
    return ranked.select(
        "customer_key", "nation_key", "lifetime_revenue", "revenue_rank",
        percentile.cast("double").alias("percentile"),
    )


# -- reports over the order headers --------------------------------------------


def customer_cohort_retention(order_headers: DataFrame) -> DataFrame:
    """Of customers first ordering in a month, how many order again k months later."""
    activity = (
        order_headers.where(F.col("o_custkey").isNotNull() & F.col("o_orderdate").isNotNull())
        .select(F.col("o_custkey").alias("customer_key"), E.month_start("o_orderdate").alias("month"))
        .distinct()
    )
    cohorts = activity.groupBy("customer_key").agg(F.min("month").alias("cohort_month"))
    sizes = cohorts.groupBy("cohort_month").agg(_rows().alias("cohort_size"))
    active = (
        activity.join(cohorts, "customer_key")
        .groupBy(
            "cohort_month",
            F.months_between("month", "cohort_month").cast("int").alias("months_since"),
        )
        .agg(_rows().alias("active_customers"))
    )
    return active.join(sizes, "cohort_month").select(
        "cohort_month",
        "months_since",
        "active_customers",
        "cohort_size",
        E.ratio("active_customers", "cohort_size").alias("retention"),
    )


def clerk_workload(order_headers: DataFrame) -> DataFrame:
    """Orders and order value per clerk and year, dense-ranked within the year.

    The dense rank is computed over the distinct order counts of each year
    (a few hundred values), then joined back, so no year's clerks are ranked
    inside a single task.
    """
    per_clerk = (
        order_headers.where(F.col("o_orderdate").isNotNull())
        .groupBy(
            F.year("o_orderdate").alias("order_year"), F.col("o_clerk").alias("clerk_name")
        )
        .agg(_rows().alias("orders"), F.sum("o_totalprice").alias("total_price"))
    )
    levels = per_clerk.select("order_year", "orders").distinct()
    ranks = levels.withColumn(
        "workload_rank",
        F.dense_rank().over(Window.partitionBy("order_year").orderBy(F.col("orders").desc())),
    )
    return per_clerk.join(ranks, ["order_year", "orders"]).select(
        "order_year", "clerk_name", "orders", "total_price", "workload_rank"
    )


def approx_monthly_buyers(order_headers: DataFrame, relative_error: float = 0.01) -> DataFrame:
    """Estimated distinct buying customers per order month (HyperLogLog++)."""
    return (
        order_headers.where(F.col("o_orderdate").isNotNull())
        .groupBy(E.month_start("o_orderdate").alias("order_month"))
        .agg(F.approx_count_distinct("o_custkey", relative_error).cast("double").alias("approx_buyers"))
    )


def reorder_intervals(order_headers: DataFrame) -> DataFrame:
    """Average and longest gap between successive order dates of repeat customers."""
    days = (
        order_headers.where(F.col("o_custkey").isNotNull() & F.col("o_orderdate").isNotNull())
        .select(F.col("o_custkey").alias("customer_key"), F.col("o_orderdate").alias("d"))
        .distinct()
    )
    # After de-duplication a customer has at most one row per calendar day.
    by_date = Window.partitionBy("customer_key").orderBy("d")
    gaps = days.withColumn("gap", F.datediff("d", F.lag("d").over(by_date)))
    out = gaps.groupBy("customer_key").agg(
        _rows().alias("order_days"),
        F.min("d").alias("first_order_date"),
        F.max("d").alias("last_order_date"),
        F.max("gap").alias("max_gap_days"),
    )
    return out.where(F.col("order_days") >= 2).select(
        "customer_key",
        "order_days",
        "first_order_date",
        "last_order_date",
        (F.datediff("last_order_date", "first_order_date") / (F.col("order_days") - 1))
        .cast("double")
        .alias("avg_gap_days"),
        F.col("max_gap_days").cast("int").alias("max_gap_days"),
    )


def customer_value_history(order_headers: DataFrame) -> DataFrame:
    """Running lifetime orders, revenue and value tier per customer and month."""
    monthly = (
        order_headers.where(F.col("o_custkey").isNotNull() & F.col("o_orderdate").isNotNull())
        .groupBy(
            F.col("o_custkey").alias("customer_key"),
            E.month_start("o_orderdate").alias("order_month"),
        )
        .agg(_rows().alias("orders_in_month"), F.sum("o_totalprice").alias("month_revenue"))
    )
    # One row per customer and month, so each window holds at most the months of the data.
    upto = (
        Window.partitionBy("customer_key")
        .orderBy("order_month")
        .rowsBetween(Window.unboundedPreceding, Window.currentRow)
    )
    revenue = F.coalesce(F.sum("month_revenue").over(upto), F.lit(0)).cast(DEC_22_2)
    out = monthly.select(
        "customer_key",
        "order_month",
        "orders_in_month",
        F.sum("orders_in_month").over(upto).cast("bigint").alias("cumulative_orders"),
        revenue.alias("cumulative_revenue"),
    )
    return out.withColumn("customer_value_tier", E.customer_value_tier("cumulative_revenue"))


# -- jobs ----------------------------------------------------------------------


def run_revenue_by_nation(spark: SparkSession, source_dir: str) -> DataFrame:
    s, layers = _layers(spark, source_dir)
    return revenue_by_nation(layers.fct_orders, s.accounts, s.nation_codes, s.region_codes)


def run_trade_flows(spark: SparkSession, source_dir: str) -> DataFrame:
    s, layers = _layers(spark, source_dir)
    return trade_flows(layers.int_order_items, s.providers, s.accounts, s.nation_codes)


def run_provider_shipping_performance(spark: SparkSession, source_dir: str) -> DataFrame:
    s, layers = _layers(spark, source_dir)
    return provider_shipping_performance(layers.int_order_items, s.providers)


def run_part_type_revenue(spark: SparkSession, source_dir: str) -> DataFrame:
    s, layers = _layers(spark, source_dir)
    return part_type_revenue(layers.int_order_items, s.part_catalog)


def run_ship_mode_performance(spark: SparkSession, source_dir: str) -> DataFrame:
    return ship_mode_performance(_layers(spark, source_dir)[1].int_order_items)


def run_monthly_return_rate(spark: SparkSession, source_dir: str) -> DataFrame:
    return monthly_return_rate(_layers(spark, source_dir)[1].int_order_items)


def run_top_customers_by_segment(spark: SparkSession, source_dir: str, as_of=None) -> DataFrame:
    return top_customers_by_segment(_layers(spark, source_dir, as_of)[1].dim_customers)


def run_customer_cohort_retention(spark: SparkSession, source_dir: str) -> DataFrame:
    return customer_cohort_retention(Sources(spark, source_dir).order_headers)


def run_cumulative_monthly_revenue(spark: SparkSession, source_dir: str) -> DataFrame:
    return cumulative_monthly_revenue(_layers(spark, source_dir)[1].fct_orders)


def run_order_size_distribution(spark: SparkSession, source_dir: str) -> DataFrame:
    return order_size_distribution(_layers(spark, source_dir)[1].fct_orders)


def run_discount_band_revenue(spark: SparkSession, source_dir: str) -> DataFrame:
    return discount_band_revenue(_layers(spark, source_dir)[1].int_order_items)


def run_priority_shipping(spark: SparkSession, source_dir: str) -> DataFrame:
    return priority_shipping(_layers(spark, source_dir)[1].int_order_items)


def run_segment_year_growth(spark: SparkSession, source_dir: str) -> DataFrame:
    return segment_year_growth(_layers(spark, source_dir)[1].fct_orders)


def run_clerk_workload(spark: SparkSession, source_dir: str) -> DataFrame:
    return clerk_workload(Sources(spark, source_dir).order_headers)


def run_top_parts_by_year(spark: SparkSession, source_dir: str) -> DataFrame:
    return top_parts_by_year(_layers(spark, source_dir)[1].int_order_items)


def run_fulfilment_lead_times(spark: SparkSession, source_dir: str) -> DataFrame:
    s = Sources(spark, source_dir)
    return fulfilment_lead_times(s.order_lines, s.order_headers)


def run_balance_value_matrix(spark: SparkSession, source_dir: str, as_of=None) -> DataFrame:
    return balance_value_matrix(_layers(spark, source_dir, as_of)[1].dim_customers)


def run_customer_nation_percentile(spark: SparkSession, source_dir: str, as_of=None) -> DataFrame:
    _, layers = _layers(spark, source_dir, as_of)
    dim = marts.dim_customers(layers.stg_customers, layers.stg_orders, as_of, ["nation_key"])
    return customer_nation_percentile(dim)


def run_approx_monthly_buyers(spark: SparkSession, source_dir: str) -> DataFrame:
    return approx_monthly_buyers(Sources(spark, source_dir).order_headers)


def run_approx_order_value_quantiles(spark: SparkSession, source_dir: str) -> DataFrame:
    return approx_order_value_quantiles(_layers(spark, source_dir)[1].fct_orders)


def run_part_provider_concentration(spark: SparkSession, source_dir: str) -> DataFrame:
    return part_provider_concentration(_layers(spark, source_dir)[1].stg_lineitems)


def run_heavy_hitter_providers(spark: SparkSession, source_dir: str) -> DataFrame:
    return heavy_hitter_providers(_layers(spark, source_dir)[1].int_order_items)


def run_reorder_intervals(spark: SparkSession, source_dir: str) -> DataFrame:
    return reorder_intervals(Sources(spark, source_dir).order_headers)


def run_customer_value_history(spark: SparkSession, source_dir: str) -> DataFrame:
    return customer_value_history(Sources(spark, source_dir).order_headers)


def run_segment_month_pivot(spark: SparkSession, source_dir: str) -> DataFrame:
    return segment_month_pivot(_layers(spark, source_dir)[1].fct_orders)


def run_mart_reconciliation(spark: SparkSession, source_dir: str, as_of=None) -> DataFrame:
    _, layers = _layers(spark, source_dir, as_of)
    return mart_reconciliation(layers.fct_orders, layers.dim_customers)


# -- reference SQL (DuckDB dialect) over the raw tables and the models ---------

CUSTOMER_NATION_CTE = """
cn AS (SELECT c_custkey, min(c_nationkey) AS nation_key FROM accounts GROUP BY c_custkey)"""

REVENUE_BY_NATION_SQL = "WITH " + CUSTOMER_NATION_CTE + """
SELECT r.r_name AS region_name, n.n_name AS nation_name, count(*) AS orders,
       CAST(sum(f.net_revenue) AS DECIMAL(38, 4)) AS net_revenue,
       count(DISTINCT f.customer_key) AS customers
FROM fct_orders f LEFT JOIN cn ON f.customer_key = cn.c_custkey
LEFT JOIN nation_codes n ON cn.nation_key = n.n_nationkey
LEFT JOIN region_codes r ON n.n_regionkey = r.r_regionkey
GROUP BY ALL
"""

TRADE_FLOWS_SQL = "WITH " + CUSTOMER_NATION_CTE + """,
pn AS (SELECT s_suppkey, min(s_nationkey) AS nation_key FROM providers GROUP BY s_suppkey)
SELECT np.n_name AS provider_nation, nc.n_name AS customer_nation, count(*) AS lines,
       CAST(sum(i.net_item_price) AS DECIMAL(36, 4)) AS net_revenue
FROM int_order_items i
LEFT JOIN pn ON i.supplier_key = pn.s_suppkey LEFT JOIN nation_codes np ON pn.nation_key = np.n_nationkey
LEFT JOIN cn ON i.customer_key = cn.c_custkey LEFT JOIN nation_codes nc ON cn.nation_key = nc.n_nationkey
GROUP BY ALL
"""

PROVIDER_SHIPPING_PERFORMANCE_SQL = """
WITH names AS (SELECT s_suppkey, min(s_name) AS provider_name FROM providers GROUP BY s_suppkey),
agg AS (
  SELECT supplier_key, count(*) AS lines,
         count(*) FILTER (WHERE shipping_performance = 'on_time') AS on_time,
         count(*) FILTER (WHERE shipping_performance = 'slightly_late') AS slightly_late,
         count(*) FILTER (WHERE shipping_performance = 'late') AS late
  FROM int_order_items GROUP BY supplier_key
)
SELECT a.supplier_key, n.provider_name, a.lines, a.on_time, a.slightly_late, a.late,
       a.on_time / a.lines AS on_time_share
FROM agg a LEFT JOIN names n ON a.supplier_key = n.s_suppkey
"""

PART_TYPE_REVENUE_SQL = """
WITH types AS (SELECT p_partkey, min(p_type) AS part_type FROM part_catalog GROUP BY p_partkey)
SELECT t.part_type, count(*) AS lines, CAST(sum(i.quantity) AS DECIMAL(22, 2)) AS total_quantity,
       CAST(sum(i.net_item_price) AS DECIMAL(36, 4)) AS net_revenue
FROM int_order_items i LEFT JOIN types t ON i.part_key = t.p_partkey GROUP BY t.part_type
"""

PART_PROVIDER_CONCENTRATION_SQL = """
WITH pairs AS (
  SELECT l_partkey AS part_key, l_suppkey AS supplier_key, count(*) AS lines, sum(l_quantity) AS quantity
  FROM order_lines WHERE l_partkey IS NOT NULL GROUP BY l_partkey, l_suppkey),
top AS (
  SELECT part_key, supplier_key, quantity FROM (
    SELECT *, row_number() OVER (PARTITION BY part_key ORDER BY quantity DESC, supplier_key) AS rn
    FROM pairs WHERE supplier_key IS NOT NULL AND quantity IS NOT NULL) WHERE rn = 1),
parts AS (
  SELECT part_key, count(supplier_key) AS providers, sum(lines) AS lines,
         CAST(sum(quantity) AS DECIMAL(22, 2)) AS total_quantity
  FROM pairs GROUP BY part_key)
SELECT p.part_key, p.providers, p.lines, p.total_quantity, t.supplier_key AS top_provider_key,
       CAST(t.quantity AS DECIMAL(22, 2)) AS top_provider_quantity,
       CAST(t.quantity AS DOUBLE) / nullif(CAST(p.total_quantity AS DOUBLE), 0) AS top_provider_share,
       p.providers = 1 AS single_source
FROM parts p LEFT JOIN top t ON t.part_key = p.part_key
"""

SHIP_MODE_PERFORMANCE_SQL = """
SELECT upper(trim(ship_mode, ' ' || chr(9) || chr(10) || chr(13) || chr(11) || chr(12))) AS ship_mode,
       count(*) AS lines, avg(days_to_ship_vs_commit) AS avg_delay_days,
       count(*) FILTER (WHERE shipping_performance = 'late') AS late_lines,
       count(*) FILTER (WHERE shipping_performance = 'late') / count(*) AS late_share
FROM int_order_items GROUP BY 1
"""

MONTHLY_RETURN_RATE_SQL = """
SELECT order_month, count(*) AS lines, count(*) FILTER (WHERE return_flag = 'R') AS returned_lines,
       count(*) FILTER (WHERE return_flag = 'R') / count(*) AS return_rate
FROM int_order_items GROUP BY order_month
"""

TOP_CUSTOMERS_BY_SEGMENT_SQL = """
SELECT * FROM (
  SELECT market_segment,
         CAST(row_number() OVER (PARTITION BY market_segment
                                 ORDER BY lifetime_revenue DESC, customer_key) AS INTEGER) AS rank,
         customer_key, customer_name, lifetime_revenue, lifetime_order_count
  FROM dim_customers
) WHERE rank <= 10
"""

CUSTOMER_COHORT_RETENTION_SQL = """
WITH act AS (
  SELECT DISTINCT o_custkey AS c, CAST(date_trunc('month', o_orderdate) AS DATE) AS m
  FROM order_headers WHERE o_custkey IS NOT NULL AND o_orderdate IS NOT NULL
), coh AS (SELECT c, min(m) AS cohort_month FROM act GROUP BY c),
sizes AS (SELECT cohort_month, count(*) AS cohort_size FROM coh GROUP BY cohort_month)
SELECT coh.cohort_month,
       CAST(date_diff('month', coh.cohort_month, act.m) AS INTEGER) AS months_since,
       count(*) AS active_customers, s.cohort_size, count(*) / s.cohort_size AS retention
FROM act JOIN coh USING (c) JOIN sizes s ON s.cohort_month = coh.cohort_month
GROUP BY coh.cohort_month, months_since, s.cohort_size
"""

CUMULATIVE_MONTHLY_REVENUE_SQL = """
SELECT order_month, orders, monthly_revenue,
       CAST(sum(monthly_revenue) OVER (ORDER BY order_month) AS DECIMAL(38, 4)) AS running_revenue
FROM (SELECT order_month, count(*) AS orders, CAST(sum(net_revenue) AS DECIMAL(38, 4)) AS monthly_revenue
      FROM fct_orders WHERE order_month IS NOT NULL GROUP BY order_month)
ORDER BY order_month
"""

ORDER_SIZE_DISTRIBUTION_SQL = """
SELECT num_line_items, count(*) AS orders, count(*) / sum(count(*)) OVER () AS share
FROM fct_orders GROUP BY num_line_items
"""

DISCOUNT_BAND_REVENUE_SQL = """
SELECT discount_percentage, count(*) AS lines,
       CAST(sum(extended_price) AS DECIMAL(22, 2)) AS gross_revenue,
       CAST(sum(discount_amount) AS DECIMAL(26, 2)) AS total_discount,
       CAST(sum(net_item_price) AS DECIMAL(36, 4)) AS net_revenue
FROM int_order_items GROUP BY discount_percentage
"""

PRIORITY_SHIPPING_SQL = """
SELECT upper(trim(order_priority, ' ' || chr(9) || chr(10) || chr(13) || chr(11) || chr(12)))
           AS order_priority,
       count(*) AS lines,
       count(*) FILTER (WHERE shipping_performance = 'on_time') / count(*) AS on_time_share,
       avg(days_to_ship_vs_commit) AS avg_delay_days
FROM int_order_items GROUP BY 1
"""

SEGMENT_YEAR_GROWTH_SQL = """
WITH y AS (SELECT market_segment, order_year, CAST(sum(net_revenue) AS DECIMAL(38, 4)) AS net_revenue
      FROM fct_orders WHERE order_year IS NOT NULL GROUP BY ALL)
SELECT a.market_segment, a.order_year, a.net_revenue, b.net_revenue AS prev_year_revenue,
       (CAST(a.net_revenue AS DOUBLE) - CAST(b.net_revenue AS DOUBLE))
         / nullif(CAST(b.net_revenue AS DOUBLE), 0) * 100 AS growth_pct
FROM y a LEFT JOIN y b
  ON a.market_segment IS NOT DISTINCT FROM b.market_segment AND b.order_year = a.order_year - 1
"""

CLERK_WORKLOAD_SQL = """
SELECT order_year, clerk_name, orders, total_price,
       CAST(dense_rank() OVER (PARTITION BY order_year ORDER BY orders DESC) AS INTEGER) AS workload_rank
FROM (SELECT CAST(year(o_orderdate) AS INTEGER) AS order_year, o_clerk AS clerk_name, count(*) AS orders,
             CAST(sum(o_totalprice) AS DECIMAL(22, 2)) AS total_price
      FROM order_headers WHERE o_orderdate IS NOT NULL GROUP BY ALL)
"""

TOP_PARTS_BY_YEAR_SQL = """
SELECT order_year, rank, part_key, total_quantity, lines FROM (
  SELECT order_year, part_key, total_quantity, lines,
         CAST(row_number() OVER (PARTITION BY order_year ORDER BY total_quantity DESC, part_key)
              AS INTEGER) AS rank
  FROM (SELECT order_year, part_key, CAST(coalesce(sum(quantity), 0) AS DECIMAL(22, 2)) AS total_quantity,
               count(*) AS lines
        FROM int_order_items WHERE order_year IS NOT NULL AND part_key IS NOT NULL GROUP BY ALL)
) WHERE rank <= 20
"""

FULFILMENT_LEAD_TIMES_SQL = """
SELECT CAST(date_trunc('month', o.o_orderdate) AS DATE) AS order_month, count(*) AS lines,
       avg(l.l_shipdate - o.o_orderdate) AS avg_days_to_ship,
       avg(l.l_receiptdate - l.l_shipdate) AS avg_days_in_transit
FROM order_lines l JOIN order_headers o ON l.l_orderkey = o.o_orderkey
GROUP BY 1
"""

BALANCE_VALUE_MATRIX_SQL = """
SELECT balance_tier, customer_value_tier, count(*) AS customers,
       CAST(sum(lifetime_revenue) AS DECIMAL(32, 2)) AS total_lifetime_revenue
FROM dim_customers GROUP BY ALL
"""

CUSTOMER_NATION_PERCENTILE_SQL = """
WITH d AS (SELECT customer_key, c_nationkey AS nation_key, lifetime_revenue
      FROM accounts JOIN (SELECT DISTINCT customer_key, lifetime_revenue FROM dim_customers) ON c_custkey = customer_key)
SELECT customer_key, nation_key, lifetime_revenue,
       CAST(rank() OVER (PARTITION BY nation_key ORDER BY lifetime_revenue DESC) AS INTEGER) AS revenue_rank,
       CASE WHEN count(*) OVER (PARTITION BY nation_key) = 1 THEN 0.0
            ELSE (rank() OVER (PARTITION BY nation_key ORDER BY lifetime_revenue DESC) - 1)
                 / (count(*) OVER (PARTITION BY nation_key) - 1) END AS percentile
FROM d
"""

REORDER_INTERVALS_SQL = """
WITH d AS (SELECT DISTINCT o_custkey AS customer_key, o_orderdate AS d FROM order_headers
           WHERE o_custkey IS NOT NULL AND o_orderdate IS NOT NULL),
g AS (SELECT customer_key, d, d - lag(d) OVER (PARTITION BY customer_key ORDER BY d) AS gap FROM d)
SELECT customer_key, count(*) AS order_days, min(d) AS first_order_date, max(d) AS last_order_date,
       (max(d) - min(d)) / (count(*) - 1) AS avg_gap_days, CAST(max(gap) AS INTEGER) AS max_gap_days
FROM g GROUP BY customer_key HAVING count(*) >= 2
"""

CUSTOMER_VALUE_HISTORY_SQL = """
WITH m AS (
  SELECT o_custkey AS customer_key, CAST(date_trunc('month', o_orderdate) AS DATE) AS order_month,
         count(*) AS orders_in_month, sum(o_totalprice) AS rev
  FROM order_headers WHERE o_custkey IS NOT NULL AND o_orderdate IS NOT NULL GROUP BY ALL
), c AS (
  SELECT customer_key, order_month, orders_in_month,
         CAST(sum(orders_in_month) OVER w AS BIGINT) AS cumulative_orders,
         CAST(coalesce(sum(rev) OVER w, 0) AS DECIMAL(22, 2)) AS cumulative_revenue
  FROM m WINDOW w AS (PARTITION BY customer_key ORDER BY order_month
                      ROWS BETWEEN UNBOUNDED PRECEDING AND CURRENT ROW)
)
SELECT *, CASE WHEN cumulative_revenue = 0 THEN 'no_orders' WHEN cumulative_revenue < 100000 THEN 'standard'
               WHEN cumulative_revenue < 500000 THEN 'valuable' ELSE 'high_value' END AS customer_value_tier
FROM c
"""

SEGMENT_MONTH_PIVOT_SQL = """
SELECT order_month,
       CAST(sum(net_revenue) FILTER (WHERE market_segment = 'AUTOMOBILE') AS DECIMAL(38, 4)) AS automobile,
       CAST(sum(net_revenue) FILTER (WHERE market_segment = 'BUILDING') AS DECIMAL(38, 4)) AS building,
       CAST(sum(net_revenue) FILTER (WHERE market_segment = 'FURNITURE') AS DECIMAL(38, 4)) AS furniture,
       CAST(sum(net_revenue) FILTER (WHERE market_segment = 'HOUSEHOLD') AS DECIMAL(38, 4)) AS household,
       CAST(sum(net_revenue) FILTER (WHERE market_segment = 'MACHINERY') AS DECIMAL(38, 4)) AS machinery,
       CAST(sum(net_revenue) FILTER (WHERE market_segment IS NULL OR market_segment NOT IN
            ('AUTOMOBILE', 'BUILDING', 'FURNITURE', 'HOUSEHOLD', 'MACHINERY')) AS DECIMAL(38, 4)) AS other
FROM fct_orders WHERE order_month IS NOT NULL GROUP BY order_month
"""

MART_RECONCILIATION_SQL = """
WITH d AS (SELECT customer_key, count(*) AS dim_rows, max(lifetime_revenue) AS lifetime_revenue
      FROM dim_customers GROUP BY customer_key),
f AS (SELECT customer_key, count(*) AS fact_orders, sum(net_revenue) AS fact_net_revenue
      FROM fct_orders WHERE customer_key IS NOT NULL GROUP BY customer_key)
SELECT d.customer_key, d.dim_rows, d.lifetime_revenue, coalesce(f.fact_orders, 0) AS fact_orders,
       CAST(coalesce(f.fact_net_revenue, 0) AS DECIMAL(38, 4)) AS fact_net_revenue,
       CAST(d.lifetime_revenue - coalesce(f.fact_net_revenue, 0) AS DECIMAL(38, 4)) AS difference
FROM d LEFT JOIN f ON d.customer_key = f.customer_key
"""

HEAVY_HITTER_PROVIDERS_SQL = """
WITH per_provider AS (SELECT supplier_key, count(*) AS lines FROM int_order_items GROUP BY supplier_key),
total AS (SELECT sum(lines) AS n FROM per_provider)
SELECT p.supplier_key, CAST(p.lines AS DOUBLE) AS approx_lines, p.lines / t.n AS share
FROM per_provider p, total t WHERE p.lines >= 0.01::DOUBLE * t.n
"""
