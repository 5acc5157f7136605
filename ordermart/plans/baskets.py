"""Which parts are ordered together, and which ones to recommend to a customer."""

from __future__ import annotations

import math

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from ordermart.session import stored_once
from ordermart.sources.reader import Sources

#: Parts of an order that are paired at once; larger orders are split.
PARTS_PER_TASK = 1000
#: Pairs that one task forms and counts.
PAIRS_PER_TASK = 500_000
#: Sections of each task's orders; a pair is counted within a section first.
SECTIONS_PER_TASK = 8
#: Parts of customers whose recommendations one task works out; customers with more are split.
OWNED_PER_TASK = 200_000
#: Related parts that each part speaks for.
NEIGHBOURS = 50
#: Most popular parts, which are candidates for every customer.
POPULAR_PARTS = 1000
#: Orders without the other part that are added to each part's own, so that rare parts don't speak too loudly.
PRIOR_ORDERS = 10


def ordered_parts(order_lines: DataFrame) -> DataFrame:
    """Each order's parts, each once, computed now and stored."""
    return stored_once(order_lines.where(F.col("l_partkey").isNotNull()).select("l_orderkey", "l_partkey").distinct())


def parts_bought_together(order_lines: DataFrame, min_orders: int = 2, each_once: bool = False) -> DataFrame:
    """Pairs of parts that share at least ``min_orders`` orders, with their lift.

    The lift compares the orders that hold both parts with the number to expect
    if parts were ordered independently.  A part in fewer than ``min_orders``
    orders can't be in such a pair and is left out before pairs are formed.
    ``each_once`` says that ``order_lines`` come from ``ordered_parts``.

    The number of tasks follows the number of pairs, so a task's share stays the
    same as orders grow in number.  The parts of a very large order are dealt into
    groups, and a cell pairs one group with another or with itself.
    """
    lines = order_lines if each_once else ordered_parts(order_lines)
    items = lines.select(F.col("l_orderkey").alias("order_key"), F.col("l_partkey").alias("part"))
    parts = stored_once(items.groupBy("part").agg(F.count(F.lit(1)).alias("orders")))
    rare = stored_once(parts.where(F.col("orders") < min_orders).select("part", F.lit(True).alias("rare")))
    items = items.join(rare, "part", "left")
    is_common = F.col("rare").isNull()
    sizes = items.groupBy("order_key").agg(F.count_if(is_common).alias("parts"))
    # The pairs of very large orders are underrated here, or one of them would call for endless tasks.
    expected = F.sum(F.col("parts") * F.least("parts", F.lit(PARTS_PER_TASK)) / 2)
    all_orders, largest, pairs = sizes.agg(F.count(F.lit(1)), F.max("parts"), expected).first()
    tasks = math.ceil((pairs or 1) / PAIRS_PER_TASK) or 1

    items = items.where(is_common).select("order_key", "part")
    if (largest or 0) > PARTS_PER_TASK:
        groups = F.ceil(F.col("parts") / PARTS_PER_TASK).cast("int").alias("groups")
        large = stored_once(sizes.where(F.col("parts") > PARTS_PER_TASK).select("order_key", groups))
        items = items.join(large, "order_key", "left").withColumn("groups", F.coalesce("groups", F.lit(1)))
        own = F.pmod(F.xxhash64("part"), F.col("groups")).cast("int").alias("own")
        met = F.explode(F.sequence(F.lit(0), F.col("groups") - 1)).alias("met")
        items = items.select("order_key", "part", own, met)
    else:
        items = items.select("order_key", "part", F.lit(0).alias("own"), F.lit(0).alias("met"))
    cell = ["section", "order_key", "low", "high"]
    # A pair is first counted within a section of the orders: one that is in very many orders doesn't fill a task.
    section = F.pmod(F.xxhash64("order_key", "low", "high"), F.lit(tasks * SECTIONS_PER_TASK)).cast("int")
    cells = (
        items.select("order_key", "part", "own", F.least("own", "met").alias("low"), F.greatest("own", "met").alias("high"))
        .withColumn("section", section)
        .repartition(tasks, "section")
        .groupBy(*cell)
        .agg(
            F.collect_list(F.when(F.col("own") == F.col("low"), F.col("part"))).alias("some"),
            F.collect_list(F.when(F.col("own") == F.col("high"), F.col("part"))).alias("others"),
        )
    )
    together = (
        cells.select("section", "low", "high", "others", F.explode("some").alias("x"))
        .select("section", "low", "high", "x", F.explode("others").alias("y"))
        .where((F.col("low") < F.col("high")) | (F.col("x") < F.col("y")))
        .groupBy("section", F.least("x", "y").alias("part_a"), F.greatest("x", "y").alias("part_b"))
        .agg(F.count(F.lit(1)).alias("orders"))
        .select("part_a", "part_b", "orders")
        .repartition(tasks, "part_a", "part_b")
        .groupBy("part_a", "part_b")
        .agg(F.sum("orders").alias("orders_together"))
        .where(F.col("orders_together") >= min_orders)
    )
    return (
        together.join(parts.select(F.col("part").alias("part_a"), F.col("orders").alias("orders_a")), "part_a")
        .join(parts.select(F.col("part").alias("part_b"), F.col("orders").alias("orders_b")), "part_b")
        .select("part_a", "part_b", "orders_together", "orders_a", "orders_b")
        .withColumn(
            "lift",
            F.col("orders_together").cast("double") * all_orders / (F.col("orders_a").cast("double") * F.col("orders_b")),
        )
    )


def run_parts_bought_together(spark: SparkSession, source_dir: str, min_orders: int = 2) -> DataFrame:
    return parts_bought_together(Sources(spark, source_dir).order_lines, min_orders)


def part_recommendations(order_lines: DataFrame, order_headers: DataFrame, count: int = 10) -> DataFrame:
    """The ``count`` best parts that each customer has not ordered yet, best first.

    A part's score adds up, over the parts that the customer has ordered, how
    likely an order with that part holds this one too.  For related parts the
    chance comes from the orders they share; for all others it is the part's
    share of all orders.  Candidates are the parts related to what the customer
    has ordered and the most popular ones, so a customer has fewer rows only
    if nearly all of those are ordered already.  Lines without a part or a known
    customer are left out.
    """
    lines = ordered_parts(order_lines)
    bought = lines.select(F.col("l_orderkey").alias("order_key"), F.col("l_partkey").alias("part_key"))
    customers = order_headers.where(F.col("o_custkey").isNotNull()).select(
        F.col("o_orderkey").alias("order_key"), F.col("o_custkey").alias("customer_key")
    )
    owned = stored_once(
        bought.join(customers.distinct(), "order_key").select("customer_key", "part_key").distinct()
    )
    all_orders = bought.select("order_key").distinct().count()
    share = F.col("orders") / F.lit(float(max(all_orders, 1)))

    pairs = stored_once(parts_bought_together(lines, each_once=True))
    both_ways = pairs.select("part_a", "part_b", "orders_together", "orders_a", "orders_b").union(
        pairs.select("part_b", "part_a", "orders_together", "orders_b", "orders_a")
    )
    excess = (F.col("orders_together") - F.col("orders_a") * F.col("share")) / (F.col("orders_a") + PRIOR_ORDERS)
    closest = Window.partitionBy("part_a").orderBy(F.desc("excess"), "part_b")
    related = (
        both_ways.withColumn("share", F.col("orders_b") / F.lit(float(max(all_orders, 1))))
        .withColumn("excess", excess)
        .where(F.col("excess") > 0)
        .withColumn("place", F.row_number().over(closest))
        .where(F.col("place") <= NEIGHBOURS)
    )
    popular = (
        bought.groupBy("part_key")
        .agg(F.count(F.lit(1)).alias("orders"))
        .orderBy(F.desc("orders"), "part_key")
        .limit(POPULAR_PARTS)
    )
    ranked = popular.select(
        "part_key",
        share.alias("share"),
        F.row_number().over(Window.orderBy(F.desc("orders"), "part_key")).alias("place"),
    )
    # Beyond the popular parts that a customer has already, the next ``count`` are enough.
    sizes = (
        owned.join(ranked.select("part_key", F.lit(1).alias("is_popular")), "part_key", "left")
        .groupBy("customer_key")
        .agg(F.count(F.lit(1)).alias("parts"), F.count("is_popular").alias("popular_parts"))
    )
    places = F.sequence(F.lit(1), (F.col("popular_parts") + count).cast("int"))
    well_known = (
        sizes.select("customer_key", "parts", F.explode(places).alias("place"))
        .join(ranked, "place")
        .select("customer_key", "parts", "part_key", "share", F.lit(0.0).alias("excess"), F.lit(False).alias("owned"))
    )
    sized = owned.join(sizes.select("customer_key", "parts"), "customer_key")
    spoken_for = sized.join(related, F.col("part_key") == F.col("part_a")).select(
        "customer_key", "parts", F.col("part_b").alias("part_key"), "share", "excess", F.lit(False).alias("owned")
    )
    had = sized.select(
        "customer_key", "parts", "part_key", F.lit(0.0).alias("share"), F.lit(0.0).alias("excess"), F.lit(True).alias("owned")
    )
    # A customer's candidates meet in one task, or in several if the customer has very many parts.
    tasks = math.ceil(owned.count() / OWNED_PER_TASK) or 1
    section = F.pmod(F.xxhash64("part_key"), F.ceil(F.col("parts") / OWNED_PER_TASK)).cast("int")
    order = [F.desc("score"), "part_key"]
    best_of_section = F.row_number().over(Window.partitionBy("customer_key", "section").orderBy(*order))
    best_first = F.row_number().over(Window.partitionBy("customer_key").orderBy(*order))
    return (
        spoken_for.unionByName(well_known)
        .unionByName(had)
        .withColumn("section", section)
        .repartition(tasks, "customer_key", "section")
        .groupBy("customer_key", "section", "part_key")
        .agg(
            F.sum("excess").alias("excess"),
            F.max("share").alias("share"),
            F.max("parts").alias("parts"),
            F.max("owned").alias("owned"),
        )
        .where(~F.col("owned"))
        # Sums of fractions differ in their last digits with the order of adding.
        .withColumn("score", F.round(F.col("excess") + F.col("parts") * F.col("share"), 9))
        .withColumn("place", best_of_section)
        .where(F.col("place") <= count)
        .select("customer_key", "part_key", "score")
        .withColumn("place", best_first)
        .where(F.col("place") <= count)
        .select("customer_key", "place", "part_key", "score")
    )


def run_part_recommendations(spark: SparkSession, source_dir: str, count: int = 10) -> DataFrame:
    s = Sources(spark, source_dir)
    return part_recommendations(s.order_lines, s.order_headers, count)


# Reference SQL (DuckDB dialect) over the raw tables.
PARTS_BOUGHT_TOGETHER_SQL = """
WITH items AS (SELECT DISTINCT l_orderkey AS o, l_partkey AS p FROM order_lines WHERE l_partkey IS NOT NULL),
parts AS (SELECT p, count(*) AS n FROM items GROUP BY p),
pairs AS (SELECT x.p AS a, y.p AS b, count(*) AS n FROM items x JOIN items y ON x.o = y.o AND x.p < y.p
          GROUP BY ALL HAVING count(*) >= 2)
SELECT a AS part_a, b AS part_b, pairs.n AS orders_together, pa.n AS orders_a, pb.n AS orders_b,
       pairs.n * (SELECT count(DISTINCT o) FROM items)::DOUBLE / (pa.n * pb.n) AS lift
FROM pairs JOIN parts pa ON pa.p = a JOIN parts pb ON pb.p = b
"""
