"""The daily run for sources that are never free of bad rows.

Rows that break a rule go to quarantine tables, the current version of all
others builds both marts, and the marts are published together if they pass
their checks.  They have a database of their own, so the marts over all
delivered rows stay as they are.
"""

from __future__ import annotations

import logging

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ordermart.functions import expressions as E
from ordermart.operators.curation import has_match
from ordermart.plans import curation, quality
from ordermart.plans.curation import REJECT_COLUMN
from ordermart.plans.layers import Layers, write_marts
from ordermart.session import new_run_id, stored_once
from ordermart.sources.reader import Sources
from ordermart.sources.tables import materialize_table, publish

log = logging.getLogger(__name__)

CURATED_MARTS_DATABASE = "curated_marts"
#: Lines that an order can have; larger ones are taken for mistakes.
MOST_LINES = 50


def tidy_segments(accounts: DataFrame) -> DataFrame:
    """``accounts`` with known segment names in their usual spelling; other values stay."""
    tidy = E.canonical_code("c_mktsegment")
    known = tidy.isin(*quality.MARKET_SEGMENTS)
    return accounts.withColumn("c_mktsegment", F.when(known, tidy).otherwise(F.col("c_mktsegment")))


def drop_large_orders(lines: DataFrame, headers: DataFrame) -> tuple[DataFrame, DataFrame, DataFrame]:
    """Lines and headers of orders with at most ``MOST_LINES`` lines, and the lines of all others."""
    large = stored_once(
        lines.groupBy(F.col("l_orderkey").alias("large_key"))
        .agg(F.count(F.lit(1)).alias("lines"))
        .where(F.col("lines") > MOST_LINES)
        .select("large_key")
    )
    tagged = has_match(lines, "l_orderkey", large, "large_key", "large", few_match=True)
    return (
        tagged.where(~F.col("large")).drop("large"),
        headers.join(large, headers["o_orderkey"] == large["large_key"], "left_anti"),
        tagged.where("large").drop("large"),
    )


def publish_curated_marts(spark: SparkSession, sources: Sources, as_of=None) -> DataFrame:
    """Clean, build, check and publish; returns the fact rows of this run.

    ``curated_marts.rejections`` counts the rows of each table by reject
    reason.  When a check fails, the marts published before stay, and the rows of
    this run are only returned.
    """
    database = CURATED_MARTS_DATABASE
    headers, bad_headers = curation.write_quarantine(
        curation.tag_order_headers(sources.order_headers, sources.accounts), "order_headers", database
    )
    lines, bad_lines = curation.write_quarantine(
        curation.tag_order_lines(sources.order_lines, headers), "order_lines", database
    )
    # Several tables below are built from the current rows.
    lines, headers, large = drop_large_orders(
        stored_once(curation.current_stored_lines(lines.drop(REJECT_COLUMN))),
        stored_once(curation.current_stored_headers(headers.drop(REJECT_COLUMN))),
    )
    large = materialize_table(large.withColumn(REJECT_COLUMN, F.lit("too_many_lines")), "large_order_lines", database)
    counts = [
        curation.reason_counts(rows).select(F.lit(name).alias("table_name"), REJECT_COLUMN, "rows")
        for name, rows in (("order_headers", bad_headers), ("order_lines", bad_lines.unionByName(large)))
    ]
    for row in materialize_table(counts[0].unionByName(counts[1]), "rejections", database).collect():
        log.info("%s: %d rows rejected, %s", row.table_name, row.rows, row[REJECT_COLUMN])

    accounts = tidy_segments(curation.current_accounts(sources.accounts))
    paths = write_marts(Layers(lines, headers, accounts, as_of), new_run_id(), database)
    marts = {name: spark.read.parquet(path) for name, path in paths.items()}
    failed = quality.mart_quality_report(marts["fct_orders"], marts["dim_customers"]).where("failures > 0").collect()
    if failed:
        log.warning("marts not published: %s", ", ".join(f"{r.table_name}.{r.column_name} {r.check_name}" for r in failed))
    else:
        publish(spark, database, paths, sources.source_dir)
    return marts["fct_orders"]


def run_publish_curated_marts(spark: SparkSession, source_dir: str, as_of=None) -> DataFrame:
    return publish_curated_marts(spark, Sources(spark, source_dir), as_of)
