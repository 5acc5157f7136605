"""Order lines that arrived before their header: held at first, released later.

A line is judged when it arrives, by the headers known at that moment.  Those
held for want of a header are judged again in every run.  Released lines go to
the accepted table as a batch that is named after the quarantine version they
come from.  A run that stops before the new quarantine is published therefore
writes the same batch again when it is repeated, and no line is released twice.
"""

from __future__ import annotations

import logging
import zlib

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ordermart.operators.curation import tag_first_failure
from ordermart.plans import curation
from ordermart.plans.curation import CURATED_DATABASE, REJECT_COLUMN
from ordermart.plans.incremental import source_tag
from ordermart.session import stored_once
from ordermart.sources.reader import Sources
from ordermart.sources.tables import materialize_table, published_table, release
from ordermart.streaming.common import commit_batch_partition

log = logging.getLogger(__name__)


def late_headers(order_lines: DataFrame, order_headers: DataFrame) -> DataFrame:
    """Order keys of which some line came before the header, with ``header_arrived_at``, if it ever did."""
    arrivals = order_headers.groupBy(F.col("o_orderkey").alias("header_key")).agg(
        F.min("loaded_at").alias("header_arrived_at")
    )
    first_lines = (
        order_lines.where(F.col("l_orderkey").isNotNull())
        .groupBy("l_orderkey")
        .agg(F.min("loaded_at").alias("first_line_at"), F.count_if(F.col("loaded_at").isNull()).alias("undated"))
    )
    in_time = (F.col("header_arrived_at") <= F.col("first_line_at")) & (F.col("undated") == 0)
    late = first_lines.join(arrivals, F.col("l_orderkey") == F.col("header_key"), "left").where(
        ~F.coalesce(in_time, F.lit(False))
    )
    return stored_once(late.select(F.col("l_orderkey").alias("late_key"), "header_arrived_at"))


def judge_twice(order_lines: DataFrame, order_headers: DataFrame) -> DataFrame:
    """``order_lines`` with the verdict ``on_arrival`` and the present ``reject_reason``.

    ``header_arrived_at`` is given for orders of which some line came before the
    header.  Those are few, so that the other lines need not be shuffled.
    """
    late = late_headers(order_lines, order_headers)
    lines = order_lines.join(late, F.col("l_orderkey") == F.col("late_key"), "left")
    in_time = F.col("late_key").isNull()
    arrived = in_time | F.col("header_arrived_at").isNotNull()
    known = in_time | F.coalesce(F.col("header_arrived_at") <= F.col("loaded_at"), F.lit(False))
    first = tag_first_failure(lines, curation.line_rules(known), "on_arrival")
    return tag_first_failure(first, curation.line_rules(arrived), REJECT_COLUMN).drop("late_key")


def released_and_held(order_lines: DataFrame, order_headers: DataFrame) -> DataFrame:
    """The lines that came before their header, with its arrival and what holds them now, if anything."""
    judged = judge_twice(order_lines, order_headers).where(F.col("on_arrival") == "unknown_order")
    return judged.select(*order_lines.columns, "header_arrived_at", REJECT_COLUMN)


def release_lines(spark: SparkSession, sources: Sources, name: str) -> None:
    """Move lines whose header has come from ``curated.<name>_quarantine`` to ``curated.<name>_accepted``.

    Both tables are filled first, by the verdicts on arrival, if they don't
    exist.  ``curated.<name>_reject_reasons`` counts what is still held.
    """
    accepted, held = f"{name}_accepted", f"{name}_quarantine"
    reason = F.col(REJECT_COLUMN)
    if held not in release(spark, CURATED_DATABASE):
        judged = judge_twice(sources.order_lines, sources.order_headers)
        judged = judged.select(*sources.order_lines.columns, F.col("on_arrival").alias(REJECT_COLUMN)).persist()
        commit_batch_partition(judged.where(reason.isNull()), CURATED_DATABASE, accepted, 0)
        materialize_table(judged.where(reason.isNotNull()), held, CURATED_DATABASE, source=sources.source_dir)
        judged.unpersist()

    quarantined = published_table(spark, CURATED_DATABASE, held)
    waiting = quarantined.where(reason == "unknown_order").drop(REJECT_COLUMN)
    judged = curation.tag_order_lines(waiting, sources.order_headers).persist()
    if judged.where(~reason.eqNullSafe("unknown_order")).isEmpty():
        log.info("no further order has arrived")
    else:
        batch = zlib.crc32(release(spark, CURATED_DATABASE)[held].path.encode())
        commit_batch_partition(judged.where(reason.isNull()), CURATED_DATABASE, accepted, batch)
        still = quarantined.where(reason != "unknown_order").unionByName(judged.where(reason.isNotNull()))
        materialize_table(still, held, CURATED_DATABASE, source=sources.source_dir)
    judged.unpersist()
    counts = curation.reason_counts(published_table(spark, CURATED_DATABASE, held))
    for row in materialize_table(counts, f"{name}_reject_reasons", CURATED_DATABASE).collect():
        log.info("%d lines held, %s", row.rows, row[REJECT_COLUMN])


def run_release_quarantined_lines(spark: SparkSession, source_dir: str) -> DataFrame:
    """Release what can be released; return every line that came before its header."""
    sources = Sources(spark, source_dir)
    release_lines(spark, sources, f"arrived_lines_{source_tag(source_dir)}")
    return released_and_held(sources.order_lines, sources.order_headers)


# Reference SQL (DuckDB dialect) over the raw tables.
RELEASED_AND_HELD_LINES_SQL = """
SELECT l.*, arrived AS header_arrived_at,
       CASE WHEN arrived IS NULL THEN 'unknown_order'
            WHEN l_shipdate IS NULL OR l_receiptdate < l_shipdate THEN 'bad_date' END AS reject_reason
FROM order_lines l LEFT JOIN (SELECT o_orderkey, min(loaded_at) AS arrived FROM order_headers GROUP BY o_orderkey)
  ON o_orderkey = l_orderkey
WHERE (arrived IS NULL OR arrived > loaded_at) AND l_orderkey IS NOT NULL AND l_linenumber IS NOT NULL
  AND l_quantity IS NOT NULL AND l_extendedprice IS NOT NULL AND l_discount IS NOT NULL
"""
