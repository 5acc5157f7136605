"""How far a stored order fact has fallen behind the sources."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ordermart.plans import curation
from ordermart.plans.incremental import delivered, source_tag
from ordermart.plans.layers import Layers
from ordermart.plans.marts import FCT_ORDERS_COLUMNS
from ordermart.sources.reader import Sources
from ordermart.sources.tables import materialize_table, published_table, release

BUILT_AT = dt.datetime(1998, 1, 1)


def fact_as_of(sources: Sources, built_at: dt.datetime) -> DataFrame:
    """The order fact over the current versions among rows delivered at or before ``built_at``."""
    return Layers(
        curation.current_stored_lines(delivered(sources.order_lines, None, built_at)),
        curation.current_stored_headers(delivered(sources.order_headers, None, built_at)),
        curation.current_accounts(sources.accounts),
    ).fct_orders


def fact_drift(stored: DataFrame, current: DataFrame) -> DataFrame:
    """Orders of ``current`` that ``stored`` lacks or holds with other values, and which columns differ.

    Both have one row per ``order_key``.  NULL equals NULL, and text is compared exactly.
    """
    columns = [c for c in FCT_ORDERS_COLUMNS if c != "order_key"]
    old = stored.select("order_key", F.struct(*columns).alias("old"))
    new = current.select("order_key", F.struct(*columns).alias("new"))
    differing = [F.when(~F.col(f"old.{c}").eqNullSafe(F.col(f"new.{c}")), c) for c in columns]
    missing = F.col("old").isNull()
    return (
        new.join(old, "order_key", "left")
        .select(
            "order_key",
            F.when(missing, "missing").otherwise("outdated").alias("change"),
            F.when(~missing, F.concat_ws(",", *differing)).alias("changed_columns"),
            F.col("old.net_revenue").alias("stored_net_revenue"),
            F.col("new.net_revenue").alias("current_net_revenue"),
        )
        .where(F.col("changed_columns").isNull() | (F.col("changed_columns") != ""))
    )


def run_stored_fact_drift(spark: SparkSession, source_dir: str, built_at: dt.datetime = BUILT_AT) -> DataFrame:
    """Compare the fact stored as of ``built_at`` with the sources; it is built only if it was never stored."""
    sources = Sources(spark, source_dir)
    table = f"fct_orders_{source_tag(source_dir)}_{built_at:%Y%m%dt%H%M%S}"
    if table not in release(spark, curation.CURATED_DATABASE):
        materialize_table(fact_as_of(sources, built_at), table, curation.CURATED_DATABASE, "order_date", source_dir)
    stored = published_table(spark, curation.CURATED_DATABASE, table)
    return fact_drift(stored, curation.deduplicated_layers(sources).fct_orders)
