"""Customer segmentation, trading communities and line sampling jobs."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ordermart.functions import expressions as E
from ordermart.operators.clustering import kmeans
from ordermart.operators.graph import bipartite_components
from ordermart.operators.sampling import stratified_sample
from ordermart.plans.layers import Layers
from ordermart.sources.reader import Sources

VALUE_FEATURES = ["f_revenue", "f_orders", "f_recency"]


def customer_value_features(dim: DataFrame) -> DataFrame:
    """Log revenue, log order count and recency in years of ordering customers."""
    eligible = dim.where(
        (F.col("lifetime_order_count") > 0)
        & (F.col("lifetime_revenue") >= 0)
        & F.col("days_since_last_order").isNotNull()
    )
    return eligible.select(
        "customer_key",
        F.log10(F.lit(1.0) + F.col("lifetime_revenue").cast("double")).alias("f_revenue"),
        F.log10(F.lit(1.0) + F.col("lifetime_order_count").cast("double")).alias("f_orders"),
        (F.col("days_since_last_order").cast("double") / F.lit(365.0)).alias("f_recency"),
    )


def customer_value_clusters(dim: DataFrame, k: int = 4) -> DataFrame:
    """Four value clusters of ordering customers by revenue, order count and recency."""
    clustered, _ = kmeans(customer_value_features(dim), VALUE_FEATURES, k)
    return clustered.select("customer_key", *VALUE_FEATURES, "cluster")


def run_customer_value_clusters(spark: SparkSession, source_dir: str, as_of=None) -> DataFrame:
    return customer_value_clusters(Layers.from_folder(spark, source_dir, as_of).dim_customers)


def trading_communities(order_items: DataFrame) -> DataFrame:
    """Connected communities of customers and providers sharing order lines."""
    edges = order_items.where(
        F.col("customer_key").isNotNull() & F.col("supplier_key").isNotNull()
    ).select("customer_key", "supplier_key")
    customers, providers = bipartite_components(edges, "customer_key", "supplier_key")
    sizes = customers.groupBy("label").agg(F.count(F.lit(1)).alias("community_customers"))
    provider_sizes = providers.groupBy("label").agg(F.count(F.lit(1)).alias("community_providers"))
    return (
        customers.join(sizes, "label")
        .join(provider_sizes, "label")
        .select(
            F.col("node").alias("customer_key"),
            F.col("label").alias("community"),
            "community_customers",
            "community_providers",
        )
    )


def run_trading_communities(spark: SparkSession, source_dir: str) -> DataFrame:
    return trading_communities(Layers.from_folder(spark, source_dir).int_order_items)


def stratified_line_sample(order_lines: DataFrame, fraction: float = 0.01, seed: int = 42) -> DataFrame:
    """About ``fraction`` of the lines of each tidied shipping mode, reproducibly."""
    return stratified_sample(order_lines, E.canonical_code("l_shipmode"), fraction, seed)


def run_stratified_line_sample(
    spark: SparkSession, source_dir: str, fraction: float = 0.01, seed: int = 42
) -> DataFrame:
    return stratified_line_sample(Sources(spark, source_dir).order_lines, fraction, seed)

