"""Predictive jobs: late shipments, returns, churn and a revenue forecast.

The classifiers are Spark ML pipelines (category indexing, one-hot encoding,
vector assembly, logistic regression) trained with distributed gradient
aggregation.  Rows are split into training and held-out sets by a hash of
the order key, so every line of an order lands on the same side and the
split does not depend on partitioning.  Each job returns the scored rows
with their split, so held-out quality can be measured on what it returns.

Churn is scored once per customer; its held-out quality is measured on the
labelled customers that it learns from.

The forecast continues each market segment's last year along its trend.
"""

from __future__ import annotations

import datetime as dt

from pyspark.ml import Pipeline, PipelineModel
from pyspark.ml.classification import LogisticRegression
from pyspark.ml.feature import OneHotEncoder, StringIndexer, VectorAssembler
from pyspark.ml.functions import vector_to_array
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from ordermart.functions import expressions as E
from ordermart.plans import curation, intermediate
from ordermart.plans.layers import Layers
from ordermart.session import stored_once
from ordermart.sources.reader import Sources

HOLDOUT_BUCKETS = 5
#: Steps of the solver within which a fit must settle.
MOST_ITERATIONS = 500


def split_by_key(df: DataFrame, key: str, seed: int = 17) -> DataFrame:
    """Add ``split``: 'test' for about one key in five, else 'train'."""
    bucket = F.pmod(F.xxhash64(F.col(key), F.lit(seed)), F.lit(HOLDOUT_BUCKETS))
    return df.withColumn("split", F.when(bucket == 0, "test").otherwise("train"))


def _regression(label: str) -> LogisticRegression:
    return LogisticRegression(labelCol=label, featuresCol="features", maxIter=MOST_ITERATIONS, regParam=0.001)


def fit_converged(pipeline: Pipeline, rows: DataFrame) -> PipelineModel:
    """Fit on the training split; a fit that hasn't settled is an error, not a model."""
    fitted = pipeline.fit(rows.where(F.col("split") == "train"))
    if fitted.stages[-1].summary.totalIterations >= MOST_ITERATIONS:
        raise RuntimeError(f"the classifier did not converge in {MOST_ITERATIONS} steps")
    return fitted


def _classifier(categorical: list[str], numeric: list[str], label: str) -> Pipeline:
    indexer = StringIndexer(
        inputCols=categorical, outputCols=[f"{c}__idx" for c in categorical], handleInvalid="keep"
    )
    encoder = OneHotEncoder(
        inputCols=[f"{c}__idx" for c in categorical],
        outputCols=[f"{c}__vec" for c in categorical],
        handleInvalid="keep",
    )
    assembler = VectorAssembler(
        inputCols=[f"{c}__vec" for c in categorical] + numeric,
        outputCol="features",
        handleInvalid="keep",
    )
    return Pipeline(stages=[indexer, encoder, assembler, _regression(label)])


def train_and_score(
    rows: DataFrame, categorical: list[str], numeric: list[str], label: str, keys: list[str], score: str
) -> DataFrame:
    """Fit on the training split, score every row; keep keys, label, score, split.

    Indexing, fitting and scoring each read the rows, so they are joined once and stored.
    """
    prepared = stored_once(rows.fillna("unknown", subset=categorical).fillna(0.0, subset=numeric))
    fitted = fit_converged(_classifier(categorical, numeric, label), prepared)
    scored = fitted.transform(prepared)
    return scored.select(
        *keys,
        F.col(label).cast("int").alias(label),
        vector_to_array("probability")[1].alias(score),
        F.col("prediction").cast("int").alias("predicted"),
        "split",
    )


def items_with_segment(layers: Layers) -> DataFrame:
    """Order items with their customer's ``segment``, which is joined to the headers, as they are fewer than lines."""
    segments = (
        layers.accounts.where(F.col("c_custkey").isNotNull())
        .groupBy(F.col("c_custkey").alias("customer_key"))
        .agg(F.min("c_mktsegment").alias("segment"))
    )
    orders = layers.stg_orders.join(segments, "customer_key", "left")
    return intermediate.int_order_items(layers.stg_lineitems, orders, ["segment"])


# -- late shipments ---------------------------------------------------------------


def late_shipment_features(items: DataFrame) -> DataFrame:
    """Lines with a known commit date, with attributes known when the order is placed."""
    rows = items.where(F.col("days_to_ship_vs_commit").isNotNull())
    return split_by_key(
        rows.select(
            "order_key",
            "line_number",
            (F.col("days_to_ship_vs_commit") > 0).cast("double").alias("late"),
            E.canonical_code("order_priority").alias("priority"),
            E.canonical_code("ship_mode").alias("mode"),
            E.canonical_code("segment").alias("segment"),
            F.col("quantity").cast("double").alias("quantity"),
            F.col("extended_price").cast("double").alias("price"),
            F.col("discount_percentage").cast("double").alias("discount"),
            F.col("tax_rate").cast("double").alias("tax"),
            F.month("order_date").cast("double").alias("order_month_num"),
            # The days from order to commit date, which is agreed when the order is placed.
            (F.date_diff("ship_date", "order_date") - F.col("days_to_ship_vs_commit"))
            .cast("double")
            .alias("commit_lead_days"),
        ),
        "order_key",
    )


def late_shipment_model(items: DataFrame) -> DataFrame:
    """Probability that each line ships after its commit date."""
    return train_and_score(
        late_shipment_features(items),
        ["priority", "mode", "segment"],
        ["quantity", "price", "discount", "tax", "order_month_num", "commit_lead_days"],
        "late",
        ["order_key", "line_number"],
        "late_probability",
    )


def run_late_shipment_model(spark: SparkSession, source_dir: str) -> DataFrame:
    return late_shipment_model(items_with_segment(Layers.from_folder(spark, source_dir)))


# -- returns ------------------------------------------------------------------------


def return_risk_features(items: DataFrame, parts: DataFrame) -> DataFrame:
    """Shipped lines with part type, customer segment and order attributes."""
    types = (
        parts.where(F.col("p_partkey").isNotNull())
        .groupBy(F.col("p_partkey").alias("part_key"))
        .agg(F.min("p_type").alias("part_type"))
    )
    rows = items.where(F.col("ship_date").isNotNull()).join(types, "part_key", "left")
    return split_by_key(
        rows.select(
            "order_key",
            "line_number",
            (F.coalesce(F.col("return_flag"), F.lit("")) == "R").cast("double").alias("returned"),
            F.coalesce(F.col("part_type"), F.lit("unknown")).alias("part_type"),
            E.canonical_code("ship_mode").alias("mode"),
            E.canonical_code("segment").alias("segment"),
            E.canonical_code("order_priority").alias("priority"),
            F.col("quantity").cast("double").alias("quantity"),
            F.col("extended_price").cast("double").alias("price"),
            F.col("discount_percentage").cast("double").alias("discount"),
            F.coalesce(F.col("days_to_ship_vs_commit"), F.lit(0)).cast("double").alias("delay"),
            F.year("ship_date").cast("string").alias("ship_year"),
        ),
        "order_key",
    )


def return_risk_model(items: DataFrame, parts: DataFrame) -> DataFrame:
    """Probability that each shipped line is returned (return flag ``R``)."""
    return train_and_score(
        return_risk_features(items, parts),
        ["part_type", "mode", "segment", "priority", "ship_year"],
        ["quantity", "price", "discount", "delay"],
        "returned",
        ["order_key", "line_number"],
        "return_probability",
    )


def run_return_risk_model(spark: SparkSession, source_dir: str) -> DataFrame:
    s = Sources(spark, source_dir)
    return return_risk_model(items_with_segment(Layers.from_sources(s)), s.part_catalog)


# -- churn ----------------------------------------------------------------------------

CHURN_MONTHS = 6
CHURN_FEATURES = ["recency", "orders", "revenue", "tenure", "recent_orders", "never_ordered"]


def churn_features(customers: DataFrame, headers: DataFrame, as_of: dt.date) -> DataFrame:
    """Recency, frequency, value and tenure of every customer's orders before ``as_of``.

    Counts, days and amounts are on a logarithmic scale.  A customer without
    orders has zeros and is marked.
    """
    day = F.lit(as_of).cast("date")
    ordered = (
        headers.where(F.col("o_custkey").isNotNull() & (F.col("o_orderdate") < day))
        .groupBy(F.col("o_custkey").alias("customer_key"))
        .agg(
            F.date_diff(day, F.max("o_orderdate")).alias("recency"),
            F.count(F.lit(1)).alias("orders"),
            F.greatest(F.sum("o_totalprice"), F.lit(0)).alias("revenue"),
            F.date_diff(day, F.min("o_orderdate")).alias("tenure"),
            F.count_if(F.col("o_orderdate") >= F.add_months(day, -CHURN_MONTHS)).alias("recent_orders"),
        )
    )
    figures = [F.coalesce(F.log1p(F.col(c).cast("double")), F.lit(0.0)).alias(c) for c in CHURN_FEATURES[:-1]]
    return customers.join(ordered, "customer_key", "left").select(
        "customer_key", *figures, F.col("orders").isNull().cast("double").alias("never_ordered")
    )


def labelled_customers(customers: DataFrame, headers: DataFrame, as_of: dt.date) -> DataFrame:
    """Features at ``as_of``, whether each customer placed no order in the six months from it, and the split."""
    day = F.lit(as_of).cast("date")
    returning = (
        headers.where((F.col("o_orderdate") >= day) & (F.col("o_orderdate") < F.add_months(day, CHURN_MONTHS)))
        .select(F.col("o_custkey").alias("customer_key"), F.lit(0.0).alias("churned"))
        .distinct()
    )
    rows = churn_features(customers, headers, as_of).join(returning, "customer_key", "left")
    return split_by_key(rows.fillna(1.0, subset=["churned"]), "customer_key")


def fit_churn(labelled: DataFrame) -> PipelineModel:
    """Learn from the training split."""
    assembler = VectorAssembler(inputCols=CHURN_FEATURES, outputCol="features")
    return fit_converged(Pipeline(stages=[assembler, _regression("churned")]), labelled)


def score_churn(fitted: PipelineModel, features: DataFrame) -> DataFrame:
    return fitted.transform(features).withColumn("churn_probability", vector_to_array("probability")[1])


def customer_churn_model(accounts: DataFrame, order_headers: DataFrame) -> DataFrame:
    """One row per account key: the probability of no order in the six months after the last order date.

    The model learns from the customers as they stood six months earlier, whose
    following half year is known.  Re-sent and repeated headers count once.
    An account that never ordered is scored too.  Without any dated order there
    is nothing to learn from and no row.
    """
    headers = curation.current_order_headers(order_headers)
    customers = accounts.select(F.col("c_custkey").alias("customer_key")).distinct()
    last = headers.agg(F.max("o_orderdate").alias("last"), F.add_months(F.max("o_orderdate"), -CHURN_MONTHS)).first()
    if last[0] is None:
        return customers.select("customer_key", F.lit(None).cast("double").alias("churn_probability")).limit(0)
    one_day = dt.timedelta(days=1)
    fitted = fit_churn(labelled_customers(customers, headers, last[1] + one_day))
    return score_churn(fitted, churn_features(customers, headers, last[0] + one_day)).select(
        "customer_key", "churn_probability"
    )


def run_customer_churn_model(spark: SparkSession, source_dir: str) -> DataFrame:
    s = Sources(spark, source_dir)
    return customer_churn_model(s.accounts, s.order_headers)


# -- revenue forecast --------------------------------------------------------------------

FORECAST_MONTHS = 6


def monthly_segment_revenue(fct: DataFrame) -> DataFrame:
    """Net revenue per tidied segment and month since the first one; months without orders count as 0.

    ``covered`` is false for a last month that ends after the last order date, as
    its orders are still coming in.
    """
    segment = F.coalesce(E.canonical_code("market_segment"), F.lit("UNKNOWN"))
    sums = (
        fct.where(F.col("order_date").isNotNull())
        .groupBy(segment.alias("market_segment"), "order_month")
        .agg(F.sum("net_revenue").cast("double").alias("revenue"), F.max("order_date").alias("last_date"))
    )
    # A segment has one row per calendar month, so its history fits one row.
    history = sums.groupBy("market_segment").agg(
        F.map_from_entries(F.collect_list(F.struct("order_month", "revenue"))).alias("by_month"),
        F.min("order_month").alias("first"),
        F.max("last_date").alias("last_date"),
    )
    everywhere = Window.partitionBy(F.lit(0))
    history = history.withColumn("first", F.min("first").over(everywhere)).withColumn(
        "last_date", F.max("last_date").over(everywhere)
    )
    months = F.sequence("first", E.month_start("last_date"), F.expr("interval 1 month"))
    return history.select(
        "market_segment", "by_month", "last_date", F.explode(months).alias("order_month")
    ).select(
        "market_segment",
        "order_month",
        F.coalesce(F.try_element_at("by_month", F.col("order_month")), F.lit(0.0)).alias("revenue"),
        (F.last_day("order_month") <= F.col("last_date")).alias("covered"),
    )


def forecast_revenue(monthly: DataFrame, horizon: int = FORECAST_MONTHS) -> DataFrame:
    """Revenue of the ``horizon`` months after the last one of ``monthly``, per segment.

    A straight line is fitted to the revenue per day of the covered months.  Its
    slope counts only as far as it stands out from the noise: it is multiplied
    by t^2 / (1 + t^2), where t is the slope in standard errors.  The line
    starts from the mean of the last year.  No forecast is below 0.
    """
    segment = Window.partitionBy("market_segment")
    number = F.year("order_month") * 12 + F.month("order_month")
    series = monthly.select(
        "market_segment",
        "order_month",
        "covered",
        (F.col("revenue") / F.dayofmonth(F.last_day("order_month"))).alias("rate"),
        (F.max(number).over(segment) - number).cast("double").alias("ago"),
        (F.col("covered") & (F.max(F.when(F.col("covered"), number)).over(segment) - number < 12)).alias("year"),
    )
    used = F.col("covered")
    fits = series.groupBy("market_segment").agg(
        F.max("order_month").alias("last_month"),
        F.coalesce(F.avg(F.when(F.col("year"), F.col("rate"))), F.avg("rate")).alias("level"),
        F.coalesce(F.avg(F.when(F.col("year"), F.col("ago"))), F.lit(0.0)).alias("level_ago"),
        F.count_if(used).alias("n"),
        F.regr_slope(F.when(used, F.col("rate")), -F.col("ago")).alias("slope"),
        F.regr_r2(F.when(used, F.col("rate")), -F.col("ago")).alias("r2"),
    )
    # t^2 of a fitted slope is (n - 2) r2 / (1 - r2).
    explained = (F.col("n") - 2) * F.col("r2")
    weight = explained / (explained + 1 - F.col("r2"))
    slope = F.when(F.col("n") > 2, F.coalesce(F.col("slope") * weight, F.lit(0.0))).otherwise(0.0)
    steps = fits.withColumn("slope", slope).withColumn("months_ahead", F.explode(F.sequence(F.lit(1), F.lit(horizon))))
    month = F.add_months("last_month", F.col("months_ahead"))
    rate = F.col("level") + F.col("slope") * (F.col("level_ago") + F.col("months_ahead"))
    return steps.select(
        "market_segment",
        month.alias("forecast_month"),
        "months_ahead",
        F.greatest(rate * F.dayofmonth(F.last_day(month)), F.lit(0.0)).alias("forecast_net_revenue"),
    )


def run_monthly_revenue_forecast(spark: SparkSession, source_dir: str) -> DataFrame:
    """Forecast from the order fact over the latest version of every delivery."""
    return forecast_revenue(monthly_segment_revenue(curation.deduplicated_layers(Sources(spark, source_dir)).fct_orders))
