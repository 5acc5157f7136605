"""Classifiers on held-out rows, and the forecast on held-out months."""

from __future__ import annotations

import datetime as dt

import pytest
from pyspark.ml.evaluation import BinaryClassificationEvaluator
from pyspark.sql import functions as F

from ordermart.plans import curation, models
from ordermart.sources.reader import Sources


def _held_out_auc(scored, label, score):
    test = scored.where(F.col("split") == "test").select(F.col(label).cast("double"), score)
    return BinaryClassificationEvaluator(labelCol=label, rawPredictionCol=score).evaluate(test)


@pytest.mark.parametrize(
    "run,label,score,least",
    [
        (models.run_late_shipment_model, "late", "late_probability", 0.65),
        (models.run_return_risk_model, "returned", "return_probability", 0.78),
    ],
    ids=["late_shipment", "return_risk"],
)
def test_classifiers_rank_held_out_rows(spark, sf001, run, label, score, least):
    scored = run(spark, sf001).cache()
    assert _held_out_auc(scored, label, score) >= least
    assert scored.where((F.col(score) < 0) | (F.col(score) > 1) | F.col(score).isNull()).count() == 0
    assert {r.split for r in scored.select("split").distinct().collect()} == {"train", "test"}


def test_training_rows_are_computed_once(spark):
    computed = spark.sparkContext.accumulator(0)

    @F.udf("double")
    def counted(number):
        computed.add(1)
        return float(number)

    rows = spark.range(200).select(
        F.col("id").alias("key"), counted("id").alias("size"), F.lit("a").alias("kind"), (F.col("id") % 3 == 0).cast("double").alias("label")
    )
    scored = models.train_and_score(models.split_by_key(rows, "key"), ["kind"], ["size"], "label", ["key"], "score")
    assert scored.count() == 200 and len(scored.collect()) == 200
    assert computed.value == 200


def test_churn_ranks_held_out_customers(spark, sf001):
    s = Sources(spark, sf001)
    headers = curation.current_order_headers(s.order_headers).cache()
    customers = s.accounts.select(F.col("c_custkey").alias("customer_key")).distinct()
    labelled = models.labelled_customers(customers, headers, dt.date(1997, 1, 1)).cache()
    scored = models.score_churn(models.fit_churn(labelled), labelled)
    assert _held_out_auc(scored, "churned", "churn_probability") >= 0.8


@pytest.mark.parametrize("folder", ["sf001", "odd"])
def test_every_account_has_one_churn_score(spark, request, folder):
    source_dir = request.getfixturevalue(folder)
    keys = [r.customer_key for r in models.run_customer_churn_model(spark, source_dir).collect()]
    accounts = {r[0] for r in Sources(spark, source_dir).accounts.select("c_custkey").collect()}
    assert len(keys) == len(set(keys)) and set(keys) == accounts


def test_unsettled_fit_is_an_error(spark, sf0001, monkeypatch):
    monkeypatch.setattr(models, "MOST_ITERATIONS", 1)
    with pytest.raises(RuntimeError, match="converge"):
        models.run_customer_churn_model(spark, sf0001)


def test_forecast_beats_repeating_the_last_month(spark, sf001):
    fct = curation.deduplicated_layers(Sources(spark, sf001)).fct_orders
    monthly = models.monthly_segment_revenue(fct).cache()
    revenue = {(r.market_segment, r.order_month): r.revenue for r in monthly.collect()}
    ours = repeated = 0.0
    for last in [dt.date(year, month, 1) for year in (1995, 1996, 1997) for month in (2, 8)]:
        for r in models.forecast_revenue(monthly.where(F.col("order_month") <= last)).collect():
            actual = revenue[r.market_segment, r.forecast_month]
            ours += abs(actual - r.forecast_net_revenue)
            repeated += abs(actual - revenue[r.market_segment, last])
    assert ours < 0.85 * repeated


def test_forecast_joins_spellings_and_counts_empty_months(spark):
    rows = [(" building", dt.date(2020, 1, 5), 310), ("BUILDING", dt.date(2020, 3, 31), 310), (None, dt.date(2020, 2, 1), 29)]
    fct = spark.createDataFrame(rows, "market_segment string, order_date date, net_revenue int").withColumn(
        "order_month", F.trunc("order_date", "month")
    )
    monthly = models.monthly_segment_revenue(fct)
    found = {(r.market_segment, r.order_month.month): r.revenue for r in monthly.collect()}
    assert found == {
        ("BUILDING", 1): 310, ("BUILDING", 2): 0, ("BUILDING", 3): 310,
        ("UNKNOWN", 1): 0, ("UNKNOWN", 2): 29, ("UNKNOWN", 3): 0,
    }
    forecast = models.forecast_revenue(monthly, 2).collect()
    months = sorted((r.market_segment, r.forecast_month) for r in forecast)
    assert months == [(s, dt.date(2020, m, 1)) for s in ("BUILDING", "UNKNOWN") for m in (4, 5)]


def test_trend_is_continued(spark):
    rows = [("A", dt.date(2018 + i // 12, i % 12 + 1, 1), True) for i in range(36)]
    monthly = spark.createDataFrame(rows, "market_segment string, order_month date, covered boolean").withColumn(
        "revenue", F.dayofmonth(F.last_day("order_month")) * (100.0 + F.months_between("order_month", F.lit("2018-01-01")))
    )
    first = models.forecast_revenue(monthly, 1).first()
    assert first.forecast_net_revenue == pytest.approx(31 * 136)
