"""Learning jobs: held-out quality, coverage and a brute-force check of the trend fit."""

from __future__ import annotations

import numpy as np
import pytest
from pyspark.ml.evaluation import BinaryClassificationEvaluator, ClusteringEvaluator
from pyspark.sql import functions as F

from revmarts.operators import learning
from revmarts.plans import predictions


def test_win_model_ranks_2024_deals(spark, data_dir):
    folder = f"{data_dir}/sf0.01"
    deals = predictions.distinct_deals(spark, folder)
    model = predictions.fit_win_model(deals)
    held_out = deals.where(F.col("label").isNotNull() & (F.year("close_date") == 2024))
    scored = model.transform(held_out)
    auc = BinaryClassificationEvaluator(labelCol="label", rawPredictionCol="rawPrediction").evaluate(scored)
    assert auc >= 0.6


def test_win_probability_covers_every_open_deal(spark, data_dir):
    folder = f"{data_dir}/odd"
    got = predictions.deal_win_probability(spark, folder)
    open_ids = predictions.distinct_deals(spark, folder).where("label IS NULL").select(F.col("deal_id").cast("long"))
    assert got.select("deal_id").exceptAll(open_ids).count() == 0
    assert open_ids.exceptAll(got.select("deal_id")).count() == 0
    assert got.where("win_probability IS NULL OR win_probability < 0 OR win_probability > 1").count() == 0


def test_segments_cover_payers_and_separate(spark, data_dir):
    folder = f"{data_dir}/sf0.01"
    got = predictions.customer_segments(spark, folder)
    payers = predictions.engagement(spark, folder).where("payment_count > 0")
    assert got.count() == payers.count() == got.select("customer_email").distinct().count()
    assert got.select("segment").distinct().count() == predictions.SEGMENTS
    features = got.select(
        "segment",
        learning.signed_log("recency_days").alias("r"),
        learning.signed_log("payment_count").alias("f"),
        learning.signed_log(F.col("total_payment_amount").cast("double")).alias("m"),
    )
    from pyspark.ml.feature import StandardScaler, VectorAssembler

    vec = VectorAssembler(inputCols=["r", "f", "m"], outputCol="raw").transform(features)
    scaled = StandardScaler(inputCol="raw", outputCol="features", withMean=True, withStd=True).fit(vec).transform(vec)
    silhouette = ClusteringEvaluator(featuresCol="features", predictionCol="segment").evaluate(scaled)
    assert silhouette > 0.2


def test_churn_model_beats_chance_on_a_later_window(spark, data_dir):
    folder = f"{data_dir}/sf0.01"
    payments = predictions._payment_history(spark, folder).select("customer_email", "amount", "created_at")
    last = predictions._latest_payment_day(payments)
    end = F.date_add(F.lit(last), 1).cast("timestamp_ntz")
    test_cut = end - F.make_interval(days=F.lit(90))
    train_cut = test_cut - F.make_interval(days=F.lit(90))
    model = learning.classifier(predictions.CHURN_NUMERIC, []).fit(predictions.churn_training_rows(payments, train_cut))
    scored = model.transform(predictions.churn_training_rows(payments, test_cut))
    auc = BinaryClassificationEvaluator(labelCol="label", rawPredictionCol="rawPrediction").evaluate(scored)
    assert auc > 0.55


def test_churn_risk_scores_every_payer(spark, data_dir):
    got = predictions.customer_churn_risk(spark, f"{data_dir}/odd")
    assert got.where("churn_risk < 0 OR churn_risk > 1 OR churn_risk IS NULL").count() == 0
    assert got.count() == got.select("customer_email").distinct().count()


def test_forecast_matches_numpy_least_squares(spark, data_dir):
    folder = f"{data_dir}/sf0.01"
    history = predictions.monthly_history(spark, folder)
    last = predictions.last_complete_month(history)
    by_currency = {}
    for r in history.where(F.col("month_index") <= last).collect():
        by_currency.setdefault(r["currency"], []).append((r["month_index"], float(r["revenue"])))
    got = predictions.revenue_forecast_monthly(spark, folder).collect()
    assert len(got) == predictions.FORECAST_MONTHS * len(by_currency)
    for row in got:
        xs, ys = np.array(by_currency[row["currency"]], dtype=float).T
        slope, intercept = np.polyfit(xs, ys, 1) if len(xs) > 1 else (0.0, ys.mean())
        x = last + row["months_ahead"]
        want = max(intercept + slope * x, 0.0)
        assert abs(float(row["forecast_revenue"]) - want) <= 0.01 + 1e-6 * abs(want)
        assert (row["month"].year * 12 + row["month"].month - 1) == x


@pytest.mark.parametrize("last_day,complete", [("2024-12-31", "2024-12"), ("2024-12-30", "2024-11"), ("2024-02-29", "2024-02"), (None, None)])
def test_last_complete_month(spark, last_day, complete):
    history = spark.createDataFrame([(last_day,)], "d string").select(F.to_date("d").alias("last_day"))
    want = int(complete[:4]) * 12 + int(complete[5:]) - 1 if complete else 0
    assert predictions.last_complete_month(history) == want


def test_forecast_error_on_held_out_months(spark, data_dir):
    history = predictions.monthly_history(spark, f"{data_dir}/sf0.1").cache()
    last = predictions.last_complete_month(history) - 3
    known = history.select("currency", "month", "revenue")
    rows = predictions.forecast_months(history, last, 3).join(known, ["currency", "month"]).collect()
    error = sum(abs(float(r["forecast_revenue"] - r["revenue"])) for r in rows) / sum(float(r["revenue"]) for r in rows)
    assert len(rows) >= 3 and error < 0.25, error
