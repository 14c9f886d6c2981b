"""Held-out quality of the three models on the medium extracts."""

from __future__ import annotations

from pyspark.ml.evaluation import BinaryClassificationEvaluator
from pyspark.sql import functions as F

from starling import entrypoints as E


def test_late_delivery_model_auc(spark, medium_dir):
    b = E.warehouse_build(spark, medium_dir)
    scored = E.late_delivery_model(spark, medium_dir)
    labels = b.table("item_lifecycle_fact").groupBy("order_id").agg(
        (F.min("arrival_date_key") > F.min("estimated_arrival_date_key")).cast("double")
        .alias("label"), F.min("purchase_date_key").alias("d"))
    test = labels.where(F.col("d") >= F.lit("2019-01-01").cast("date"))
    j = test.join(scored, "order_id", "left")
    assert j.where(F.col("late_probability").isNull()).count() == 0
    auc = BinaryClassificationEvaluator(rawPredictionCol="late_probability",
                                        labelCol="label").evaluate(j)
    assert auc >= 0.60


def test_review_score_model_auc(spark, medium_dir):
    b = E.warehouse_build(spark, medium_dir)
    scored = E.review_score_model(spark, medium_dir)
    labels = b.staged("order_reviews").select(
        "review_id", (F.col("review_score") >= 4).cast("double").alias("label"))
    j = scored.join(labels, "review_id")
    assert j.count() == scored.count()
    assert scored.where((F.col("positive_probability") < 0) | (F.col("positive_probability") > 1)
                        ).count() == 0
    auc = BinaryClassificationEvaluator(rawPredictionCol="positive_probability",
                                        labelCol="label").evaluate(j)
    assert auc >= 0.90


def test_freight_model_r2(spark, medium_dir):
    b = E.warehouse_build(spark, medium_dir)
    pred = E.freight_value_model(spark, medium_dir)
    truth = b.table("item_sale_fact").select("order_id", "order_item_id",
                                             F.col("freight_value").cast("double").alias("y"))
    j = pred.join(truth, ["order_id", "order_item_id"])
    assert j.count() == pred.count()
    mean = j.agg(F.avg("y")).first()[0]
    sse, sst = j.agg(F.sum((F.col("y") - F.col("predicted_freight")) ** 2),
                     F.sum((F.col("y") - mean) ** 2)).first()
    assert 1 - sse / sst >= 0.75
