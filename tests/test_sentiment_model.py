"""The sentiment model meets its quality bar on held-out reviews."""

import os

from pyspark.sql import functions as F

from revlake.operators import sentiment_model
from revlake.plans.inputs import DailyInputs
from tests.conftest import data_root


def test_holdout_quality(spark):
    folder = os.path.join(data_root(), "sf0.01")
    labelled = sentiment_model.labelled_reviews(DailyInputs(spark, folder).latest_raw_reviews).cache()
    model = sentiment_model.train(labelled)
    predictions = sentiment_model.predict(model, labelled)
    metrics = {r.metric: r.value for r in sentiment_model.holdout_metrics(predictions).collect()}
    assert metrics["accuracy"] >= 0.80
    for band in sentiment_model.BANDS:
        assert metrics[f"recall_{band}"] >= 0.60
    assert predictions.count() == labelled.filter(F.col("holdout")).count()


def test_holdout_rule_is_independent_of_partitioning(spark):
    folder = os.path.join(data_root(), "sf0.001")
    raw = DailyInputs(spark, folder).latest_raw_reviews
    a = sentiment_model.labelled_reviews(raw).filter("holdout").select("user_id", "asin", "review_time")
    b = sentiment_model.labelled_reviews(raw.repartition(7)).filter("holdout").select(
        "user_id", "asin", "review_time")
    assert a.exceptAll(b).count() == 0 and b.exceptAll(a).count() == 0
