"""Learn review sentiment bands from text, with star ratings as labels.

A Spark ML pipeline: lower-cased word tokens, hashed term frequencies, IDF weighting and a multinomial logistic regression. Training
and scoring are distributed; features are hashed, so no vocabulary is
collected on the driver. Classes are weighted by inverse frequency so the
rarer neutral and negative bands are not drowned by positive reviews.

Rows are held out by a rule on the review key (``review_time`` in epoch
milliseconds divisible by 5), so the split does not depend on row order or
partitioning, and the model never sees held-out rows.
"""

from __future__ import annotations

from pyspark.ml import Pipeline, PipelineModel
from pyspark.ml.classification import LogisticRegression
from pyspark.ml.feature import IDF, HashingTF, RegexTokenizer
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from revlake.functions.cleaning import clean_review_rating, clean_text

BANDS = ["negative", "neutral", "positive"]
KEY = ["user_id", "asin", "review_time"]
# Hold out rows whose review time in epoch milliseconds is divisible by this.
HOLDOUT_MODULUS = 5
# Width of the hashed feature space.
HASH_FEATURES = 1 << 18
# L2 penalty of the logistic regression.
REGULARIZATION = 0.05


def labelled_reviews(raw: DataFrame) -> DataFrame:
    """Reviews with text and a valid rating, their band, label and split."""
    rows = raw.select(*KEY, clean_text("text").alias("text"), clean_review_rating("rating").alias("stars"))
    stars = F.col("stars")
    band = F.when(stars >= 4, "positive").when(stars == 3, "neutral").otherwise("negative")
    rows = rows.filter(F.col("text").isNotNull() & F.col("stars").isNotNull())
    label = F.when(band == "negative", 0.0).when(band == "neutral", 1.0).otherwise(2.0)
    return rows.select(
        *KEY, "text", band.alias("band"), label.alias("label"),
        ((F.unix_millis("review_time") % HOLDOUT_MODULUS) == 0).alias("holdout"),
    )


def class_weights(train: DataFrame) -> DataFrame:
    """Attach a weight per row: total / (classes * rows of its class)."""
    counts = train.groupBy("label").agg(F.count("*").alias("_n"))
    total = train.agg(F.count("*")).scalar()
    weights = counts.select("label", (total / (F.lit(len(BANDS)) * F.col("_n"))).alias("weight"))
    # At most three rows: one weight per class.
    return train.join(F.broadcast(weights), "label")


def sentiment_pipeline() -> Pipeline:
    return Pipeline(stages=[
        RegexTokenizer(inputCol="text", outputCol="tokens", pattern=r"[^\p{L}\p{N}'-]+", toLowercase=True),
        HashingTF(inputCol="tokens", outputCol="tf", numFeatures=HASH_FEATURES),
        IDF(inputCol="tf", outputCol="features"),
        LogisticRegression(featuresCol="features", labelCol="label", weightCol="weight",
                           family="multinomial", maxIter=100, regParam=REGULARIZATION),
    ])


def train(labelled: DataFrame) -> PipelineModel:
    return sentiment_pipeline().fit(class_weights(labelled.filter(~F.col("holdout"))))


def predict(model: PipelineModel, labelled: DataFrame) -> DataFrame:
    """Held-out rows with their predicted band."""
    scored = model.transform(labelled.filter(F.col("holdout")).withColumn("weight", F.lit(1.0)))
    names = F.array(*[F.lit(b) for b in BANDS])
    return scored.select(*KEY, "band", names[F.col("prediction").cast("int")].alias("predicted_band"))


def holdout_metrics(predictions: DataFrame) -> DataFrame:
    """Accuracy and per-band recall over held-out rows."""
    correct = F.col("band") == F.col("predicted_band")
    overall = predictions.agg(F.avg(correct.cast("double")).alias("value")).select(
        F.lit("accuracy").alias("metric"), "value")
    recall = predictions.groupBy("band").agg(F.avg(correct.cast("double")).alias("value")).select(
        F.concat(F.lit("recall_"), F.col("band")).alias("metric"), "value")
    return overall.unionByName(recall)


def per_key(predictions: DataFrame) -> DataFrame:
    """One prediction per review key (repeated rows of a key agree)."""
    return predictions.groupBy(*KEY).agg(F.min("predicted_band").alias("predicted_band"))
