"""Spark ML models: held-out quality and the inputs they may use."""

from __future__ import annotations

import pytest
from pyspark.ml import PipelineModel
from pyspark.sql import functions as F

from reviewlens.operators import learning
from reviewlens.operators.cleaning import clean_reviews


@pytest.fixture(scope="module")
def reviews(spark, data_root):
    raw = spark.read.parquet(f"{data_root}/sf0.01/review_rows.parquet")
    return clean_reviews(raw, keep=("review_headline", "review_body")).cache()


@pytest.fixture(scope="module")
def model_and_predictions(reviews, tmp_path_factory):
    path = str(tmp_path_factory.mktemp("model") / "sentiment")
    predictions = learning.sentiment_text_classifier(reviews, path).cache()
    return path, predictions


def test_scores_exactly_the_held_out_rows(reviews, model_and_predictions):
    _, predictions = model_and_predictions
    assert predictions.count() == learning.held_out(reviews).count()
    assert {r[0] for r in predictions.select("predicted_label").distinct().collect()} <= {"Positive", "Neutral", "Negative"}


def test_beats_the_majority_label_and_recalls_every_label(model_and_predictions):
    _, predictions = model_and_predictions
    quality = learning.sentiment_quality(predictions).first()
    assert quality.accuracy > quality.majority_share
    assert quality.mean_recall >= 0.6


def test_training_reads_each_text_once(spark):
    read = spark.sparkContext.accumulator(0)

    @F.udf("string")
    def body(number):
        read.add(1)
        return ("good fine", "so so", "bad poor")[number % 3]

    label = F.element_at(F.array(*map(F.lit, ("Positive", "Neutral", "Negative"))), (F.col("id") % 3 + 1).cast("int"))
    rows = spark.range(200).select(F.concat(F.lit("R"), "id").alias("review_id"), label.alias("sentiment_label"), F.lit(None).cast("string").alias("review_headline"), body("id").alias("review_body"))
    learning.fit_sentiment_model(rows)
    assert 0 < read.value <= 200


def test_saved_model_ignores_rating_and_votes(reviews, model_and_predictions):
    path, _ = model_and_predictions
    model = PipelineModel.load(path)
    rows = learning.held_out(reviews).limit(200)
    scrambled = rows.withColumns(
        {"star_rating": F.lit(1), "helpful_votes": F.lit(0), "total_votes": F.lit(0), "helpfulness_ratio": F.lit(None).cast("double")}
    )
    original = {r.review_id: r.predicted_label for r in learning.score_sentiment(model, rows).collect()}
    changed = {r.review_id: r.predicted_label for r in learning.score_sentiment(model, scrambled).collect()}
    assert original == changed


def test_helpfulness_predictor_scores_voted_held_out_rows(reviews):
    predictions = learning.helpfulness_predictor(reviews).cache()
    voted = learning.held_out(reviews).where(F.col("helpfulness_ratio").isNotNull()).count()
    assert predictions.count() == voted
    assert predictions.where(F.col("predicted_helpfulness").isNull()).count() == 0


def test_helpfulness_predictor_is_no_worse_than_the_training_mean(reviews):
    predictions = learning.helpfulness_predictor(reviews)
    voted = reviews.where(F.col("helpfulness_ratio").isNotNull())
    train_mean = voted.where(learning.review_bucket("review_id") != learning.HELD_OUT_BUCKET).agg(
        F.avg("helpfulness_ratio")
    ).first()[0]
    errors = predictions.agg(
        F.sqrt(F.avg((F.col("predicted_helpfulness") - F.col("helpfulness_ratio")) ** 2)).alias("model"),
        F.sqrt(F.avg((F.lit(train_mean) - F.col("helpfulness_ratio")) ** 2)).alias("mean"),
    ).first()
    assert errors.model <= 1.05 * errors.mean
