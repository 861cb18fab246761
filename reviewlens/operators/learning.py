"""Models learned from the review table with Spark ML.

Both models hold out the reviews of hash bucket 0 (the one-in-seven
sample) and train on the other six buckets, so the split is reproducible
and independent of partitioning. Training runs distributed: tokenizing,
hashing term frequencies and the optimiser's gradient passes are Spark
jobs over the training rows; the fitted pipeline is saved so later rows
can be scored without refitting.
"""

from __future__ import annotations

from pyspark.ml import Pipeline, PipelineModel
from pyspark.ml.classification import LogisticRegression
from pyspark.ml.feature import IDF, HashingTF, RegexTokenizer, StandardScaler, VectorAssembler
from pyspark.ml.regression import LinearRegression
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from reviewlens.functions.hashing import review_bucket
from reviewlens.operators.breakdowns import word_count
from reviewlens.plans.workspace import written
from reviewlens.schema import SENTIMENT_LABELS

HELD_OUT_BUCKET = 0


def _label_index(label: Column) -> Column:
    index = F.lit(None).cast("double")
    for i, name in reversed(list(enumerate(SENTIMENT_LABELS))):
        index = F.when(label == name, F.lit(float(i))).otherwise(index)
    return index


def _label_name(index: Column) -> Column:
    return F.element_at(F.array(*[F.lit(n) for n in SENTIMENT_LABELS]), index.cast("int") + 1)


def review_text(reviews_with_text: DataFrame) -> DataFrame:
    """Headline and body joined into one text column (nulls as empty text)."""
    return reviews_with_text.withColumn(
        "text",
        F.concat_ws(" ", F.coalesce("review_headline", F.lit("")), F.coalesce("review_body", F.lit(""))),
    )


def sentiment_pipeline(num_features: int = 1 << 16) -> Pipeline:
    """Word tokens, hashed TF-IDF, class-weighted multinomial logistic regression.

    Class weights balance the labels, so the rarer Neutral and Negative
    reviews are recalled as well as the common Positive ones.
    """
    tokens = RegexTokenizer(inputCol="text", outputCol="words", pattern=r"[^\p{L}\p{N}']+", toLowercase=True)
    tf = HashingTF(inputCol="words", outputCol="tf", numFeatures=num_features)
    idf = IDF(inputCol="tf", outputCol="features", minDocFreq=2)
    model = LogisticRegression(
        featuresCol="features", labelCol="label", weightCol="weight", family="multinomial",
        maxIter=30, regParam=0.02, elasticNetParam=0.0,
    )
    return Pipeline(stages=[tokens, tf, idf, model])


def _class_weights(train: DataFrame) -> DataFrame:
    """Balancing weight per label: rows / (labels * rows of the label)."""
    counts = train.groupBy("label").agg(F.count(F.lit(1)).alias("n"))
    total = F.sum("n").over(Window.partitionBy())
    return counts.select("label", (total / (F.lit(float(len(SENTIMENT_LABELS))) * F.col("n"))).alias("weight"))


def spread_for_training(df: DataFrame) -> DataFrame:
    """``df`` over at least as many partitions as the session runs tasks at once.

    Training passes over its input once per iteration, so an input read as
    a few large splits is spread over every core first; an input that
    already has enough partitions is left as it is.
    """
    parallelism = df.sparkSession.sparkContext.defaultParallelism
    return df.repartition(parallelism) if df.rdd.getNumPartitions() < parallelism else df


def fit_sentiment_model(reviews_with_text: DataFrame, model_path: str | None = None) -> PipelineModel:
    """Fit the text classifier on rows outside the held-out bucket; save it if a path is given.

    Texts are read and split into words once; all training passes run over the stored term counts.
    """
    data = review_text(reviews_with_text).withColumn("label", _label_index(F.col("sentiment_label")))
    train = spread_for_training(data.where(review_bucket("review_id") != HELD_OUT_BUCKET).select("label", "text"))
    tokens, tf, *learned = sentiment_pipeline().getStages()
    counted = spread_for_training(written(tf.transform(tokens.transform(train)).select("label", "tf"), "term-counts"))
    fitted = Pipeline(stages=learned).fit(counted.join(F.broadcast(_class_weights(counted)), "label"))
    model = PipelineModel([tokens, tf, *fitted.stages])
    if model_path:
        model.write().overwrite().save(model_path)
    return model


def score_sentiment(model: PipelineModel, reviews_with_text: DataFrame) -> DataFrame:
    """review_id, true sentiment_label and predicted_label for every row given."""
    scored = model.transform(review_text(reviews_with_text).withColumn("label", F.lit(0.0)).withColumn("weight", F.lit(1.0)))
    return scored.select("review_id", "sentiment_label", _label_name(F.col("prediction")).alias("predicted_label"))


def held_out(reviews: DataFrame) -> DataFrame:
    """The held-out rows: hash bucket 0."""
    return reviews.where(review_bucket("review_id") == HELD_OUT_BUCKET)


def sentiment_text_classifier(reviews_with_text: DataFrame, model_path: str | None = None) -> DataFrame:
    """Train on six buckets, keep the model, score the held-out bucket."""
    model = fit_sentiment_model(reviews_with_text, model_path)
    if model_path:
        model = PipelineModel.load(model_path)
    return score_sentiment(model, held_out(reviews_with_text))


def sentiment_quality(predictions: DataFrame) -> DataFrame:
    """Accuracy, majority-label share and mean per-label recall of predictions."""
    per_label = predictions.groupBy("sentiment_label").agg(
        F.count(F.lit(1)).alias("n"), F.count_if(F.col("predicted_label") == F.col("sentiment_label")).alias("hits")
    )
    return per_label.agg(
        (F.sum("hits") / F.sum("n")).alias("accuracy"),
        (F.max("n") / F.sum("n")).alias("majority_share"),
        F.avg(F.col("hits") / F.col("n")).alias("mean_recall"),
    )


def helpfulness_features(reviews_with_body: DataFrame) -> DataFrame:
    """Length in words, age in days before the latest review, rating, verified flag."""
    latest = reviews_with_body.select(F.max("review_date")).scalar()
    return reviews_with_body.select(
        "review_id",
        "helpfulness_ratio",
        word_count(F.col("review_body")).cast("double").alias("words"),
        F.datediff(latest, F.col("review_date")).cast("double").alias("age_days"),
        F.col("star_rating").cast("double").alias("rating"),
        (F.col("verified_purchase") == "Y").cast("double").alias("verified"),
    ).fillna({"verified": 0.0})


def helpfulness_predictor(reviews_with_body: DataFrame, model_path: str | None = None) -> DataFrame:
    """Regularised linear regression of the helpfulness ratio of voted reviews.

    Trains on voted rows outside the held-out bucket and returns the voted
    held-out rows with review_id, helpfulness_ratio and
    predicted_helpfulness.
    """
    voted = helpfulness_features(reviews_with_body).where(F.col("helpfulness_ratio").isNotNull())
    assembler = VectorAssembler(inputCols=["words", "age_days", "rating", "verified"], outputCol="raw_features")
    scaler = StandardScaler(inputCol="raw_features", outputCol="features", withMean=True, withStd=True)
    regression = LinearRegression(
        featuresCol="features", labelCol="helpfulness_ratio", regParam=0.01, elasticNetParam=0.5, maxIter=50
    )
    model = Pipeline(stages=[assembler, scaler, regression]).fit(
        spread_for_training(voted.where(review_bucket("review_id") != HELD_OUT_BUCKET))
    )
    if model_path:
        model.write().overwrite().save(model_path)
        model = PipelineModel.load(model_path)
    scored = model.transform(held_out(voted))
    return scored.select("review_id", "helpfulness_ratio", F.col("prediction").alias("predicted_helpfulness"))
