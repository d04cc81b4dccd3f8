"""A text classifier for the rating-derived sentiment, trained with Spark ML.

Features are hashed term frequencies of the cleaned review words (plus word
pairs), weighted by inverse document frequency; the model is multinomial
naive Bayes (one aggregation pass over the data) or, on request, a
multinomial logistic regression.  Everything is fitted on the training split only, so no
held-out label or document statistic reaches the model.  Training is
distributed (tree-aggregated gradients); scoring is a per-row map.
"""

from __future__ import annotations

from pyspark.ml import Pipeline, PipelineModel
from pyspark.ml.classification import LogisticRegression, NaiveBayes
from pyspark.ml.feature import HashingTF, IDF, IndexToString, NGram, RegexTokenizer, StringIndexer
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from revsieve.functions.text import WHITESPACE_CLASS

HELD_OUT_DIGITS = "0123"


def held_out(review_id: Column | str = "review_id") -> Column:
    """Reviews whose id ends in 0-3 are held out for scoring."""
    c = F.col(review_id) if isinstance(review_id, str) else review_id
    return c.rlike("[" + HELD_OUT_DIGITS + "]$")


def sentiment_pipeline(num_features: int = 1 << 15, reg: float = 0.02, model: str = "bayes", min_doc_freq: int = 0) -> Pipeline:
    """``bayes`` (multinomial naive Bayes, one aggregation pass) or ``logistic``.

    Terms in fewer than ``min_doc_freq`` reviews are ignored; by default none are.
    """
    if model == "bayes":
        head = NaiveBayes(modelType="multinomial", smoothing=1.0)
    elif model == "logistic":
        head = LogisticRegression(family="multinomial", regParam=reg, elasticNetParam=0.0, maxIter=100)
    else:
        raise ValueError(f"unknown model {model!r}")
    return Pipeline(
        stages=[
            StringIndexer(inputCol="sentiment", outputCol="label", handleInvalid="skip"),
            RegexTokenizer(inputCol="review_content", outputCol="words", pattern="[" + WHITESPACE_CLASS + "]+", toLowercase=True),
            NGram(n=2, inputCol="words", outputCol="pairs"),
            HashingTF(inputCol="words", outputCol="tf_words", numFeatures=num_features),
            HashingTF(inputCol="pairs", outputCol="tf_pairs", numFeatures=num_features),
            _Concat(),
            IDF(inputCol="tf", outputCol="features", minDocFreq=min_doc_freq),
            head,
        ]
    )


def _Concat():
    from pyspark.ml.feature import VectorAssembler

    return VectorAssembler(inputCols=["tf_words", "tf_pairs"], outputCol="tf")


def train(train_rows: DataFrame, **kw) -> PipelineModel:
    """Fit on rows with ``review_content`` and ``sentiment``; their words are counted once for all fits."""
    rows = train_rows.where(F.col("review_content").isNotNull())
    *counting, idf, head = sentiment_pipeline(**kw).getStages()
    terms = Pipeline(stages=counting).fit(rows)
    counted = terms.transform(rows).select("label", "tf").persist()
    try:
        weights = idf.fit(counted)
        model = head.fit(weights.transform(counted))
    finally:
        counted.unpersist()
    return PipelineModel([*terms.stages, weights, model])


def predict(model: PipelineModel, rows: DataFrame) -> DataFrame:
    """Add ``predicted`` (a sentiment name) to rows with ``review_content``."""
    labels = model.stages[0].labels
    scored = model.transform(rows.withColumn("sentiment", F.coalesce("sentiment", F.lit(labels[0]))))
    back = IndexToString(inputCol="prediction", outputCol="predicted", labels=labels)
    return back.transform(scored)


def train_and_score(curated: DataFrame, model: str = "bayes") -> DataFrame:
    """Train on non-held-out reviews, return ``review_id, sentiment, predicted`` for held-out ones."""
    data = curated.select("review_id", "review_content", "sentiment").where(F.col("review_id").isNotNull())
    fitted = train(data.where(~held_out("review_id")), model=model)
    test = data.where(held_out("review_id"))
    scored = predict(fitted, test.withColumnRenamed("sentiment", "true_sentiment").withColumn("sentiment", F.lit(None).cast("string")))
    return scored.select("review_id", F.col("true_sentiment").alias("sentiment"), "predicted")
