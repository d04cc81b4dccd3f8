from revsieve.models.sentiment import held_out, predict, train
from revsieve.plans import pipeline_queries as PQ


def test_held_out_accuracy_beats_majority(spark, sf001):
    scored = PQ.sentiment_text_classifier(spark, sf001).toPandas()
    curated = PQ.upsert_curated_reviews(spark, sf001)
    held = curated.where(held_out("review_id")).select("review_id", "sentiment").toPandas()
    assert sorted(scored.review_id) == sorted(held.review_id)
    assert set(scored.predicted) <= {"positive", "neutral", "negative"}
    accuracy = (scored.sentiment == scored.predicted).mean()
    assert accuracy >= scored.sentiment.value_counts(normalize=True).max() + 0.02
    for label, n in scored.sentiment.value_counts().items():
        if n >= 100:
            assert ((scored.sentiment == label) & (scored.predicted == label)).any()


def test_held_out_rule(spark):
    df = spark.createDataFrame([("R10",), ("R13",), ("R14",), ("R9",), (None,)], "review_id string")
    assert [r[0] for r in df.select(held_out("review_id")).collect()] == [True, True, False, False, None]


def test_words_are_counted_once_for_all_fits(spark):
    read = spark.sparkContext.accumulator(0)

    def counted(batches):
        for batch in batches:
            read.add(batch.num_rows)
            yield batch

    # Reviews made up for the test.
    rows = spark.createDataFrame([("good sound", "positive"), ("bad fit", "negative")] * 20, "review_content string, sentiment string")
    model = train(rows.mapInArrow(counted, rows.schema))
    # Once for the labels, once for the words.
    assert read.value == 80
    assert {(r.sentiment, r.predicted) for r in predict(model, rows).collect()} == {("positive", "positive"), ("negative", "negative")}
