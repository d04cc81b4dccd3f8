from collections import Counter

from corpus_pipeline import one_of_each_group


def test_one_row_of_each_group_stays(spark):
    # Made-up rows: a table loaded twice, copies without a key, and texts that stand alone.
    rows = [(1, "a b c d e f g"), (2, "h i j k l m n"), (None, "o p q r s t u"), (None, "o p q r s t u"), (3, None), (None, "v w")]
    df = spark.createDataFrame([*rows, *rows[:2], (4, "a b c d e f g")], "doc_id long, text string")
    kept = one_of_each_group(spark, df, "").collect()
    assert Counter(r.text for r in kept) == Counter({r[1] for r in rows})
