"""Scores the quality of whole texts with averaged subword embeddings learned from labels."""

from __future__ import annotations

import numpy as np
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from revsieve.llm.subword import class_sample, fit_classifier
from revsieve.llm.words import Block, map_texts

GOOD_FROM = 0.7


def score_quality(
    df: DataFrame,
    labels: DataFrame,
    keep: list[str] | None = None,
    per_class: int = 1200,
    text: str = "text",
    key: str = "doc_id",
) -> DataFrame:
    """The ``keep`` columns (the key unless named), ``score`` and ``predicted`` for every row.

    ``labels`` marks documents with ``quality`` 1 or 0; about ``per_class`` of
    each are learned from. NULL and empty texts get the score of a text without
    features. Without labels every score is 0.5. Repeated rows score alike.
    """
    marks = labels.filter("quality in (0, 1)").select(F.col(key).alias("label_key"), "quality")
    sample = F.broadcast(class_sample(marks, "label_key", "quality", per_class))
    texts = df.select(key, text).join(sample, F.col(key) == F.col("label_key"))
    model = fit_classifier(texts, text, "quality", mark_repeats=True)

    def score(block: Block) -> list[np.ndarray]:
        if model is None or len(model.classes) < 2:
            chance = np.full(len(block), float(model.classes[0]) if model else 0.5)
        else:
            chance = model.probabilities(block)[:, 1]
        return [chance, (chance >= GOOD_FROM).astype(np.int32)]

    return map_texts(df, text, keep or [key], "score double, predicted int", score)
