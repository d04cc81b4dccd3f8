"""Identifies the language of whole texts with averaged subword embeddings, and rejects doubtful ones."""

from __future__ import annotations

from functools import partial

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from revsieve.llm.subword import class_sample, fit_classifier
from revsieve.llm.words import Block, map_texts

UNKNOWN = "und"
#: Share of rightly identified texts that the rejection may cost.
MAX_LOST = 0.001
_ASCII_LETTER = np.zeros(256, bool)
_ASCII_LETTER[65:91] = _ASCII_LETTER[97:123] = True


def _has_letter(block: Block) -> np.ndarray:
    found = block.per_text(_ASCII_LETTER[block.data]) > 0
    for i in np.flatnonzero(~found).tolist():
        text = block.data[block.bounds[i] : block.bounds[i + 1]].tobytes().decode("utf-8", "replace")
        found[i] = any(map(str.isalpha, text))
    return found


def least_score(answers: DataFrame, language: str) -> float:
    """Scores below this are rejected; nearly all right answers among the labelled texts reach it."""
    right = answers.filter(F.col(language) == F.col("lang_pred"))
    return right.agg(F.percentile_approx("score", MAX_LOST, 100_000)).first()[0] or 0.0


def identify_language(
    df: DataFrame,
    examples: DataFrame,
    keep: list[str] | None = None,
    per_language: int = 500,
    text: str = "text",
    key: str = "doc_id",
    language: str = "lang",
) -> DataFrame:
    """The ``keep`` columns (the key unless named), ``lang_pred``, ``score`` and ``rejected`` for every row.

    ``examples`` gives labelled texts, of which about ``per_language`` each are
    learned from; the scores of all of them tell which answers are rejected. NULL texts and texts without a letter are ``und`` with score 0
    and rejected; so is every text if there are no examples. Repeated rows and
    rows with a NULL key are treated like any other.
    """
    model = fit_classifier(class_sample(examples, key, language, per_language), text, language, mark_repeats=False)

    def predict(block: Block, least: float) -> list[np.ndarray | pa.Array]:
        known = _has_letter(block) if model else np.zeros(len(block), bool)
        chance = model.probabilities(block) if model else np.zeros((len(block), 1))
        names = np.array([*(model.classes if model else []), UNKNOWN], object)
        best = np.where(known, chance.argmax(axis=1), len(names) - 1)
        score = np.where(known, chance.max(axis=1), 0.0)
        return [pa.array(names[best], pa.string()), score, ~known | (score < least)]

    added = "lang_pred string, score double, rejected boolean"
    labelled = examples.filter(F.col(language).isNotNull()).select(F.col(language).alias("label"), F.col(text).alias("text"))
    least = least_score(map_texts(labelled, "text", ["label"], added, partial(predict, least=0.0)), "label") if model else 0.0
    return map_texts(df, text, keep or [key], added, partial(predict, least=least))

