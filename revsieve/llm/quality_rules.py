"""Rule-based quality filter whose cut-offs keep a stated risk of rejecting good documents.

Fixed rules come first: too few words, or too much repetition. Then come three
rates of a text (symbols a word, repeated lines a line, characters a word), each
with a cut-off above which a document is rejected. Labelled documents choose the
cut-offs, separately for short, medium and long texts.

For each rate and stratum, cut-offs are tested from the loosest to the tightest.
One is certified while the exact binomial (Clopper-Pearson) upper bound on its
share of rejected good documents stays within the accepted risk; testing stops
at the first that fails, so the order needs no correction. The accepted risk of a
stratum is divided among its rates, so that together they keep it, and the
doubt among all rates and strata (Bonferroni). Of the certified
cut-offs, the one with the best balance of rejected poor and good documents is
used; with too few labels to certify any, that rate rejects nothing.
"""

from __future__ import annotations

import math
from functools import partial, reduce

import numpy as np
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from revsieve.llm.words import NEWLINE, Block, map_texts, mix

SYMBOLS = b"#*$%&|<>"
_IS_SYMBOL = np.isin(np.arange(256), list(SYMBOLS))
COUNTS = "n_words long, word_chars long, n_symbols long, n_dup_lines long, n_repeat_words long, n_lines long"
MIN_WORDS = 50
MAX_REPEAT_PERCENT = 50
#: Texts are short below the first number of words and long from the second.
LENGTH_STEPS = (200, 1000)
#: Cut-offs of each rate, loosest first.
CUTOFFS = {
    "symbols_per_word": [round(2 - 0.05 * i, 2) for i in range(40)],
    "repeated_line_share": [round(0.95 - 0.05 * i, 2) for i in range(18)],
    "chars_per_word": [round(20 - 0.5 * i, 1) for i in range(27)],
}
#: A cut-off is worth a rejected good document if it rejects at least so many poor ones.
POOR_PER_GOOD = 20


def text_counts(block: Block) -> list[np.ndarray]:
    """Words, characters in words, symbols, repeated lines, words in repeated runs of three, and lines with a word."""
    data, bounds, n = block.data, block.bounds, len(block)
    n_words = np.diff(block.first_word)
    letters = block.per_text(~block.space & ((data & 0xC0) != 0x80))
    symbols = block.per_text(_IS_SYMBOL[data])

    line_ends = np.flatnonzero(data == NEWLINE)
    line_starts = np.concatenate(([0], line_ends[:-1] + 1))
    filled = np.diff(np.searchsorted(block.word_starts, np.append(line_starts, len(data)))) > 0
    line_starts, line_ends = line_starts[filled], line_ends[filled]
    line_text = np.searchsorted(bounds, line_starts, "right") - 1
    lines = np.bincount(line_text, minlength=n)
    keys = block.span_hash(line_starts, line_ends) + mix(line_text.astype(np.uint64) + np.uint64(1))
    first = np.unique(keys, return_index=True)[1]
    repeated_lines = lines - np.bincount(line_text[first], minlength=n)

    words, of_text = block.word_hash, block.word_text
    repeated = np.zeros(len(words), bool)
    if len(words) > 2:
        whole = of_text[2:] == of_text[:-2]
        at = np.flatnonzero(whole)
        runs = words[at] * np.uint64(3) + mix(words[at + 1] + np.uint64(5)) + mix(words[at + 2] * np.uint64(7))
        runs = mix(runs) + mix(of_text[at].astype(np.uint64) + np.uint64(1))
        inverse, counts = np.unique(runs, return_inverse=True, return_counts=True)[1:]
        again = at[counts[inverse] > 1]
        for j in range(3):
            repeated[again + j] = True
    repeat_words = np.bincount(of_text[repeated], minlength=n)
    return [n_words, letters, symbols, repeated_lines, repeat_words, lines]


def base_failed() -> Column:
    return (F.col("n_words") < MIN_WORDS) | (100 * F.col("n_repeat_words") > MAX_REPEAT_PERCENT * F.col("n_words"))


def _stratum() -> Column:
    short, long = LENGTH_STEPS
    return F.when(F.col("n_words") < short, 0).when(F.col("n_words") < long, 1).otherwise(2)


def _rates() -> dict[str, Column]:
    words, lines = F.greatest("n_words", F.lit(1)), F.greatest("n_lines", F.lit(1))
    return {
        "symbols_per_word": F.col("n_symbols") / words,
        "repeated_line_share": F.col("n_dup_lines") / lines,
        "chars_per_word": F.col("word_chars") / words,
    }


def risk_bound(rejected: int, total: int, doubt: float) -> float:
    """Exact upper bound on a share, of which the truth is above with probability ``doubt`` at most.

    The chance of at most ``rejected`` cases is summed from its largest term
    down to terms too small to count, whose number grows with the root of
    ``rejected``.
    """
    if rejected >= total:
        return 1.0
    low, high = rejected / total, 1.0
    largest = math.lgamma(total + 1) - math.lgamma(rejected + 1) - math.lgamma(total - rejected + 1)
    k = np.arange(rejected, max(0, rejected - 10 * math.isqrt(rejected) - 50), -1)
    steps = np.log(k) - np.log(total - k + 1)
    for _ in range(50):
        p = (low + high) / 2
        odds = math.log1p(-p) - math.log(p)
        first = largest + rejected * math.log(p) + (total - rejected) * math.log1p(-p)
        chance = math.exp(first) * (1 + np.exp(np.cumsum(steps + odds)).sum())
        low, high = (p, high) if chance > doubt else (low, p)
    return high


def certified_cutoff(
    cutoffs: list[float], good: list[int], poor: list[int], total_good: int, risk: float, doubt: float
) -> float | None:
    """The best certified cut-off; ``good`` and ``poor`` count the labelled documents that each one rejects."""
    best, best_gain = None, 0
    for cutoff, g, p in zip(cutoffs, good, poor):
        if not total_good or g / total_good > risk or risk_bound(g, total_good, doubt) > risk:
            break
        if p - POOR_PER_GOOD * g > best_gain:
            best, best_gain = cutoff, p - POOR_PER_GOOD * g
    return best


def fit_cutoffs(
    df: DataFrame, labels: DataFrame, risk: float = 0.02, doubt: float = 0.05, text: str = "text", key: str = "doc_id"
) -> dict[tuple[str, int], float]:
    """Cut-offs by rate and stratum from all labelled documents (``quality`` 1 good, 0 poor; others are ignored).

    Except with probability ``doubt``, the cut-offs of each stratum together
    reject at most the share ``risk`` of its good documents.
    """
    marks = labels.filter("quality in (0, 1)").select(F.col(key).alias("label_key"), "quality")
    counts = map_texts(df, text, [key], COUNTS, text_counts, fold_case=False)
    known = counts.filter(~base_failed()).join(marks, F.col(key) == F.col("label_key"))
    steps = [
        F.sum((rate > cutoff).cast("long")).alias(f"{name}_{i}")
        for name, rate in _rates().items()
        for i, cutoff in enumerate(CUTOFFS[name])
    ]
    rows = known.groupBy(_stratum().alias("stratum"), "quality").agg(F.count("*").alias("n"), *steps).collect()
    by = {(r["stratum"], r["quality"]): r for r in rows}
    share = doubt / (len(CUTOFFS) * (len(LENGTH_STEPS) + 1))
    chosen = {}
    for stratum in range(len(LENGTH_STEPS) + 1):
        good, poor = by.get((stratum, 1)), by.get((stratum, 0))
        if good and poor:
            for name, cutoffs in CUTOFFS.items():
                rejected = [[r[f"{name}_{i}"] for i in range(len(cutoffs))] for r in (good, poor)]
                cutoff = certified_cutoff(cutoffs, *rejected, good["n"], risk / len(CUTOFFS), share)
                if cutoff is not None:
                    chosen[name, stratum] = cutoff
    return chosen


def _passes(cutoffs: dict[tuple[str, int], float]) -> Column:
    rates = _rates()
    above = [(_stratum() == stratum) & (rates[name] > cutoff) for (name, stratum), cutoff in cutoffs.items()]
    return ~reduce(Column.__or__, above, base_failed())


def judge_documents(
    df: DataFrame, labels: DataFrame, keep: list[str] | None = None, text: str = "text", key: str = "doc_id"
) -> DataFrame:
    """The ``keep`` columns (the key unless named), the counts, ``base_failed`` and ``kept`` for every row.

    NULL and empty texts have no words and fail. Repeated rows are judged alike,
    rows with a NULL key too; an empty table gives no rows.
    """
    cutoffs = fit_cutoffs(df, labels, text=text, key=key)
    counted = map_texts(df, text, keep or [key], COUNTS, text_counts, fold_case=False)
    return counted.withColumn("base_failed", base_failed()).withColumn("kept", _passes(cutoffs))
