"""Quality rules on how much of a text repeats itself.

Rolling hashes of word runs of several lengths show which runs occur twice or more in a
text; the rules bound the share of its characters inside such runs and inside repeated
lines. All counts cover the whole text.
"""

from __future__ import annotations

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from claimscope.llm.words import gram_hashes, span_hashes, text_chunks, word_bounds
from claimscope.sources.tables import read_table

SYMBOLS = b"#*$%&|<>"
LEAST_WORDS = 10
#: Most words, in percent, that may lie in repeated runs of five words.
MOST_REPEATED_PERCENT = 20
#: Largest share of characters inside repeated runs of so many words.
MOST_IN_RUNS = {5: 0.25, 7: 0.22, 10: 0.20}
MOST_IN_LINES = 0.30

COUNTS = ("n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words")
TYPE = ", ".join(f"{c} long" for c in COUNTS) + ", most_run_share double, line_share double, repetitive boolean"

_IS_SYMBOL = np.zeros(256, bool)
_IS_SYMBOL[list(SYMBOLS)] = True


def in_repeated_runs(hashes: np.ndarray, size: int) -> np.ndarray:
    """Which words lie in a run of ``size`` words that the text has twice or more."""
    inside = np.zeros(len(hashes), bool)
    runs = gram_hashes(hashes, size)
    if len(runs):
        order = np.argsort(runs)
        same = runs[order[1:]] == runs[order[:-1]]
        starts = np.concatenate([order[1:][same], order[:-1][same]])
        for step in range(size if len(starts) else 0):
            inside[starts + step] = True
    return inside


def measured(texts: pa.Array) -> pa.Array:
    """The counts and shares of each text; a null text has no words."""
    rows = []
    for data, offsets in text_chunks(texts):
        starts, ends, first = word_bounds(data, offsets)
        hashes = span_hashes(data, starts, ends)
        characters = np.concatenate([[0], np.cumsum((data & 0xC0) != 0x80)])
        lengths = characters[ends] - characters[starts]
        symbols = np.concatenate([[0], np.cumsum(_IS_SYMBOL[data])])[offsets]
        breaks = np.flatnonzero(data == 0x0A)
        line_starts = np.sort(np.concatenate([offsets[:-1], breaks + 1]))
        line_ends = np.sort(np.concatenate([offsets[1:], breaks]))
        worded = np.searchsorted(starts, line_ends) > np.searchsorted(starts, line_starts)
        lines = span_hashes(data, line_starts, line_ends)
        line_chars = characters[line_ends] - characters[line_starts]
        first_line = np.arange(len(offsets)) + np.searchsorted(breaks, offsets)
        for row in range(len(offsets) - 1):
            own, size = hashes[first[row]:first[row + 1]], lengths[first[row]:first[row + 1]]
            total = int(size.sum())
            at = slice(first_line[row], first_line[row + 1])
            has_word = worded[at]
            _, once = np.unique(lines[at][has_word], return_index=True)
            again = np.ones(int(has_word.sum()), bool)
            again[once] = False
            in_lines = line_chars[at][has_word]
            line_share = float(in_lines[again].sum() / max(1, in_lines.sum()))
            inside = {n: in_repeated_runs(own, n) for n in MOST_IN_RUNS}
            shares = {n: float(size[words].sum() / max(1, total)) for n, words in inside.items()}
            rows.append((len(own), total, int(symbols[row + 1] - symbols[row]), int(again.sum()),
                         int(inside[5].sum()), max(shares.values()), line_share,
                         line_share > MOST_IN_LINES or any(shares[n] > most for n, most in MOST_IN_RUNS.items())))
    kinds = [pa.int64()] * 5 + [pa.float64()] * 2 + [pa.bool_()]
    columns = list(zip(*rows)) or [[]] * len(kinds)
    return pa.StructArray.from_arrays([pa.array(c, k) for c, k in zip(columns, kinds)],
                                      names=[*COUNTS, "most_run_share", "line_share", "repetitive"])


def judge_repetition(docs: DataFrame) -> DataFrame:
    """``doc_id`` with the counts, ``base_failed`` and ``kept`` for each row of ``docs``.

    ``base_failed``: fewer than ten words, or over a fifth of the words in repeated runs of
    five. ``kept``: neither that nor more repeated characters than the rules allow.
    """
    few = F.col("n_words") < LEAST_WORDS
    repeats = 100 * F.col("n_repeat_words") > MOST_REPEATED_PERCENT * F.col("n_words")
    return (docs.select("doc_id", F.arrow_udf(measured, TYPE)("text").alias("m")).select("doc_id", "m.*")
            .withColumn("base_failed", few | repeats)
            .withColumn("kept", ~F.col("base_failed") & ~F.col("repetitive"))
            .select("doc_id", *COUNTS, "base_failed", "kept", "most_run_share", "line_share"))


def repetition_report(spark: SparkSession, base_dir: str) -> DataFrame:
    """The repetition rules' verdict on every document."""
    return judge_repetition(read_table(spark, base_dir, "documents"))
