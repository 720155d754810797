"""Removal of passages that already occurred earlier in the corpus.

A word goes if it lies in a window of ``min_words`` words that occurred before: by
``doc_id``, then by place, within one document too. Few of the windows become rows. Each
is marked by its least hash of a shorter run of words (winnowing), and neighbouring windows
with the same mark form a span. Equal windows have equal marks, so spans whose mark occurs
once, which most do, are dropped first. Equal spans hold equal windows, so every occurrence
of a span but the first goes whole. Only where different spans share a mark, as at the ends
of a passage, are their windows compared one by one.
"""

from __future__ import annotations

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from claimscope.llm.tables import unused_name, written
from claimscope.llm.words import span_hashes, text_chunks, value_hashes, word_bounds
from claimscope.sources.tables import read_table

MIN_WORDS = 50
_PLACE = np.uint64(2**32 - 1)

SPANS_TYPE = "array<struct<span: long, mark: long, at: int, n: int>>"
WINDOWS_TYPE = "array<struct<window: long, at: int>>"


def least_places(hashes: np.ndarray, count: int) -> np.ndarray:
    """Place of the least of every ``count`` consecutive hashes, by their upper halves."""
    least, size = hashes & ~_PLACE | np.arange(len(hashes), dtype=np.uint64), 1
    while 2 * size <= count:
        least, size = np.minimum(least[:-size], least[size:]), 2 * size
    if size < count:
        least = np.minimum(least[:size - count], least[count - size:])
    return (least & _PLACE).astype(np.int64)


def _listed(sizes: list, **fields: list) -> pa.Array:
    """Lists of structs, of the given sizes; each field comes in parts."""
    cuts = np.concatenate([[0], *sizes]).cumsum()
    values = pa.StructArray.from_arrays([pa.array(np.concatenate(parts)) for parts in fields.values()], names=[*fields])
    return pa.ListArray.from_arrays(pa.array(cuts, pa.int32()), values)


def _unlisted(lists: pa.Array) -> tuple:
    """Where each list starts and ends among all values, and the values of both fields."""
    sizes = pc.fill_null(pc.list_value_length(lists), 0).to_numpy(zero_copy_only=False)
    at, size = lists.flatten().flatten()
    return np.concatenate([[0], np.cumsum(sizes)]), at.to_numpy().astype(np.int64), size.to_numpy().astype(np.int64)


def window_spans(texts: pa.Array, min_words: int) -> pa.Array:
    """Spans of each text: hash, mark, first window and number of windows."""
    run = max(1, min_words // 3)
    sizes, spans, marks = [], [np.empty(0, np.int64)], [np.empty(0, np.int64)]
    ats, counts = [np.empty(0, np.int32)], [np.empty(0, np.int32)]
    for data, offsets in text_chunks(texts):
        starts, ends, first = word_bounds(data, offsets)
        if len(starts) < min_words:
            sizes.append(np.zeros(len(offsets) - 1, np.int64))
            continue
        words = span_hashes(data, starts, ends)
        begins = np.arange(len(words) - run + 1)
        runs = value_hashes(words, begins, begins + run)
        least = least_places(runs, min_words - run + 1)
        text = np.repeat(np.arange(len(offsets) - 1), np.diff(first))[:len(least)]
        inside = np.flatnonzero(begins[:len(least)] + min_words <= first[text + 1])
        place = least[inside]
        new = np.flatnonzero(np.diff(place, prepend=-1))
        count = np.diff(new, append=len(place))
        at = inside[new]
        spans.append(value_hashes(words, at, at + count + min_words - 1).view(np.int64))
        marks.append(runs[place[new]].view(np.int64))
        ats.append((at - first[text[at]]).astype(np.int32))
        counts.append(count.astype(np.int32))
        sizes.append(np.bincount(text[at], minlength=len(offsets) - 1))
    return _listed(sizes, span=spans, mark=marks, at=ats, n=counts)


def span_windows(texts: pa.Array, spans: pa.Array, min_words: int) -> pa.Array:
    """Hash and place of every window in the ``spans`` (first window, number) of each text."""
    cuts, at, count = _unlisted(spans)
    row, sizes, windows, ats = 0, [], [np.empty(0, np.int64)], [np.empty(0, np.int32)]
    for data, offsets in text_chunks(texts):
        starts, ends, first = word_bounds(data, offsets)
        words = span_hashes(data, starts, ends)
        rows = len(offsets) - 1
        own = slice(cuts[row], cuts[row + rows])
        text = np.repeat(np.repeat(np.arange(rows), np.diff(cuts[row:row + rows + 1])), count[own])
        total = np.cumsum(count[own])
        place = np.arange(len(text)) + np.repeat(at[own] - total + count[own], count[own])
        begins = place + first[text]
        windows.append(value_hashes(words, begins, begins + min_words).view(np.int64))
        ats.append(place.astype(np.int32))
        sizes.append(np.bincount(text, minlength=rows))
        row += rows
    return _listed(sizes, window=windows, at=ats)


def without_words(texts: pa.Array, passages: pa.Array) -> pa.Array:
    """Each text without its ``passages`` (first word, number), and how many words went.

    The space before a passage goes with it; at the start of a text, the space after it.
    """
    cuts, at, size = _unlisted(passages)
    row, left, dropped = 0, [], []
    for data, offsets in text_chunks(texts):
        starts, ends, first = word_bounds(data, offsets)
        for low, high, a, b in zip(offsets[:-1], offsets[1:], first[:-1], first[1:]):
            own = slice(cuts[row], cuts[row + 1])
            steps = np.bincount(at[own], minlength=b - a + 1) - np.bincount(at[own] + size[own], minlength=b - a + 1)
            gone = np.cumsum(steps) > 0
            edges = np.flatnonzero(np.diff(gone, prepend=False)) + a
            parts, kept = [], low
            for begin, end in zip(edges[::2], edges[1::2]):
                if begin > a:
                    parts.append(data[kept:ends[begin - 1]])
                    kept = ends[end - 1]
                else:
                    kept = starts[end] if end < b else high
            left.append(b"".join([*parts, data[kept:high]]))
            dropped.append(np.count_nonzero(gone))
            row += 1
    return pa.StructArray.from_arrays([pa.array(left, pa.binary()).view(pa.string()), pa.array(dropped, pa.int32())],
                                      names=["text", "dropped"])


def _firsts(places: DataFrame, key: str, *others: str) -> DataFrame:
    """The ``first`` place of each ``key``, its number of ``copies``, and a value of ``others``."""
    return places.groupBy(key).agg(F.min(F.struct("doc", "at")).alias("first"), F.count("*").alias("copies"),
                                   *(F.first(c).alias(c) for c in others))


def _later(places: DataFrame, firsts: DataFrame, key: str, size: Column) -> DataFrame:
    """For each ``doc``, place and size of its ``places`` that aren't the first of their ``key``."""
    return (places.join(firsts.where("copies > 1").select(key, "first"), key)
            .where(F.struct("doc", "at") != F.col("first")).groupBy("doc")
            .agg(F.collect_list(F.struct("at", size.cast("int").alias("size"))).alias("passages")))


def drop_repeated_runs(docs: DataFrame, min_words: int = MIN_WORDS) -> DataFrame:
    """``docs`` with later repeats of passages of at least ``min_words`` words cut from
    ``text``, and ``dropped_words``, how many words that were.

    Passages may start and end anywhere and are equal in their words, not in the space
    between them. The first occurrence always stays. Rows equal in ``doc_id`` and ``text``
    count as one document and are treated alike; a null text stays null, and a text of
    repeated passages only becomes empty. A column named ``dropped_words`` is replaced,
    all others stay.
    """
    key = F.struct("doc_id", F.xxhash64("text").alias("hash"))
    texts = docs.where("text is not null").select(key.alias("doc"), "text")
    split = F.arrow_udf(lambda text: window_spans(text, min_words), SPANS_TYPE)
    spans = written(texts.select("doc", split("text").alias("spans")).select("doc", F.inline("spans")), "text-spans")
    # Written before the join, so that adaptive execution can split a common mark.
    repeated = written(spans.groupBy("mark").agg(F.count("*").alias("spans")).where("spans > 1").select("mark"),
                       "repeated-marks")
    spans = written(spans.join(repeated, "mark"), "repeated-spans")

    distinct = written(_firsts(spans, "span", "mark", "n"), "distinct-spans")
    shared = distinct.groupBy("mark").agg(F.count("*").alias("spans")).where("spans > 1").select("mark")
    unclear = (distinct.join(shared, "mark").groupBy("first.doc")
               .agg(F.collect_list(F.struct("first.at", "n")).alias("spans")))
    expand = F.arrow_udf(lambda text, spans: span_windows(text, spans, min_words), WINDOWS_TYPE)
    windows = written(texts.join(unclear, "doc").select("doc", expand("text", "spans").alias("windows"))
                      .select("doc", F.inline("windows")), "text-windows")

    doc_, gone_, cut_ = (unused_name(docs, name) for name in ("doc", "gone", "cut"))
    # Grouped before the union, as adaptive execution splits a common key of a lone join only.
    gone = (_later(spans, distinct, "span", F.col("n") + min_words - 1)
            .union(_later(windows, _firsts(windows, "window"), "window", F.lit(min_words)))
            .groupBy("doc").agg(F.flatten(F.collect_list("passages")).alias(gone_)))
    cut = F.arrow_udf(without_words, "text string, dropped int")
    has_gone = F.col(gone_).isNotNull()
    return (docs.drop("dropped_words").withColumn(doc_, key)
            .join(gone.withColumnRenamed("doc", doc_), doc_, "left")
            .withColumn(cut_, cut(F.when(has_gone, F.col("text")), F.col(gone_)))
            .withColumn("text", F.when(has_gone, F.col(f"{cut_}.text")).otherwise(F.col("text")))
            .withColumn("dropped_words", F.coalesce(F.when(has_gone, F.col(f"{cut_}.dropped")), F.lit(0)))
            .drop(doc_, gone_, cut_))


def line_dedup_report(spark: SparkSession, base_dir: str) -> DataFrame:
    """Every document with its later repeated passages cut out."""
    docs = read_table(spark, base_dir, "documents").select("doc_id", "text")
    return drop_repeated_runs(docs).select("doc_id", "dropped_words", "text")
