"""Fill-in-the-middle examples: a text cut in three, with its middle moved to the end.

A model trained on them learns to write what stands between a prefix and a suffix. Two
cuts, drawn from a hash of the document's id, fall between lines or between characters.
Cuts are places in UTF-8 bytes, while lengths and character cuts are in code points. Both
agree in ASCII text, so only the characters of several bytes are indexed, and a binary
search in that sparse index turns one kind of place into the other.
"""

from __future__ import annotations

from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from claimscope.llm.words import text_chunks
from claimscope.sources.tables import read_table

UNITS = ("line", "character")
LINE_FEED = 0x0A


class Markers(NamedTuple):
    """What stands before each part; a text that contains one of them is never cut."""

    prefix: str = "<P>"
    suffix: str = "<S>"
    middle: str = "<M>"


class CharacterIndex:
    """Where the characters of several bytes start, and how many bytes they add."""

    def __init__(self, data: np.ndarray):
        self.starts = np.flatnonzero(data >= 0xC0)
        first = data[self.starts]
        excess = 1 + (first >= 0xE0).astype(np.int64) + (first >= 0xF0)
        self.excess = np.concatenate([[0], np.cumsum(excess)])
        self.places = self.starts - self.excess[:-1]

    def characters(self, places: np.ndarray) -> np.ndarray:
        """Code points before each byte place, which must start a character or end the data."""
        return places - self.excess[np.searchsorted(self.starts, places)]

    def bytes(self, places: np.ndarray) -> np.ndarray:
        """Bytes before each code-point place."""
        return places + self.excess[np.searchsorted(self.places, places)]


def line_cuts(data: np.ndarray, offsets: np.ndarray, draws: list[np.ndarray]) -> tuple:
    """Lines of each row, and for each draw the byte place after ``draw % (lines + 1)`` lines."""
    feeds = np.flatnonzero(data == LINE_FEED)
    after_feed = np.concatenate([[0], feeds + 1])
    first = np.searchsorted(feeds, offsets)
    starts, ends, closed = offsets[:-1], offsets[1:], np.diff(first)
    lines = closed + (np.maximum(after_feed[first[1:]], starts) < ends)
    cuts = []
    for draw in draws:
        units = draw % (lines + 1)
        after = after_feed[first[:-1] + np.minimum(units, closed)]
        cuts.append(np.where(units == 0, starts, np.where(units <= closed, after, ends)))
    return lines, cuts


def character_cuts(index: CharacterIndex, offsets: np.ndarray, draws: list[np.ndarray]) -> tuple:
    """Code points of each row, and for each draw the byte place after ``draw % (characters + 1)``."""
    limits = index.characters(offsets)
    size = np.diff(limits)
    return size, [index.bytes(limits[:-1] + draw % (size + 1)) for draw in draws]


def _rearranged(texts: pa.Array, whole: np.ndarray, suffix_first: np.ndarray, draws: list[np.ndarray],
                unit: str, markers: Markers) -> pa.StructArray:
    """Units, lengths of prefix and middle, and the example made of each text."""
    p, s, m = (marker.encode() for marker in markers)
    row, outputs = 0, []
    columns = [[np.empty(0, np.int64)] for _ in range(3)]
    for data, offsets in text_chunks(texts):
        rows = slice(row, row + len(offsets) - 1)
        index = CharacterIndex(data)
        own = [draw[rows] for draw in draws]
        units, cuts = line_cuts(data, offsets, own) if unit == "line" else character_cuts(index, offsets, own)
        low, high = np.minimum(*cuts), np.maximum(*cuts)
        places = index.characters(np.stack([offsets[:-1], low, high]))
        for values, found in zip(columns, [units, *np.diff(places, axis=0)]):
            values.append(found)
        raw = data.tobytes()
        for begin, a, b, end, as_is, other in zip(offsets[:-1].tolist(), low.tolist(), high.tolist(),
                                                  offsets[1:].tolist(), whole[rows], suffix_first[rows]):
            parts = ([raw[begin:end]] if as_is else
                     [s, raw[b:end], p, raw[begin:a], m, raw[a:b]] if other else
                     [p, raw[begin:a], s, raw[b:end], m, raw[a:b]])
            outputs.append(b"".join(parts))
        row = rows.stop
    return pa.StructArray.from_arrays(
        [*(pa.array(np.concatenate(c), mask=mask) for c, mask in zip(columns, (None, whole, whole))),
         pa.array(outputs, pa.binary()).view(pa.string())],
        names=["n", "prefix_chars", "middle_chars", "output"])


def fill_in_middle(docs: DataFrame, seed: int = 7, percent: int = 100, suffix_first_percent: int = 50,
                   unit: str = "line", markers: Markers = Markers()) -> DataFrame:
    """``doc_id``, ``n``, ``form``, ``prefix_chars``, ``middle_chars`` and ``output`` of each row.

    ``n`` counts the text's units (lines with their line feed, or characters), between which
    both cuts fall. ``percent`` of the texts are cut, ``suffix_first_percent`` of them with the
    suffix before the prefix. ``form`` names the order: ``psm``, ``spm``, or ``plain`` for a text
    left as it is: an empty or null one (the output is then empty), one that contains a marker,
    and the share that isn't cut; its lengths are null. The draws depend on ``seed`` and
    ``doc_id`` only, so repeated rows give equal examples. Other columns are ignored.
    """
    if unit not in UNITS:
        raise ValueError(f"unit must be one of {UNITS}")
    name = F.concat(F.lit(f"{seed}:"), F.coalesce(F.col("doc_id").cast("string"), F.lit("")))
    digest = F.sha2(name.cast("binary"), 256)
    draws = [F.conv(F.substring(digest, at, 8), 16, 10).cast("long") for at in (1, 9, 17, 25)]
    text = F.coalesce("text", F.lit(""))
    plain = (text == "") | (draws[2] % 100 >= percent)
    for marker in markers:
        plain |= F.contains(text, F.lit(marker))

    @F.arrow_udf("n long, prefix_chars long, middle_chars long, output string")
    def rearrange(texts: pa.Array, whole: pa.Array, suffix_first: pa.Array, first: pa.Array, second: pa.Array) -> pa.Array:
        return _rearranged(texts, *(a.to_numpy(zero_copy_only=False) for a in (whole, suffix_first)),
                           [first.to_numpy(), second.to_numpy()], unit, markers)

    drawn = docs.select("doc_id", text.alias("text"), plain.alias("plain"),
                        (draws[3] % 100 < suffix_first_percent).alias("suffix_first"),
                        draws[0].alias("first"), draws[1].alias("second"))
    form = F.when(F.col("plain"), "plain").when(F.col("suffix_first"), "spm").otherwise("psm")
    made = rearrange("text", "plain", "suffix_first", "first", "second")
    return (drawn.select("doc_id", form.alias("form"), made.alias("made"))
            .select("doc_id", "made.n", "form", "made.prefix_chars", "made.middle_chars", "made.output"))


def restored(output: Column, form: Column, markers: Markers = Markers()) -> Column:
    """The text that an example was made of."""
    p, s, m = markers
    middle = F.substring_index(output, m, -1)
    front = F.substring_index(output, m, 1)
    prefix_first = F.concat(F.substring_index(F.substring_index(front, s, 1), p, -1), middle,
                            F.substring_index(front, s, -1))
    suffix_first = F.concat(F.substring_index(front, p, -1), middle,
                            F.substring_index(F.substring_index(front, p, 1), s, -1))
    return F.when(form == "psm", prefix_first).when(form == "spm", suffix_first).otherwise(output)


def fill_in_middle_report(spark: SparkSession, base_dir: str) -> DataFrame:
    """Digests of every document's example and of the text restored from it."""
    made = fill_in_middle(read_table(spark, base_dir, "documents"))
    return made.select("doc_id", "n", "form", "prefix_chars", "middle_chars",
                       F.sha2(F.col("output").cast("binary"), 256).alias("output_sha256"),
                       F.sha2(restored(F.col("output"), F.col("form")).cast("binary"), 256).alias("restored_sha256"))
