"""Language of a text by n-gram filters that answer for all languages at once.

The filter is a Bloom filter cut into slices: each position holds one bit for every
language. The AND of an n-gram's positions is the set of languages that contain it. A
text's n-grams are counted per language, the counts are corrected for the n-grams that
a filter of that fill contains by chance, and the largest share decides.

n-grams are runs of four UTF-8 bytes with A-Z in lower case that hold letters or spaces
only; every byte of a non-ASCII character counts as a letter here.
"""

from __future__ import annotations

from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from claimscope.llm.words import IS_BLANK, LOWER, text_chunks
from claimscope.llm.tables import unused_name
from claimscope.sources.tables import read_table

#: About so many documents of each language are learned from (a sample by hash of the text).
TRAINING_DOCUMENTS = 4000
#: A language's filter holds the n-grams in at least this share of its training documents.
LEAST_SHARE = 0.04
POSITIONS_LOG2 = 20
UNKNOWN = "und"

_LETTERS = np.zeros(256, bool)
_LETTERS[ord("a"):ord("z") + 1] = True
_LETTERS[0x80:] = True
_HASHES = (0x9E3779B1, 0x85EBCA6B, 0xC2B2AE35)


def grams(data: np.ndarray, offsets: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Every n-gram as a 32-bit integer, and its place in ``data``."""
    data = np.where(IS_BLANK[data], np.uint8(0x20), LOWER[data])
    if len(data) < 4:
        return np.empty(0, np.uint32), np.empty(0, np.int64)
    use = _LETTERS[data] | (data == 0x20)
    whole = use[:-3] & use[1:-2] & use[2:-1] & use[3:]
    for back in (1, 2, 3):  # n-grams over the end of a text
        cuts = offsets[1:-1] - back
        whole[cuts[(cuts >= 0) & (cuts < len(whole))]] = False
    at = np.flatnonzero(whole)
    wide = data.astype(np.uint32)
    packed = wide[:-3] | wide[1:-2] << 8 | wide[2:-1] << 16 | wide[3:] << 24
    return packed[at], at


def positions(keys: np.ndarray) -> list[np.ndarray]:
    """The places of each n-gram in the filter."""
    shift = np.uint32(32 - POSITIONS_LOG2)
    return [((keys ^ keys >> np.uint32(15)) * np.uint32(factor)) >> shift for factor in _HASHES]


def document_grams(texts: pa.Array) -> pa.Array:
    """Each text's distinct n-grams."""
    parts = []
    for data, offsets in text_chunks(texts):
        keys, at = grams(data, offsets)
        cuts = np.searchsorted(at, offsets)
        found = [np.unique(keys[a:b]).view(np.int32) for a, b in zip(cuts[:-1], cuts[1:])]
        parts.append(pa.array(found, pa.list_(pa.int32())))
    return pa.concat_arrays(parts or [pa.array([], pa.list_(pa.int32()))])


@dataclass
class LanguageFilters:
    """Languages, most frequent first, and the sliced filter: a row of 64 languages each."""

    languages: list[str]
    slices: list[np.ndarray]

    @classmethod
    def build(cls, members: dict[str, np.ndarray]) -> LanguageFilters:
        slices = []
        for first in range(0, len(members), 64):
            bits = np.zeros(1 << POSITIONS_LOG2, np.uint64)
            for bit, keys in enumerate([*members.values()][first:first + 64]):
                for place in positions(keys):
                    bits[place] |= np.uint64(1 << bit)
            slices.append(bits if len(members) > 8 else bits.astype(np.uint8))
        return cls([*members], slices)

    def shares(self, data: np.ndarray, offsets: np.ndarray) -> np.ndarray:
        """For each text and language, the corrected share of n-grams that the language has."""
        keys, at = grams(data, offsets)
        places = positions(keys)
        cuts = np.searchsorted(at, offsets)
        n = np.maximum(np.diff(cuts), 1)
        out = np.zeros((len(offsets) - 1, len(self.languages)))
        for first, bits in zip(range(0, len(self.languages), 64), self.slices):
            mask = bits[places[0]]
            for place in places[1:]:
                mask &= bits[place]
            for bit in range(min(64, len(self.languages) - first)):
                one = bits.dtype.type(1 << bit)
                chance = np.count_nonzero(bits & one) / len(bits)
                chance **= len(places)
                found = np.concatenate([[0], np.cumsum(mask & one != 0)])
                share = (found[cuts[1:]] - found[cuts[:-1]]) / n
                out[:, first + bit] = np.clip((share - chance) / (1 - chance), 0, 1)
        return out


def learn(labelled: DataFrame) -> LanguageFilters:
    """Filters from ``labelled`` (text, lang), without nulls. Copies of a text count once.

    What comes to the driver is a count and a few thousand n-grams for each language.
    """
    labelled = labelled.select("lang", "text", F.xxhash64("text").alias("hash"))
    distinct = labelled.select("lang", "hash").distinct()
    totals = {r["lang"]: r["n"] for r in distinct.groupBy("lang").agg(F.count("*").alias("n")).collect()}
    place = F.pmod("hash", F.lit(1 << 20))
    picked = F.lit(False)
    for lang, n in totals.items():
        picked |= (F.col("lang") == lang) & (place < min(1.0, TRAINING_DOCUMENTS / n) * (1 << 20))
    sample = labelled.where(picked).dropDuplicates(["lang", "hash"])
    found = (sample.select("lang", F.explode(F.arrow_udf(document_grams, "array<int>")("text")).alias("gram"))
             .groupBy("lang", "gram").agg(F.count("*").alias("n")))
    sizes = distinct.where(picked).groupBy("lang").agg(F.count("*").alias("documents"))
    common = (found.join(sizes, "lang").where(F.col("n") >= LEAST_SHARE * F.col("documents"))
              .select("lang", "gram").toPandas())
    members = {lang: np.sort(common.loc[common["lang"] == lang, "gram"].to_numpy(np.int32)).view(np.uint32)
               for lang in sorted(totals, key=lambda lang: (-totals[lang], lang))}
    return LanguageFilters.build(members)


def predicted(filters: LanguageFilters, text: Column, spark: SparkSession) -> Column:
    """Struct of ``lang_pred`` and ``score``, the text's share of n-grams in that language.

    Null texts and texts without a letter are ``und`` with score 0. Without any
    n-gram, as in one short word, the most frequent language is taken with score 0.
    """
    shared = spark.sparkContext.broadcast(filters)

    def predict(texts: pa.Array) -> pa.Array:
        known = shared.value
        names, scores, row = [], [], 0
        for data, offsets in text_chunks(texts):
            letters = np.concatenate([[0], np.cumsum(_LETTERS[LOWER[data]] & (data < 0x80))])
            plain = letters[offsets[1:]] > letters[offsets[:-1]]
            shares = known.shares(data, offsets) if known.languages else None
            for i in range(len(plain)):
                lettered = plain[i] or any(c.isalpha() for c in texts[row].as_py() or "")
                best = int(np.argmax(shares[i])) if lettered and known.languages else -1
                names.append(UNKNOWN if best < 0 else known.languages[best])
                scores.append(0.0 if best < 0 else float(shares[i, best]))
                row += 1
        return pa.StructArray.from_arrays([pa.array(names, pa.string()), pa.array(scores, pa.float64())],
                                          names=["lang_pred", "score"])

    return F.arrow_udf(predict, "lang_pred string, score double")(text)


def held_out() -> Column:
    """Whether a document belongs to the quarter kept for measuring accuracy."""
    return F.coalesce(F.pmod(F.crc32(F.col("doc_id").cast("string")), F.lit(4)) == 2, F.lit(False))


def identify_languages(docs: DataFrame) -> DataFrame:
    """``docs`` with ``held_out``, ``lang_pred`` and ``score``.

    Learns from the documents that are not held out and have a ``lang``; predictions
    see the text alone. Columns of these names are replaced.
    """
    labelled = docs.where(~held_out() & F.col("doc_id").isNotNull() & F.col("text").isNotNull()
                          & F.col("lang").isNotNull()).select("text", "lang")
    guess = predicted(learn(labelled), F.col("text"), docs.sparkSession)
    both = unused_name(docs, "guess")
    return (docs.withColumn("held_out", held_out()).withColumn(both, guess)
            .withColumn("lang_pred", F.col(f"{both}.lang_pred"))
            .withColumn("score", F.col(f"{both}.score")).drop(both))


def language_report(spark: SparkSession, base_dir: str) -> DataFrame:
    """Predicted language of every document."""
    docs = read_table(spark, base_dir, "documents").select("doc_id", "text", "lang")
    return identify_languages(docs).select("doc_id", "held_out", "lang_pred", "score")
