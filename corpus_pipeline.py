"""From raw documents to token ids: the standard preparation of a training corpus.

``STAGES`` names the steps in order. Each takes the documents that the one before kept
and returns documents again, the last one token ids; ``run`` writes every step's result
as Parquet below ``spark.checkpoint.dir`` and reads it back for the next.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from claimscope.llm import bpe, language_id, line_dedup, near_duplicates, source_mix
from claimscope.llm.tables import written
from claimscope.sources.tables import read_table

#: A text of so many characters is in no known language if it shares fewer n-grams than that.
LONG_TEXT = 50
LEAST_LANGUAGE_SCORE = 0.1


def _with_length(docs: DataFrame) -> DataFrame:
    return docs.withColumn("n_chars", F.length("text").cast("long")) if "n_chars" in docs.columns else docs


def in_known_language(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Documents in a language that the labelled ones have; a missing label is filled in.

    Texts that are null, lack letters, or fit no language go.
    """
    found = language_id.identify_languages(docs)
    strange = (F.length("text") >= LONG_TEXT) & (F.col("score") < LEAST_LANGUAGE_SCORE)
    kept = found.where((F.col("lang_pred") != language_id.UNKNOWN) & ~strange)
    return kept.withColumn("lang", F.coalesce("lang", "lang_pred")).select(*docs.columns)


def without_repeated_lines(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Documents without later repeats of passages; those of which nothing is left go."""
    cut = line_dedup.drop_repeated_runs(docs)
    left = cut.where((F.col("dropped_words") == 0) | F.col("text").rlike(r"[^\x20\x09-\x0D]"))
    return _with_length(left).select(*docs.columns)


def without_near_duplicates(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """One document of each group of near-duplicates."""
    return near_duplicates.one_of_each_group(docs).select(*docs.columns)


def mixed_by_source(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Documents as often, and as much of them, as the target mix of sources takes."""
    return _with_length(source_mix.mixed_documents(docs)).select(*docs.columns)


def as_token_ids(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Token ids of each document, packed as 32-bit integers, and a digest of their decoding."""
    tokenizer = bpe.Tokenizer(spark, bpe.default_vocabulary())
    docs = docs.select("doc_id", "source", "text")
    return tokenizer.encode_and_decode(docs, "text", "ids", "decoded").select(
        "doc_id", "source", (F.length("ids") / 4).cast("long").alias("n_tokens"), "ids",
        F.sha2(F.col("decoded").cast("binary"), 256).alias("decoded_sha256"))


STAGES = [
    ("language ID", in_known_language),
    ("line dedup", without_repeated_lines),
    ("near-duplicates", without_near_duplicates),
    ("source mix", mixed_by_source),
    ("BPE", as_token_ids),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """The whole pipeline over the ``documents`` table in ``sf_dir``."""
    docs = read_table(spark, sf_dir, "documents")
    for name, stage in STAGES:
        docs = written(stage(spark, docs, sf_dir), "corpus-" + name.lower().replace(" ", "-"))
    return docs
