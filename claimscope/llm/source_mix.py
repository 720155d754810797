"""Mixing of sources to target weights by Sainte-Laguë apportionment.

The mix is counted in blocks of equally many words. Sources are cut into shards by a
seeded hash, so that no task handles a whole source; every shard has a claim in
proportion to its source's target. Blocks go to the shards by highest quotient
``claim / (2 * blocks + 1)``, which gives each shard an integer quota. Inside a shard the
documents lie end to end in a seeded order, and the quota's blocks are taken from the
start, round and round where it exceeds the shard.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from claimscope.llm.tables import unused_name, written
from claimscope.llm.words import WORD_PATTERN
from claimscope.sources.tables import read_table

WEIGHTS = (5, 2, 1)
#: The mix's size as a share of all words, and how often a source may be repeated at most.
MIX_SHARE = 1.5
MOST_REPEATS = 2
BLOCK_WORDS = 16
#: About so many words of a source go to one shard.
SHARD_WORDS = 1 << 22


def source_targets(sizes: DataFrame, weights: tuple = WEIGHTS, share: float = MIX_SHARE) -> DataFrame:
    """``sizes`` (source, source_size), a row for each source, with each one's ``target`` in words.

    Sources in code-point order, null last, weigh ``weights`` in turn and share ``share``
    of all words. No target exceeds ``MOST_REPEATS`` times its source; the excess goes to
    the others by weight. The windows hold one row for each source, not its documents.
    """
    rank = F.row_number().over(Window.orderBy(F.col("source").asc_nulls_last())) - 1
    weight = F.get(F.array(*map(F.lit, weights)), (rank % len(weights)).cast("int"))
    everything = Window.rowsBetween(Window.unboundedPreceding, Window.unboundedFollowing)
    most = MOST_REPEATS * F.col("source_size")
    by_need = Window.orderBy(most / F.col("weight"), F.col("source").asc_nulls_last())
    before = by_need.rowsBetween(Window.unboundedPreceding, -1)
    onward = by_need.rowsBetween(Window.currentRow, Window.unboundedFollowing)
    # Sources that need least for their weight reach their limit first; once the words left,
    # dealt to the sources left, stay within a source's limit, they do so for all after it.
    left = share * F.sum("source_size").over(everything) - F.coalesce(F.sum(most).over(before), F.lit(0))
    level = left / F.sum("weight").over(onward)
    fits = level * F.col("weight") <= most
    return (sizes.withColumn("weight", weight).withColumn("level", F.when(fits, level))
            .withColumn("level", F.first("level", ignorenulls=True).over(
                by_need.rowsBetween(Window.unboundedPreceding, Window.currentRow)))
            .withColumn("target", F.coalesce(F.col("level") * F.col("weight"), most).cast("double"))
            .select("source", "source_size", "target"))


def block_quotas(claims: DataFrame, blocks: Column) -> DataFrame:
    """Adds ``quota``, each row's share of ``blocks`` by its ``claim`` after Sainte-Laguë.

    A divisor slightly too large gives every row the blocks that it gets in any case and
    one slightly too small gives all it could get; only those between, at most two a row
    on average, are ranked by quotient.
    """
    everything = Window.rowsBetween(Window.unboundedPreceding, Window.unboundedFollowing)
    rows, total = F.count("*").over(everything), F.sum("claim").over(everything)
    per_block = lambda n: F.floor(F.when(total > 0, F.col("claim") * n / total).otherwise(0.0) + 0.5)
    sure = per_block(F.greatest(blocks - rows / 2, F.lit(0.0)))
    claims = (claims.withColumn("blocks", blocks).withColumn("sure", F.when(blocks > rows / 2, sure).otherwise(0))
              .withColumn("most", per_block(blocks + rows / 2)))
    claims = claims.withColumn("open", F.col("blocks") - F.sum("sure").over(everything))
    seats = claims.where("most > sure").select(
        "source", "shard", "open", "claim", F.explode(F.sequence("sure", F.col("most") - 1)).alias("seat"))
    quotient = F.col("claim") / (2 * F.col("seat") + 1)
    order = Window.orderBy(quotient.desc(), F.col("source").asc_nulls_last(), "shard", "seat")
    won = (seats.withColumn("place", F.row_number().over(order)).where("place <= open")
           .groupBy(F.col("source").alias("won_source"), F.col("shard").alias("won_shard"))
           .agg(F.count("*").alias("won")))
    same = F.col("source").eqNullSafe(F.col("won_source")) & (F.col("shard") == F.col("won_shard"))
    return (claims.join(won, same, "left")
            .withColumn("quota", F.col("sure") + F.coalesce("won", F.lit(0)))
            .drop("blocks", "sure", "most", "open", "won", "won_source", "won_shard"))


def mix_sources(docs: DataFrame, seed: int = 17) -> DataFrame:
    """``doc_id``, ``size`` in words, ``source_size``, ``target`` and ``taken`` for each row.

    ``taken`` is how many words the mix takes of a document, repeats counted: a multiple
    of its size, or less or more where a quota ends inside it, at most twice the size. A
    null text has no words. Null sources form one source. Rows that repeat are taken
    alike or next to each other; runs with equal input and seed agree.
    """
    order = F.xxhash64(F.lit(seed), "doc_id", "size")
    sized = written(docs.select("doc_id", "source", F.coalesce(
        F.regexp_count("text", F.lit(WORD_PATTERN)), F.lit(0)).cast("long").alias("size"))
        .withColumn("order", order), "mix-sizes")
    targets = source_targets(sized.groupBy("source").agg(F.sum("size").alias("source_size")))
    targets = targets.withColumn("shards", F.ceil((F.col("source_size") + 1) / SHARD_WORDS))
    targets = targets.withColumnRenamed("source", "its_source")
    sized = sized.join(targets, F.col("source").eqNullSafe(F.col("its_source"))).drop("its_source")
    sized = sized.withColumn("shard", F.pmod(F.xxhash64("order"), "shards"))

    claims = (sized.groupBy("source", "shard", "source_size", "target").agg(F.sum("size").alias("shard_size"))
              .withColumn("claim", F.when(F.col("source_size") > 0, F.col("target") * F.col("shard_size")
                                          / F.col("source_size")).otherwise(0.0)))
    everything = Window.rowsBetween(Window.unboundedPreceding, Window.unboundedFollowing)
    quotas = block_quotas(claims, F.round(F.sum("claim").over(everything) / BLOCK_WORDS)).select(
        F.col("source").alias("its_source"), F.col("shard").alias("its_shard"), "shard_size",
        F.least(F.col("quota") * BLOCK_WORDS, MOST_REPEATS * F.col("shard_size")).alias("words"))

    end = F.sum("size").over(Window.partitionBy("source", "shard").orderBy("order", "doc_id")
                             .rowsBetween(Window.unboundedPreceding, Window.currentRow))
    same = F.col("source").eqNullSafe(F.col("its_source")) & (F.col("shard") == F.col("its_shard"))
    rounds = F.when(F.col("shard_size") > 0, F.floor(F.col("words") / F.col("shard_size"))).otherwise(0)
    rest = F.col("words") - F.col("rounds") * F.col("shard_size")
    partly = F.greatest(F.lit(0), F.least("size", rest - (F.col("end") - F.col("size"))))
    return (sized.withColumn("end", end).join(quotas, same).withColumn("rounds", rounds)
            .select("doc_id", "size", "source_size", "target",
                    (F.col("rounds") * F.col("size") + partly).cast("long").alias("taken")))


def source_mix_report(spark: SparkSession, base_dir: str) -> DataFrame:
    """How much of every document the mix takes."""
    return mix_sources(read_table(spark, base_dir, "documents"))


def mixed_documents(docs: DataFrame, seed: int = 17) -> DataFrame:
    """The rows of ``docs`` as often as the mix takes them, the last time cut to the words taken.

    Documents of which the mix takes nothing are left out. Rows that share a ``doc_id``
    are taken alike.
    """
    id_, mix, words = (unused_name(docs, name) for name in ("id", "mix", "words"))
    takes = (mix_sources(docs, seed).groupBy(F.col("doc_id").alias(id_))
             .agg(F.max(F.struct("taken", "size")).alias(mix)))
    taken, size = F.col(f"{mix}.taken"), F.col(f"{mix}.size")
    whole, rest = F.floor(taken / size), taken % size
    pieces = F.regexp_extract_all("text", F.lit(r"[\x20\x09-\x0D]*" + WORD_PATTERN), F.lit(0))
    start = F.array_join(F.slice(pieces, 1, F.col(words).cast("int")), "")
    times = F.concat(F.array_repeat(size, whole.cast("int")),
                     F.when(rest > 0, F.array(rest)).otherwise(F.array().cast("array<bigint>")))
    return (docs.join(takes.where(taken > 0), F.col("doc_id").eqNullSafe(F.col(id_)))
            .withColumn(words, F.explode(times))
            .withColumn("text", F.when(F.col(words) < size, start).otherwise(F.col("text")))
            .select(*docs.columns))
