"""Near-duplicate documents by MinHash, odd sketches and exact comparison.

A document is the set of its five-word shingles. Two documents are linked when
the intersection of their sets is at least ``percent`` of the union, and all
documents that links connect form one group.

1. One pass over the texts gives every set its MinHash samples, as hashes of
   bands of samples, and an odd sketch: each sample flips one bit of a bitmap, so
   the XOR of two bitmaps shows how many samples differ, most precisely when few do.
2. Documents with equal sets become one node. Nodes that share a band are
   candidates. In each band's bucket every node is paired with one pivot, which
   gives as many pairs as members, not their square.
3. The odd sketches drop pairs that are clearly less similar; the full sets of the
   others are compared.
4. Where a bucket still spans several groups, its members meet again by their rarest
   shingles, of which similar sets must share one, and are compared in the same way. So
   no link between groups is lost to the pivots, and a passage that very many documents
   contain brings none of them together.
"""

from __future__ import annotations

import math
from itertools import batched

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from claimscope.llm.components import connected_components
from claimscope.llm.tables import written
from claimscope.llm.words import (LOWER, gram_hashes, mixed, span_hashes, text_chunks,
                                  word_bounds)
from claimscope.sources.tables import read_table

SHINGLE_WORDS = 5
BAND_ROWS = 8
#: Accepted probability that two sets just at the threshold share no band.
MISS_PROBABILITY = 1e-5
SKETCH_BITS = 512
#: By how much an odd sketch may underestimate a similarity (over four standard deviations).
SKETCH_MARGIN = 0.12


def band_count(percent: int) -> int:
    """Bands needed for sets of ``percent`` similarity to share at least one."""
    return math.ceil(math.log(MISS_PROBABILITY) / math.log(1 - (percent / 100) ** BAND_ROWS))


def shingle_sets(texts: pa.Array):
    """Sorted distinct shingle hashes of each text, A-Z in lower case.

    A text of fewer than five words has one shingle, of all its words; without
    words, or null, it has none.
    """
    for data, offsets in text_chunks(texts):
        data = LOWER[data]
        starts, ends, first = word_bounds(data, offsets)
        hashes = span_hashes(data, starts, ends)
        for begin, end in zip(first[:-1], first[1:]):
            size = min(SHINGLE_WORDS, end - begin)
            yield np.unique(gram_hashes(hashes[begin:end], size)) if size else hashes[:0]


class Signer:
    """MinHash bands and odd sketch of shingle sets."""

    def __init__(self, bands: int):
        self.bands = bands
        random = np.random.default_rng(11)
        samples = bands * BAND_ROWS
        self.factors = random.integers(0, 2**31, samples, dtype=np.uint32) * np.uint32(2) + np.uint32(1)
        self.shifts = random.integers(0, 2**32, samples, dtype=np.uint32)
        self.salts = random.integers(0, 2**63, samples, dtype=np.uint64)
        self.row_factors = random.integers(0, 2**62, BAND_ROWS, dtype=np.uint64) * np.uint64(2) + np.uint64(1)

    def minima(self, shingles: np.ndarray) -> np.ndarray:
        """The smallest value of each of the hash functions over the set."""
        values = (shingles >> np.uint64(32)).astype(np.uint32)
        least = np.full(len(self.factors), 2**32 - 1, np.uint32)
        for at in range(0, len(values), 256):
            hashed = values[at:at + 256, None] * self.factors
            hashed += self.shifts
            np.minimum(least, hashed.min(axis=0), out=least)
        return least

    def sign(self, shingles: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        samples = self.minima(shingles).astype(np.uint64)
        rows = samples.reshape(self.bands, BAND_ROWS) * self.row_factors
        bands = mixed(rows.sum(axis=1) + self.salts[:self.bands])
        bits = mixed(samples + self.salts) % np.uint64(SKETCH_BITS)
        odd = np.bincount(bits.astype(np.int64), minlength=SKETCH_BITS) & 1
        return bands.view(np.int64), np.packbits(odd.astype(np.uint8)).view(np.int64)


def set_id(shingles: np.ndarray) -> bytes:
    """128 bits that tell a set from any other."""
    sums = [mixed(shingles ^ np.uint64(salt)).sum(dtype=np.uint64) for salt in (0x51ED, 0xA7C3)]
    return np.array(sums, np.uint64).tobytes()


def signature(text: Column, percent: int) -> Column:
    """Struct of ``n_shingles``, ``set_id``, ``bands`` and ``sketch``; the last three are
    null for a text without words."""
    bands = band_count(percent)

    @F.arrow_udf("n_shingles long, set_id binary, bands array<long>, sketch array<long>")
    def sign(texts: pa.Array) -> pa.Array:
        signer = Signer(bands)
        sizes, ids, keys, sketches = [], [], [], []
        for shingles in shingle_sets(texts):
            sizes.append(len(shingles))
            band, sketch = signer.sign(shingles) if len(shingles) else (None, None)
            ids.append(set_id(shingles) if len(shingles) else None)
            keys.append(band)
            sketches.append(sketch)
        return pa.StructArray.from_arrays(
            [pa.array(sizes, pa.int64()), pa.array(ids, pa.binary()),
             pa.array(keys, pa.list_(pa.int64())), pa.array(sketches, pa.list_(pa.int64()))],
            names=["n_shingles", "set_id", "bands", "sketch"])

    return sign(text)


def full_sets(texts: pa.Array) -> pa.Array:
    """Each text's set id with the whole set."""
    ids, parts = [], [pa.array([], pa.list_(pa.int64()))]
    for several in batched(shingle_sets(texts), 100):
        ids += [set_id(s) for s in several]
        parts.append(pa.array([s.view(np.int64) for s in several], pa.list_(pa.int64())))
    return pa.StructArray.from_arrays([pa.array(ids, pa.binary()), pa.concat_arrays(parts)],
                                      names=["set_id", "shingles"])


def sketch_similarity(a: Column, b: Column, samples: int) -> Column:
    """Similarity that two odd sketches of ``samples`` samples suggest."""
    differing = F.aggregate(F.zip_with(a, b, lambda x, y: F.bit_count(x.bitwiseXOR(y))),
                            F.lit(0), lambda total, n: total + n)
    share = F.least(2 * differing / SKETCH_BITS, F.lit(0.999))
    flipped = -SKETCH_BITS / 2 * F.log(1 - share)
    return 1 - flipped / (2 * samples)


def _with_both(pairs: DataFrame, values: DataFrame, column: str) -> DataFrame:
    """``pairs`` (a, b) with ``column`` of both nodes as ``a_column`` and ``b_column``."""
    for side in ("a", "b"):
        pairs = pairs.join(values.select(F.col("set_id").alias(side),
                                         F.col(column).alias(f"{side}_{column}")), side)
    return pairs


def _links(pairs: DataFrame, nodes: DataFrame, sets: DataFrame, percent: int) -> DataFrame:
    """The pairs of nodes whose full sets reach the threshold."""
    samples = band_count(percent) * BAND_ROWS
    near = (_with_both(pairs, nodes, "sketch")
            .where(sketch_similarity(F.col("a_sketch"), F.col("b_sketch"), samples)
                   >= percent / 100 - SKETCH_MARGIN).select("a", "b"))
    shared = F.size(F.array_intersect("a_shingles", "b_shingles"))
    union = F.size("a_shingles") + F.size("b_shingles") - F.col("shared")
    return (_with_both(near, sets, "shingles").withColumn("shared", shared)
            .where(100 * F.col("shared") >= percent * union).select("a", "b"))


def _ordered(a: str, b: str) -> list[Column]:
    return [F.least(a, b).alias("a"), F.greatest(a, b).alias("b")]


def _rare_shingles(undecided: DataFrame, sets: DataFrame, percent: int) -> DataFrame:
    """The rarest shingles of each set, as many as two linked sets must share one of.

    ``place`` is the shingle's place in the set when the rarest come first. Shingles of a
    single set count for the places but are left out.
    """
    shingles = undecided.join(sets, "set_id").select(
        "set_id", "root", F.size("shingles").alias("size"), F.explode("shingles").alias("shingle"))
    shared = shingles.groupBy("shingle").agg(F.count("*").alias("n")).where("n > 1")
    own = Window.partitionBy("set_id")
    single = F.col("size") - F.count("*").over(own)
    place = single + F.row_number().over(own.orderBy("n", "shingle"))
    return (shingles.join(shared, "shingle").withColumn("place", place)
            .where(F.col("place") <= F.col("size") - F.ceil(percent * F.col("size") / 100) + 1)
            .select("shingle", "set_id", "root", "size", "place"))


def _pairs_between_groups(undecided: DataFrame, sets: DataFrame, percent: int) -> DataFrame:
    """Pairs of ``undecided`` sets (set_id, root) of different groups that may be linked.

    Of the sets with a rare shingle in common, those outside one group are paired with
    the others, so a large group is never paired with itself. Two linked sets share at
    least ``needed`` shingles, hence the first that they share has that many places from
    it to the end of each set.
    """
    rare = written(_rare_shingles(undecided, sets, percent), "near-duplicate-rare-shingles")
    any_root = F.min(F.struct(F.xxhash64("shingle", "set_id"), "root"))["root"]
    pivots = (rare.groupBy("shingle")
              .agg(any_root.alias("pivot_root"), F.min("root").alias("a"), F.max("root").alias("b"))
              .where("a <> b").select("shingle", "pivot_root"))
    rare = rare.join(pivots, "shingle")
    outside = rare.where("root <> pivot_root").select(
        "shingle", *(F.col(c).alias(f"out_{c}") for c in ("set_id", "root", "size", "place")))
    needed = F.ceil(percent * (F.col("size") + F.col("out_size")) / (100 + percent))
    alike = needed <= F.least(F.col("size") - F.col("place"), F.col("out_size") - F.col("out_place")) + 1
    return (rare.join(outside, "shingle").where(alike)
            .where("root <> out_root and (root = pivot_root or set_id > out_set_id)")
            .select(*_ordered("set_id", "out_set_id")).distinct())


def near_duplicate_groups(docs: DataFrame, percent: int = 80) -> DataFrame:
    """``doc_id``, ``n_shingles`` and ``component_id`` of every row of ``docs`` (doc_id, text).

    ``component_id`` is the smallest ``doc_id`` that links of at least ``percent``
    similarity reach. Null or wordless texts have no shingles and stay alone. Rows
    that repeat come back as often; a null ``doc_id`` is never the smallest unless
    its whole group lacks ids. Other columns are ignored.
    """
    signed = written(docs.select("doc_id", signature(F.col("text"), percent).alias("s"))
                     .select("doc_id", "s.*"), "near-duplicate-signatures")
    nodes = written(signed.where("set_id is not null").groupBy("set_id").agg(
        F.min("doc_id").alias("first_doc"), F.any_value("bands").alias("bands"),
        F.any_value("sketch").alias("sketch")), "near-duplicate-nodes")

    members = nodes.select("set_id", F.explode("bands").alias("band"))
    spread = F.struct(F.xxhash64("band", "set_id"), F.col("set_id").alias("pivot"))
    buckets = (members.groupBy("band").agg(F.count("*").alias("n"), F.min(spread).alias("least"))
               .where("n > 1").select("band", "least.pivot"))
    members = written(members.join(buckets, "band"), "near-duplicate-buckets")

    wanted = (nodes.join(members.select("set_id").distinct(), "set_id", "left_semi")
              .select(F.col("first_doc").alias("wanted")).distinct())
    texts = docs.select("doc_id", "text").join(
        wanted, F.col("doc_id").eqNullSafe(F.col("wanted")), "left_semi")
    full_set = F.arrow_udf(full_sets, "set_id binary, shingles array<long>")
    sets = written(texts.select(full_set("text").alias("s")).select("s.*")
                   .dropDuplicates(["set_id"]), "near-duplicate-sets")

    pairs = members.where("set_id <> pivot").select(*_ordered("set_id", "pivot")).distinct()
    links = written(_links(pairs, nodes, sets, percent), "near-duplicate-links")
    roots = connected_components(links)

    root = F.coalesce("root", "set_id")
    grouped = (members.join(roots.withColumnRenamed("node", "set_id"), "set_id", "left")
               .select("band", "set_id", "pivot", root.alias("root")))
    split = grouped.groupBy("band").agg(F.min("root").alias("a"), F.max("root").alias("b")).where("a <> b")
    undecided = written(grouped.join(split, "band", "left_semi").select("set_id", "root").distinct(),
                        "near-duplicate-undecided")
    rest = _pairs_between_groups(undecided, sets, percent)
    links = links.union(_links(rest, nodes, sets, percent))
    roots = connected_components(links)

    labels = (nodes.select("set_id", "first_doc")
              .join(roots.withColumnRenamed("node", "set_id"), "set_id", "left")
              .select("set_id", "first_doc", root.alias("root")))
    smallest = labels.groupBy("root").agg(F.min("first_doc").alias("smallest"))
    labels = labels.join(smallest, "root").select("set_id", "smallest")
    return signed.join(labels, "set_id", "left").select(
        "doc_id", "n_shingles", F.coalesce("smallest", "doc_id").alias("component_id"))


def near_duplicate_report(spark: SparkSession, base_dir: str, percent: int = 85) -> DataFrame:
    """Near-duplicate group of every document, and whether it is the one to keep."""
    groups = near_duplicate_groups(read_table(spark, base_dir, "documents"), percent)
    return groups.withColumn("kept", F.col("doc_id").eqNullSafe(F.col("component_id")))


def one_of_each_group(docs: DataFrame, percent: int = 80) -> DataFrame:
    """The rows of ``docs`` whose ``doc_id`` is the smallest of its near-duplicate group.

    Rows that share a ``doc_id`` stay or go together.
    """
    groups = near_duplicate_groups(docs, percent)
    kept = (groups.where(F.col("doc_id").eqNullSafe(F.col("component_id")))
            .select(F.col("doc_id").alias("_kept")).distinct())
    return docs.join(kept, docs["doc_id"].eqNullSafe(kept["_kept"]), "left_semi")
