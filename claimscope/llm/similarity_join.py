"""Groups of texts whose shingle sets are similar, by adaptive multi-match prefixes.

Two documents are linked when the intersection of their sets of five-word shingles is at
least ``percent`` of the union. Order all shingles somehow, and let ``spare`` be the number
of a set's shingles that a linked set may lack. The first ``spare + matches`` shingles of
both sets then have at least ``matches`` in common. This holds for any number of matches, so
a longer prefix meets more sets by chance but demands more of them.

1. A first prefix, of the least hashes, drops the sets that share too few of its shingles
   with any other set. Only a shingle's lowest and highest owner are kept for that, never
   a list of its owners.
2. The others are ordered by frequency, the rarest shingles first. Sets that share one of
   their first ``spare + 1`` shingles are candidates. Before two are compared as a whole, their
   prefixes must match; each set takes the number of matches for which these two steps should
   cost its candidates least.
3. Each set is a candidate for one pivot for each shingle. This joins large groups of copies
   with as many comparisons as there are rows, not their square.
4. Then come all candidates of different groups. Sets of one group are no longer compared, as
   a link between them would change nothing.
"""

from __future__ import annotations

from itertools import batched

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from claimscope.llm.components import connected_components
from claimscope.llm.near_duplicates import full_sets, set_id, shingle_sets
from claimscope.llm.tables import written
from claimscope.sources.tables import read_table

#: Matches that the first prefix demands, in percent of the set.
FIRST_MATCHES_PERCENT = 5

SIGNATURE_TYPE = "n_shingles long, set_id binary, prefix array<long>, unmatched long"


def least_shared(size, percent: int):
    """Shingles that a set of ``size`` shares with any set linked to it."""
    return -(-percent * size // 100)


def first_prefix(size: int, percent: int) -> tuple[int, int]:
    """Length of the first prefix, and how many of its shingles may belong to no other set.

    A linked set may be smaller and so demand fewer matches, but has at least as many
    shingles as both share.
    """
    shared = least_shared(size, percent)
    length = size - shared + least_shared(size, FIRST_MATCHES_PERCENT)
    return length, length - least_shared(shared, FIRST_MATCHES_PERCENT)


def signatures(texts: pa.Array, percent: int) -> pa.Array:
    """Size, id and first prefix of each text's set; the last two are null without words."""
    sizes, ids, unmatched, prefixes = [], [], [], [pa.array([], pa.list_(pa.int64()))]
    for several in batched(shingle_sets(texts), 100):
        cuts = [first_prefix(len(s), percent) for s in several]
        sizes += map(len, several)
        ids += [set_id(s) if len(s) else None for s in several]
        unmatched += [most for _, most in cuts]
        prefixes.append(pa.array([s[:length].view(np.int64) if len(s) else None
                                  for s, (length, _) in zip(several, cuts)], pa.list_(pa.int64())))
    return pa.StructArray.from_arrays(
        [pa.array(sizes, pa.int64()), pa.array(ids, pa.binary()), pa.concat_arrays(prefixes),
         pa.array(unmatched, pa.int64())], names=["n_shingles", "set_id", "prefix", "unmatched"])


def cheapest_matches(owners: np.ndarray, spare: int, size: int) -> int:
    """Number of matches for which a set of ``size`` costs its candidates least.

    ``owners`` says how many sets have each shared shingle, rarest first. Those that have one
    of the first ``spare + 1`` are candidates and read the prefix. Of the sets met in the whole
    prefix, at most one in ``matches`` has so many of its shingles, and reads the whole set.
    """
    met = np.cumsum(owners)[spare:]
    matches = np.arange(1, len(met) + 1)
    return int(matches[np.argmin(met[0] * (spare + matches) + met / matches * size)])


def adaptive_prefixes(shared: pa.Array, spare: pa.Array, size: pa.Array) -> pa.Array:
    """Number of matches and prefix of each set, from its ``shared`` shingles (owners, shingle)."""
    cuts = shared.offsets.to_numpy()
    owners, shingles = (v.to_numpy() for v in shared.values.flatten())
    matches, prefixes = [], []
    for begin, end, own, whole in zip(cuts[:-1], cuts[1:], spare.to_pylist(), size.to_pylist()):
        matches.append(cheapest_matches(owners[begin:end], own, whole))
        prefixes.append(shingles[begin:begin + own + matches[-1]])
    return pa.StructArray.from_arrays(
        [pa.array(matches, pa.int64()), pa.array(prefixes, pa.list_(pa.int64()))], names=["matches", "prefix"])


def _promising(signed: DataFrame, nodes: DataFrame) -> DataFrame:
    """The ``nodes`` that share enough of their first prefix with other sets.

    A shingle whose lowest and highest owner agree belongs to one set only. Sets are told
    apart by 64-bit hashes here, which keeps the rows short.
    """
    key = F.xxhash64("set_id")
    owners = signed.where("set_id is not null").select(key.alias("key"), F.explode("prefix").alias("shingle"))
    alone = (owners.groupBy("shingle").agg(F.min("key").alias("key"), F.max("key").alias("last"))
             .where("key = last").groupBy("key").agg(F.count("*").alias("alone")))
    return (nodes.withColumn("key", key).join(alone, "key", "left")
            .where("alone is null or alone <= unmatched").select("node", "set_id", "first_doc"))


def _whole_sets(docs: DataFrame, nodes: DataFrame) -> DataFrame:
    """``node`` and all ``shingles`` of the ``nodes``, each from one of its documents."""
    wanted = nodes.select(F.col("first_doc").alias("wanted")).distinct()
    texts = docs.select("doc_id", "text").join(wanted, F.col("doc_id").eqNullSafe(F.col("wanted")), "left_semi")
    sets = texts.select(F.arrow_udf(full_sets, "set_id binary, shingles array<long>")("text").alias("s")).select("s.*")
    return sets.join(nodes.select("node", "set_id"), "set_id").dropDuplicates(["node"]).select("node", "shingles")


def _prefixes(sets: DataFrame, percent: int) -> DataFrame:
    """``node``, ``size``, ``spare``, number of ``matches`` and ``prefix`` of the sets that share enough.

    Of the shingles that a linked set may lack, those that no other set has come first. They are
    left out of the prefix, and ``spare`` counts the others.
    """
    owned = sets.select("node", F.size("shingles").alias("size"), F.explode("shingles").alias("shingle"))
    shared = owned.groupBy("shingle").agg(F.count("*").alias("owners")).where("owners > 1")
    listed = owned.join(shared, "shingle").groupBy("node", "size").agg(
        F.sort_array(F.collect_list(F.struct("owners", "shingle"))).alias("shared"))
    spare = F.size("shared") - F.ceil(percent * F.col("size") / 100)
    choose = F.arrow_udf(adaptive_prefixes, "matches long, prefix array<long>")
    return (listed.withColumn("left", F.size("shared")).withColumn("spare", spare).where("spare >= 0")
            .select("node", "size", "left", "spare", choose("shared", "spare", "size").alias("p"))
            .select("node", "size", "left", "spare", "p.*"))


def _with_both(pairs: DataFrame, values: DataFrame, *columns: str) -> DataFrame:
    """``pairs`` (a, b) with the ``columns`` of both nodes, named ``a_<column>`` and ``b_<column>``."""
    for side in ("a", "b"):
        pairs = pairs.join(values.select(F.col("node").alias(side), *(F.col(c).alias(f"{side}_{c}") for c in columns)), side)
    return pairs


def _linked(pairs: DataFrame, prefixes: DataFrame, sets: DataFrame, percent: int) -> DataFrame:
    """The pairs whose prefixes match and whose whole sets are similar enough."""
    matching = (_with_both(pairs, prefixes, "matches", "prefix")
                .where(F.size(F.array_intersect("a_prefix", "b_prefix")) >= F.least("a_matches", "b_matches")).select("a", "b"))
    shared = F.size(F.array_intersect("a_shingles", "b_shingles"))
    return (_with_both(matching, sets, "shingles").withColumn("shared", shared)
            .where(100 * F.col("shared") >= percent * (F.size("a_shingles") + F.size("b_shingles") - F.col("shared")))
            .select("a", "b"))


def _ordered(a: str, b: str) -> list[Column]:
    return [F.least(a, b).alias("a"), F.greatest(a, b).alias("b")]


def _first_shingles(prefixes: DataFrame) -> DataFrame:
    """The shingles among which two linked sets have their first common one.

    ``onward`` counts the set's shared shingles from there to the end of its order, ``alone``
    those that no other set has.
    """
    first = F.slice("prefix", F.lit(1), (F.col("spare") + 1).cast("int"))
    return (prefixes.select("node", "size", "left", F.posexplode(first).alias("place", "shingle"))
            .select("node", "size", "shingle", (F.col("left") - F.col("place")).alias("onward"),
                    (F.col("size") - F.col("left")).alias("alone")))


def _pairs_with_pivots(first: DataFrame) -> DataFrame:
    """Each set with the pivots of its first shingles.

    The pivot has the smallest share of shingles of its own. Among changed copies of a text
    that is the one changed least, to which most others are similar.
    """
    own = F.struct((F.col("alone") / F.col("size")).alias("share"), F.xxhash64("node"), "node")
    pivots = first.groupBy("shingle").agg(F.min(own)["node"].alias("pivot"))
    return first.join(pivots, "shingle").where("node <> pivot").select(*_ordered("node", "pivot")).distinct()


def _pairs_between_groups(first: DataFrame, roots: DataFrame, percent: int) -> DataFrame:
    """Candidates of different groups (node, root).

    Of the sets with a shingle in common, those outside one group are paired with the
    others, so a large group is never paired with itself. If the shingle is the first that
    two linked sets share, all they share comes from there on.
    """
    rows = first.join(roots, "node", "left").withColumn("root", F.coalesce("root", "node"))
    split = rows.groupBy("shingle").agg(
        F.min(F.struct(F.xxhash64("shingle", "node"), "root"))["root"].alias("main"),
        F.min("root").alias("low"), F.max("root").alias("high")).where("low <> high").select("shingle", "main")
    rows = written(rows.join(split, "shingle"), "similarity-between-groups")
    outside = rows.where("root <> main").select("shingle", *(F.col(c).alias(f"other_{c}") for c in ("node", "root", "size", "onward")))
    needed = F.ceil(percent * (F.col("size") + F.col("other_size")) / (100 + percent))
    return (rows.join(outside, "shingle").where(needed <= F.least("onward", "other_onward"))
            .where("root <> other_root and (root = main or node > other_node)")
            .select(*_ordered("node", "other_node")).distinct())


def similar_groups(docs: DataFrame, percent: int = 80) -> DataFrame:
    """``doc_id``, ``n_shingles`` and ``component_id`` of every row of ``docs`` (doc_id, text).

    ``component_id`` is the smallest ``doc_id`` that links reach. A-Z count as lower case; a
    text of fewer than five words has one shingle, of all its words. Null or wordless texts
    have none and stay alone. Rows that repeat come back as often; a null ``doc_id`` is never
    the smallest unless its whole group lacks ids. Other columns are ignored.
    """
    sign = F.arrow_udf(lambda texts: signatures(texts, percent), SIGNATURE_TYPE)
    signed = written(docs.select("doc_id", sign("text").alias("s")).select("doc_id", "s.*"), "similarity-signatures")
    nodes = written(signed.where("set_id is not null").groupBy("set_id")
                    .agg(F.min("doc_id").alias("first_doc"), F.min("unmatched").alias("unmatched"))
                    .withColumn("node", F.monotonically_increasing_id()), "similarity-nodes")
    promising = written(_promising(signed, nodes), "similarity-promising")
    sets = written(_whole_sets(docs, promising), "similarity-sets")
    prefixes = written(_prefixes(sets, percent), "similarity-prefixes")

    first = written(_first_shingles(prefixes), "similarity-first-shingles")
    links = written(_linked(_pairs_with_pivots(first), prefixes, sets, percent), "similarity-links")
    roots = connected_components(links).select("node", "root")
    more = _linked(_pairs_between_groups(first, roots, percent), prefixes, sets, percent)
    roots = connected_components(links.union(more))

    labels = (nodes.join(roots, "node", "left")
              .select("set_id", "first_doc", F.coalesce("root", "node").alias("root")))
    smallest = labels.groupBy("root").agg(F.min("first_doc").alias("smallest"))
    labels = labels.join(smallest, "root").select("set_id", "smallest")
    return signed.join(labels, "set_id", "left").select(
        "doc_id", "n_shingles", F.coalesce("smallest", "doc_id").alias("component_id"))


def similarity_report(spark: SparkSession, base_dir: str) -> DataFrame:
    """Group of similar texts of every document, at 80 percent similarity."""
    return similar_groups(read_table(spark, base_dir, "documents"))
