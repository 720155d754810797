"""Prefix trie of conversations: which openings they share, and what sharing would save.

Every distinct sequence of first turns is a node, so conversations that begin alike share a
path from the root. Sums over subtrees come from an Euler tour: each node has an arc that
enters it and one that leaves it, the arcs form one list around the tree, and a subtree's
sum is the difference of the list's sums at its node's two arcs.

A conversation may hold a large share of all turns, and a node a large share of all
conversations. Turns are therefore cut into slices of their order, whose totals are carried
from slice to slice, siblings are chained in buckets, and lists of ids are hashed in parts.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator
from hashlib import sha256

import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from claimscope.llm.list_ranking import ranked
from claimscope.llm.tables import written
from claimscope.llm.words import WORD_PATTERN

#: About so many siblings are chained by one task.
BUCKET_NODES = 1_000_000
#: Ids that agree but for so many last bits are joined before they are hashed.
ID_RANGE_BITS = 16
KEY = ("depth", "key_a", "key_b")


def _content(salt: int) -> Column:
    return F.xxhash64(F.coalesce("role", F.lit("")), F.coalesce("text", F.lit("")), F.lit(salt))


def _in_slices(turns: DataFrame) -> DataFrame:
    """``turns`` written in the order of their conversations, with the ``slice`` of each row."""
    turns = turns.where("conv_id is not null")
    return written(turns.repartitionByRange("conv_id", "turn", "content")
                   .withColumn("slice", F.spark_partition_id()), "conversation-slices")


def _running(turns: DataFrame, name: str, aggregate: Callable[[Column], Column], value: Column,
             combined: Callable[[Column, Column], Column]) -> DataFrame:
    """Adds ``name``, the aggregate of ``value`` over a conversation's turns up to each one."""
    inside = Window.partitionBy("conv_id", "slice").orderBy("turn", "content").rowsBetween(
        Window.unboundedPreceding, Window.currentRow)
    earlier = Window.partitionBy("conv_id").orderBy("slice").rowsBetween(Window.unboundedPreceding, -1)
    carried = (turns.groupBy("conv_id", "slice").agg(aggregate(value).alias("total"))
               .select("conv_id", "slice", aggregate(F.col("total")).over(earlier).alias("carried"))
               .where("carried is not null"))
    return (turns.withColumn(name, aggregate(value).over(inside)).join(carried, ["conv_id", "slice"], "left")
            .withColumn(name, combined(F.col(name), F.coalesce("carried", F.lit(0)))).drop("carried"))


def numbered_turns(turns: DataFrame) -> DataFrame:
    """``turns`` (conv_id, turn, role, text) with their ``position`` in the conversation, from 1.

    The order is by ``turn``, null first; equal ones follow each other by a hash of role and
    text. Rows without ``conv_id`` are left out.
    """
    sliced = _in_slices(turns.select("conv_id", "turn", "role", "text", _content(0).alias("content")))
    return (_running(sliced, "position", F.sum, F.lit(1).cast("long"), lambda a, b: a + b)
            .select("conv_id", "turn", "role", "text", "position"))


def _paths(turns: DataFrame) -> DataFrame:
    """Each conversation's nodes but the root: their key, their parent's, and words of the last turn.

    A node's key is the XOR of two 64-bit hashes of each turn with its position.
    """
    words = F.coalesce(F.regexp_count("text", F.lit(WORD_PATTERN)), F.lit(0)).cast("long")
    paths = _running(_in_slices(turns.select(
        "conv_id", "turn", words.alias("words"), _content(0).alias("content"), _content(1).alias("other"))),
        "depth", F.sum, F.lit(1).cast("long"), lambda a, b: a + b)
    for key, content in (("key_a", "content"), ("key_b", "other")):
        own = F.xxhash64("depth", content)
        paths = (_running(paths, key, F.bit_xor, own, lambda a, b: a.bitwiseXOR(b))
                 .withColumn(f"parent_{key}", F.col(key).bitwiseXOR(own)))
    return paths.select("conv_id", *KEY, "parent_key_a", "parent_key_b", "words")


def _next_siblings(nodes: DataFrame, buckets: int) -> tuple[DataFrame, DataFrame]:
    """Each node with its ``next_sibling``, and each parent with its ``first_child`` and ``n_children``.

    The order of siblings is free: by bucket, a hash of the node, and inside one by node.
    """
    children = nodes.where("parent is not null").select(
        "node", "parent", F.pmod(F.xxhash64("node"), F.lit(buckets)).alias("bucket"))
    firsts = children.groupBy("parent", "bucket").agg(F.min("node").alias("first"), F.count("*").alias("n"))
    next_bucket = F.lead("first").over(Window.partitionBy("parent").orderBy("bucket"))
    after = firsts.select("parent", "bucket", next_bucket.alias("next_first")).where("next_first is not null")
    following = F.lead("node").over(Window.partitionBy("parent", "bucket").orderBy("node"))
    chained = (children.withColumn("following", following).join(after, ["parent", "bucket"], "left")
               .select("node", F.coalesce("following", "next_first").alias("next_sibling")))
    parents = firsts.groupBy(F.col("parent").alias("node")).agg(
        F.min(F.struct("bucket", "first"))["first"].alias("first_child"), F.sum("n").alias("n_children"))
    return chained, parents


def _tour(nodes: DataFrame) -> DataFrame:
    """The arcs around the tree, each with the next one; those that enter carry the node's values.

    A node enters by arc ``2 * node`` and leaves by ``2 * node + 1``.
    """
    leave = 2 * F.col("node") + 1
    enters = F.struct((2 * F.col("node")).alias("element"), F.coalesce(2 * F.col("first_child"), leave).alias("following"),
                      F.col("first_child").isNull().cast("long").alias("leaves"), F.col("saved"))
    leaves = F.struct(leave.alias("element"), F.coalesce(2 * F.col("next_sibling"), 2 * F.col("parent") + 1, F.lit(-1)).alias("following"),
                      F.lit(0).cast("long").alias("leaves"), F.lit(0).cast("long").alias("saved"))
    return nodes.select(F.inline(F.array(enters, leaves)))


def _hashed(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """SHA-256 of each node's parts, comma-joined; the rows of a node follow each other."""
    node, digest = None, None
    for batch in batches:
        done = []
        for own, part in zip(*(column.to_pylist() for column in batch.columns)):
            if own != node:
                if digest:
                    done.append((node, digest.hexdigest()))
                node, digest = own, sha256(part.encode())
            else:
                digest.update(b"," + part.encode())
        yield pa.RecordBatch.from_pylist([{"node": n, "ends_sha256": d} for n, d in done], _HASHED)
    if digest:
        yield pa.RecordBatch.from_pylist([{"node": node, "ends_sha256": digest.hexdigest()}], _HASHED)


_HASHED = pa.schema([("node", pa.int64()), ("ends_sha256", pa.string())])


def _ends(ends: DataFrame) -> DataFrame:
    """``node`` and the hash of the ascending ids of the conversations that end there."""
    parts = (ends.groupBy("node", F.shiftright("conv_id", ID_RANGE_BITS).alias("part"))
             .agg(F.array_join(F.array_sort(F.collect_set("conv_id")).cast("array<string>"), ",").alias("ids")))
    return (parts.repartition("node").sortWithinPartitions("node", "part").select("node", "ids")
            .mapInArrow(_hashed, "node long, ends_sha256 string"))


def prefix_trie(turns: DataFrame, conversations: DataFrame | None = None,
                bucket_nodes: int = BUCKET_NODES) -> DataFrame:
    """One row for each distinct sequence of first turns of the conversations in ``turns``.

    ``turns`` holds ``conv_id``, ``turn``, ``role`` and ``text``, ordered as by
    :func:`numbered_turns`; a null role or text counts as empty, and other columns are
    ignored. ``conversations`` (conv_id) names all conversations if some have no turns. A node
    is known by ``conv_id``, the smallest that starts with its turns, and ``depth``, how many
    these are; the root has none. ``parent_conv_id`` is the parent's (null for the root),
    ``n_convs`` counts the conversations that start so, ``n_children`` the next nodes and
    ``n_leaves`` the childless ones in the subtree, the node included. ``saved_tokens`` are the
    words that the subtree's shared turns repeat. ``ends_sha256`` digests the ascending,
    comma-joined ids of the conversations that have no further turn. Without conversations
    there are no rows.
    """
    paths = written(_paths(turns), "conversation-paths")
    ids = paths.select("conv_id") if conversations is None else conversations.select("conv_id").where("conv_id is not null")
    zero = F.lit(0).cast("long")
    roots = ids.distinct().select("conv_id", *(zero.alias(c) for c in KEY), *(
        F.lit(None).cast("long").alias(f"parent_{c}") for c in KEY[1:]), zero.alias("words"))
    paths = paths.union(roots)
    keyed = written(paths.groupBy(*KEY).agg(
        F.min("conv_id").alias("conv_id"), F.count("*").alias("n_convs"), F.min("words").alias("words"),
        F.min("parent_key_a").alias("parent_key_a"), F.min("parent_key_b").alias("parent_key_b"))
        .withColumn("node", F.monotonically_increasing_id()), "trie-keys")
    parents = keyed.select((F.col("depth") + 1).alias("depth"), F.col("key_a").alias("parent_key_a"), F.col("key_b").alias("parent_key_b"),
                           F.col("node").alias("parent"), F.col("conv_id").alias("parent_conv_id"))
    nodes = keyed.join(parents, ["depth", "parent_key_a", "parent_key_b"], "left").select(
        "node", "conv_id", "depth", "parent", "parent_conv_id", "n_convs",
        ((F.col("n_convs") - 1) * F.col("words")).alias("saved"))
    siblings, families = _next_siblings(nodes, 1 + keyed.count() // bucket_nodes)
    nodes = written(nodes.join(siblings, "node", "left").join(families, "node", "left"), "trie-nodes")

    node = F.shiftright("element", 1).alias("node")
    sums = ranked(_tour(nodes)).groupBy(node).agg(*(
        (F.max(c) - F.min(c)).alias(name) for c, name in (("leaves", "n_leaves"), ("saved", "saved_tokens"))))
    last = paths.groupBy("conv_id").agg(F.max(F.struct(*KEY)).alias("last")).select("conv_id", "last.*")
    ends = last.join(keyed.select(*KEY, "node"), [*KEY]).select("node", "conv_id")
    return (nodes.join(sums, "node").join(_ends(ends), "node", "left").select(
        "conv_id", "depth", "parent_conv_id", "n_convs", F.coalesce("n_children", zero).alias("n_children"),
        "n_leaves", "saved_tokens", F.coalesce("ends_sha256", F.lit(sha256(b"").hexdigest())).alias("ends_sha256")))
