"""The trie of conversation prefixes: which conversations begin alike, and how many tokens a shared prefix saves.

A node stands for one sequence of first turns. Totals over a node's subtree are
rolled up in bands of 8 levels: every node adds its values to its ancestors
within its band only. The tops of the bands form a smaller trie of their own,
rolled up in the same way; their complete totals then go to their ancestors in the band
above. So a value travels to 8 ancestors at most at a time, and the number of rounds grows
with the logarithm of the longest conversation.
"""

from __future__ import annotations

from collections.abc import Iterable, Iterator
from hashlib import sha256

import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from linkgauge.runtime import broadcast_if_small, materialize, shuffle_partitions

BAND = 8
"""Levels of a band."""

MANY_CHILDREN = 10_000
"""Nodes with as many children are looked up in a table of their own, so that their children stay spread over the tasks."""

LISTED_IDS = 10_000
"""Range of conversation ids that are joined to one piece of text at a time."""


def sorted_turns(turns: DataFrame, *order: str | Column) -> DataFrame:
    """``turns`` with ``part`` and ``at``, which give their place in ``order`` within each ``conv_id``.

    Rows are sorted by range, so a conversation of any length is spread over the tasks.
    """
    order = ["conv_id", *order]
    ranged = turns.repartitionByRange(shuffle_partitions(turns.sparkSession), *order).sortWithinPartitions(*order)
    return materialize(ranged.withColumn("part", F.spark_partition_id()).withColumn("at", F.monotonically_increasing_id()),
                       "sorted-turns")


def running(rows: DataFrame, combine, add, **values: Column) -> DataFrame:
    """Running values of ``sorted_turns`` within each conversation; ``combine`` is ``F.sum`` or ``F.bit_xor`` and
    ``add`` the same for two columns."""
    stretch = Window.partitionBy("conv_id", "part").orderBy("at").rowsBetween(Window.unboundedPreceding, 0)
    earlier = Window.partitionBy("conv_id").orderBy("part").rowsBetween(Window.unboundedPreceding, -1)
    totals = rows.groupBy("conv_id", "part").agg(*(combine(v).alias(name) for name, v in values.items()))
    before = totals.select(F.col("conv_id").alias("_conv"), F.col("part").alias("_part"),
                           *(combine(name).over(earlier).alias(f"_{name}") for name in values))
    # Of the conversations in a part, one at most goes on from an earlier part: no more rows than parts.
    before = F.broadcast(before.filter(F.col(f"_{next(iter(values))}").isNotNull()))
    local = rows.select("*", *(combine(v).over(stretch).alias(name) for name, v in values.items()))
    return local.join(before, (F.col("part") == F.col("_part")) & F.col("conv_id").eqNullSafe(F.col("_conv")), "left").select(
        *rows.columns, *(add(F.col(name), F.coalesce(f"_{name}", F.lit(0))).alias(name) for name in values))


def numbered_turns(turns: DataFrame, turn_col: str = "turn") -> DataFrame:
    """``conv_id, place, role, text`` with places from 1 in the order of ``turn_col``.

    Turns without a number come first, those with equal ones in a fixed order.
    Null roles and texts become empty.
    """
    filled = turns.select("conv_id", F.col(turn_col).alias("turn"), *(F.coalesce(c, F.lit("")).alias(c) for c in ("role", "text")))
    rows = sorted_turns(filled, F.col("turn").asc_nulls_first(), F.xxhash64("role", "text"))
    return running(rows, F.sum, lambda a, b: a + b, place=F.lit(1)).select("conv_id", "place", "role", "text")


def _prefixes(turns: DataFrame, turn_col: str) -> DataFrame:
    """``conv_id, depth, node, words`` for every turn; ``node`` holds two hashes of all turns up to this one."""
    role, text = (F.coalesce(c, F.lit("")) for c in ("role", "text"))
    hashed = turns.select("conv_id", F.col(turn_col).alias("turn"), F.xxhash64(role, text).alias("h1"),
                          F.xxhash64(F.lit(1), text, role).alias("h2"), F.regexp_count(text, F.lit(r"[^\x20\x09-\x0D]+")).alias("words"))
    rows = sorted_turns(hashed, F.col("turn").asc_nulls_first(), "h1", "h2")
    placed = running(rows, F.sum, lambda a, b: a + b, depth=F.lit(1))
    chained = running(placed, F.bit_xor, lambda a, b: a.bitwiseXOR(b), k1=F.xxhash64("depth", "h1"), k2=F.xxhash64("depth", "h2"))
    own = F.struct(F.col("k1").bitwiseXOR(F.xxhash64("depth", "h1")).alias("k1"), F.col("k2").bitwiseXOR(F.xxhash64("depth", "h2")).alias("k2"))
    return chained.select("conv_id", F.col("depth").cast("long").alias("depth"), F.struct("k1", "k2").alias("node"), own.alias("parent"),
                          F.col("words").cast("long").alias("words"))


def _subtree_totals(nodes: DataFrame, paths: DataFrame, deepest: int, values: list[str]) -> DataFrame:
    """``node`` with its ``values`` summed over its subtree.

    ``paths`` lists the nodes of every conversation by ``depth``, and
    ``conv_id`` of a node is one of the conversations that pass it.
    """
    band = F.floor(F.col("depth") / BAND)
    steps = materialize(paths.groupBy("conv_id", band.alias("band")).agg(F.collect_list(F.struct("depth", "node")).alias("steps"))
                        .withColumnRenamed("conv_id", "_conv"), "trie-bands")
    same = F.col("conv_id").eqNullSafe(F.col("_conv"))
    inside = F.filter("steps", lambda s: s["depth"] <= F.col("depth"))
    summed = [F.sum(v).alias(v) for v in values]
    own = nodes.join(steps, same & (band == F.col("band"))).select(F.explode(inside["node"]).alias("node"), *values)
    if deepest < BAND:
        return own.groupBy("node").agg(*summed)
    own = materialize(own.groupBy("node").agg(*summed), "trie-sums")

    tops = nodes.filter(F.col("depth") % BAND == 0).drop(*values).join(own, "node").withColumn("depth", band)
    above = paths.filter(F.col("depth") % BAND == 0).withColumn("depth", band)
    complete = _subtree_totals(tops, above, deepest // BAND, values)
    passed_on = tops.filter("depth > 0").select("node", "conv_id", "depth").join(complete, "node").join(
        steps, same & (F.col("depth") - 1 == F.col("band"))).select(F.explode("steps.node").alias("node"), *values)
    return own.union(passed_on).groupBy("node").agg(*summed)


def _digests(ends: DataFrame) -> DataFrame:
    """``node`` and the SHA-256 (hex) of the ascending, comma-joined ids of the conversations that end there."""
    text = F.array_join(F.transform(F.array_sort(F.collect_list(F.struct("conv_id"))),
                                    lambda c: F.coalesce(c["conv_id"].cast("string"), F.lit(""))), ",")
    listed = (ends.groupBy("node", F.floor(F.col("conv_id") / LISTED_IDS).alias("range")).agg(text.alias("ids"))
              .select("node.k1", "node.k2", "range", "ids"))

    def digest(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        current, state = None, None
        for batch in batches:
            done = []
            for k1, k2, ids in zip(*(batch.column(c).to_pylist() for c in ("k1", "k2", "ids"))):
                if (k1, k2) == current:
                    state.update(b"," + ids.encode())
                else:
                    if current:
                        done.append((*current, state.hexdigest()))
                    current, state = (k1, k2), sha256(ids.encode())
            if done:
                yield pa.RecordBatch.from_pylist([dict(zip(("k1", "k2", "digest"), d)) for d in done])
        if current:
            yield pa.RecordBatch.from_pylist([dict(zip(("k1", "k2", "digest"), (*current, state.hexdigest())))])

    key = ["k1", "k2"]
    return (listed.repartition(*key).sortWithinPartitions(*key, F.col("range").asc_nulls_first())
            .mapInArrow(digest, "k1 long, k2 long, digest string").select(F.struct(*key).alias("node"), F.col("digest").alias("ends_sha256")))


def prefix_trie(turns: DataFrame, conversations: DataFrame | None = None, turn_col: str = "turn") -> DataFrame:
    """One row for every distinct sequence of first turns (role and text), from the root without turns on.

    Returns ``conv_id`` (the smallest conversation that starts so), ``depth`` (turns),
    ``parent_conv_id`` (that of the sequence without its last turn), ``n_convs``
    (conversations that start so), ``n_children``, ``n_leaves`` (sequences without
    continuation in the subtree), ``saved_tokens`` (words that need not be read again when
    every distinct prefix of the subtree is read once) and ``ends_sha256`` (digest of the
    ids of the conversations that end here).

    ``turns`` has ``conv_id`` (an integer), ``role``, ``text`` and ``turn_col``;
    other columns don't matter. Turns are ordered by ``turn_col``, those
    without one first and those with equal ones in a fixed order; repeated rows are
    turns like others. Null roles and texts count as empty. Turns without a ``conv_id`` form
    one conversation, whose id is null where no other starts alike and an empty text in the digest.
    ``conversations`` may list further ids in its column ``conv_id``, for conversations without turns;
    they end at the root. Without any conversation there is no row. Sequences are told apart by 128 bits of hashes.
    """
    prefixes = materialize(_prefixes(turns, turn_col), "conversation-prefixes")
    ids = prefixes.select("conv_id")
    ids = (ids if conversations is None else ids.union(conversations.select("conv_id"))).distinct()
    root = F.struct(F.lit(0).cast("long").alias("k1"), F.lit(0).cast("long").alias("k2"))
    none = F.lit(None).cast("struct<k1:bigint,k2:bigint>")
    zero = F.lit(0).cast("long")
    paths = prefixes.union(ids.select("conv_id", zero, root, none, zero))

    nodes = paths.groupBy("node").agg(F.min("conv_id").alias("conv_id"), F.first("depth").alias("depth"),
                                      F.first("parent").alias("parent"), F.count(F.lit(1)).alias("n_convs"), F.first("words").alias("words"))
    nodes = materialize(nodes, "trie-nodes")
    children = nodes.filter("parent is not null").groupBy(F.col("parent").alias("node")).agg(F.count(F.lit(1)).alias("n_children"))
    nodes = materialize(nodes.join(children, "node", "left").withColumn("n_children", F.coalesce("n_children", zero)), "trie-nodes")

    deepest = nodes.agg(F.max("depth")).first()[0] or 0
    valued = nodes.select("node", "conv_id", "depth", (F.col("n_children") == 0).cast("long").alias("n_leaves"),
                          ((F.col("n_convs") - 1) * F.col("words")).alias("saved_tokens"))
    totals = _subtree_totals(valued, paths.select("conv_id", "depth", "node"), deepest, ["n_leaves", "saved_tokens"])

    parents = nodes.filter("n_children > 0").select(F.col("node").alias("parent"), F.col("conv_id").alias("parent_conv_id"), "n_children")
    crowded = broadcast_if_small(parents.filter(F.col("n_children") >= MANY_CHILDREN).drop("n_children"))
    others = parents.filter(F.col("n_children") < MANY_CHILDREN).drop("n_children")
    placed = nodes.join(crowded, "parent").union(nodes.join(crowded, "parent", "left_anti").join(others, "parent", "left"))

    ends = paths.groupBy("conv_id").agg(F.max_by("node", "depth").alias("node"))
    return placed.join(totals, "node").join(_digests(ends), "node", "left").select(
        "conv_id", "depth", "parent_conv_id", "n_convs", "n_children", "n_leaves", "saved_tokens",
        F.coalesce("ends_sha256", F.sha2(F.lit(""), 256)).alias("ends_sha256"))
