"""Near-duplicate documents by a Jaccard join on word n-grams: chosen-path search.

A document is the set of its hashed word 5-grams, searched for by the smallest
64 of them. Each run deals the documents into buckets: a document follows every
n-gram that a hash function chooses, about 1 / 0.8 of them, so similar documents
meet at a shared one. Small buckets are compared outright. In a large one, most
documents are often alike to a few central ones and thereby connected; only the
others are compared with the whole bucket, or, where they are many, the bucket is dealt
again by further n-grams. Runs are repeated until the target recall, more often for
documents in split buckets, as each deal may part similar ones. What is found
alike is then verified on the whole sets in the same way.

Documents with equal sets are one throughout, and links are named as far as they
connect documents, so groups of thousands of copies cost rows in proportion to their size.
How many links each document has is counted on request, from all pairs of a class.
"""

from __future__ import annotations

from collections.abc import Iterable, Iterator
from math import ceil, exp, log

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from linkgauge.llm.components import connected_components
from linkgauge.llm.corpus import boxed, joined_bytes, table, text_blocks
from linkgauge.llm.word_hashes import WordHash, Words
from linkgauge.runtime import materialize

GRAM_WORDS = 5
SIMILARITY = 0.8
RECALL = 0.999
SKETCH = 64
SKETCH_SIMILARITY = 0.6
"""Share of common sketch n-grams from which documents are verified: four deviations below ``SIMILARITY``."""

BUCKET_ROWS = 1_000
"""Documents that are compared with each other at once; larger groups are compared by way of central documents."""

CENTRAL_ROWS = 8
"""Central documents that a block of a large group names, at most."""

LEAST_SHARE = 0.1
"""Share of a block that its largest cluster must have to be of use."""

MEMBER, CENTRAL = -1, -2
LINK = "b >= 0"

SPLITS = 3
TASK_ROWS = 8_000

_MIX = np.uint64(0xD6E8FEB86659FD93)


def _mixed(values: np.ndarray) -> np.ndarray:
    values = (values ^ (values >> np.uint64(32))) * _MIX
    values = (values ^ (values >> np.uint64(29))) * _MIX
    return values ^ (values >> np.uint64(32))


def gram_sets(texts: pa.Array, hasher: WordHash, width: int = GRAM_WORDS) -> tuple[np.ndarray, np.ndarray]:
    """The ascending distinct 48-bit n-gram hashes of every text, and the borders of its set.

    A text of fewer words is one n-gram; a text without words has an empty
    set. At most 65,536 texts at a time.
    """
    words = Words(*joined_bytes(texts), hasher)
    first, hashes = words.windows(width)
    sizes = np.bincount(words.doc, minlength=len(texts))
    short = np.flatnonzero((sizes > 0) & (sizes < width))
    starts = np.searchsorted(words.doc, short)
    hashes = np.concatenate([hashes, hasher.of_words(words.hash, starts, starts + sizes[short])])
    doc = np.concatenate([words.doc[first], short]).astype(np.uint64)
    keys = np.unique((doc << np.uint64(48)) | (_mixed(hashes) >> np.uint64(16)))
    borders = np.searchsorted(keys, np.arange(len(texts), dtype=np.uint64) << np.uint64(48))
    return (keys & np.uint64((1 << 48) - 1)).astype(np.int64), np.r_[borders, len(keys)]


def _set_sums(grams: np.ndarray, borders: np.ndarray) -> list[np.ndarray]:
    """Two independent sums of hashes for each set; with the size they tell different sets apart."""
    mixed = _mixed(grams.astype(np.uint64))
    sums = [np.r_[np.uint64(0), np.cumsum(m)] for m in (mixed, _mixed(mixed + np.uint64(1)))]
    return [(s[borders[1:]] - s[borders[:-1]]).view(np.int64) for s in sums]


def _lists(values: np.ndarray, borders: np.ndarray) -> pa.Array:
    return pa.ListArray.from_arrays(pa.array(borders.astype(np.int32)), pa.array(values))


def _blocks_of_sets(batches: Iterable[pa.RecordBatch], text_col: str):
    hasher = WordHash()
    for block in text_blocks(batches, text_col):
        for at in range(0, block.num_rows, 1 << 16):
            part = block.slice(at, 1 << 16)
            yield part, *gram_sets(part.column(text_col), hasher)


def _sketches(docs: DataFrame, id_col: str, text_col: str) -> DataFrame:
    def sketch(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for block, grams, borders in _blocks_of_sets(batches, text_col):
            sizes = np.diff(borders)
            taken = np.arange(len(grams)) - np.repeat(borders[:-1], sizes) < SKETCH
            yield pa.RecordBatch.from_arrays(
                [block.column(id_col), block.column("_text_hash"), pa.array(sizes),
                 *map(pa.array, _set_sums(grams, borders)),
                 _lists(grams[taken], np.r_[0, np.cumsum(np.minimum(sizes, SKETCH))])],
                ["id", "text_hash", "size", "sum1", "sum2", "sketch"])

    schema = T.StructType([T.StructField("id", docs.schema[id_col].dataType)]).add("text_hash", "long").add(
        "size", "long").add("sum1", "long").add("sum2", "long").add("sketch", T.ArrayType(T.LongType()))
    return docs.select(id_col, text_col, F.xxhash64(text_col).alias("_text_hash")).mapInArrow(sketch, schema)


def _dealt(rows: DataFrame, runs: range | None = None) -> DataFrame:
    """``bucket, node`` of ``node, sketch``: for every run, or within the bucket that the rows name."""

    def deal(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            sketch, node = batch.column("sketch"), batch.column("node").to_numpy()
            grams, sizes = sketch.flatten().to_numpy().astype(np.uint64), np.diff(sketch.offsets.to_numpy())
            row = np.repeat(np.arange(len(node)), sizes)
            limit = np.minimum(2.0**53 / (SIMILARITY * np.maximum(sizes, 1)), 2.0**53).astype(np.uint64)[row]
            for run in runs or [None]:
                path = np.uint64(run + 1) if runs else batch.column("bucket").to_numpy().view(np.uint64)[row]
                draw = _mixed(grams ^ _mixed(path + np.zeros(len(grams), np.uint64)))
                chosen = np.flatnonzero(draw >> np.uint64(11) < limit)
                bucket = _mixed(draw[chosen] + _MIX)
                yield pa.RecordBatch.from_arrays([pa.array(bucket.view(np.int64)), pa.array(node[row[chosen]])],
                                                 ["bucket", "node"])

    return rows.mapInArrow(deal, "bucket long, node long")


def _runs(recall: float, chance: float) -> int:
    """Runs after which documents that meet in one with ``chance`` have met with the probability ``recall``."""
    return ceil(log(1 - recall) / log(1 - chance))


def _search(nodes: DataFrame, recall: float) -> DataFrame:
    """Links ``a, b`` that connect what is alike by its sketch; two such documents are found with the probability ``recall``."""
    chance = 1.0  # of two documents at SIMILARITY, which follow one common n-gram on average, to meet after all deals
    for _ in range(SPLITS + 1):
        chance = 1 - exp(-chance)
    # Without a split the chance is above 1 / 2.
    runs, runs_if_split = _runs(recall, 0.5), _runs(recall, chance)
    small, links, rows = None, None, _dealt(nodes.select("node", "sketch"), range(runs))
    for split in range(SPLITS + 1):
        rows = materialize(rows, "path-buckets")
        sizes = rows.groupBy("bucket").agg(F.count(F.lit(1)).alias("n"), F.sum(F.xxhash64("node") % 2**40).alias("members"))
        sizes = materialize(sizes.filter("n > 1"), "bucket-sizes")
        # Buckets that hold the same documents are compared once.
        once = sizes.groupBy("n", "members").agg(F.min("bucket").alias("bucket"))
        few = rows.join(once.filter(F.col("n") <= BUCKET_ROWS).select("bucket"), "bucket")
        small = few if small is None else small.union(few)
        large = once.filter(F.col("n") > BUCKET_ROWS)
        if large.isEmpty():
            break
        held = rows.join(large.withColumnRenamed("bucket", "_bucket"), F.col("bucket") == F.col("_bucket")).drop("_bucket")
        held = materialize(held.join(nodes, "node").withColumnRenamed("bucket", "group"), "large-buckets")
        found, mixed = _links_in_large_groups(held, "sketch", _alike_sketches, may_leave=split < SPLITS)
        links = found if links is None else links.union(found)
        if mixed is None:
            break
        buckets = sizes.join(held.join(mixed, "group", "left_semi").select("n", "members").distinct(), ["n", "members"])
        parted = rows.join(buckets.select("bucket"), "bucket")
        rows = _dealt(parted.join(nodes.select("node", "sketch"), "node"))
        if split == 0:  # the further runs of documents in split buckets join in here
            again = nodes.select("node", "sketch").join(parted.select("node").distinct(), "node", "left_semi")
            rows = rows.union(_dealt(again, range(runs, runs_if_split)))
    found = _compared(small.join(nodes, "node").withColumn("part", F.col("bucket")).withColumn("group", F.col("bucket"))
                      .withColumn("guide", F.lit(True)), "sketch", _alike_sketches).filter(LINK).select("a", "b")
    return found if links is None else links.union(found)


def _alike_sketches(common: np.ndarray, size: np.ndarray) -> np.ndarray:
    return common >= SKETCH_SIMILARITY * np.minimum(SKETCH, np.maximum(size[:, None], size[None, :]))


def _alike_sets(common: np.ndarray, size: np.ndarray) -> np.ndarray:
    return common >= SIMILARITY * (size[:, None] + size[None, :] - common) - 1e-3


def _links_in_large_groups(rows: DataFrame, sets: str, alike, may_leave: bool = False) -> tuple[DataFrame, DataFrame | None]:
    """Links ``a, b`` that connect the alike ``node`` rows of every ``group`` (of ``n`` rows) without comparing all pairs.

    Most rows are often in one cluster, which ``_main_clusters`` finds. They are not compared
    again among themselves; only the rest of the group is compared with all of it. With
    ``may_leave``, groups whose rest is large are not compared but returned.
    """
    links, members = _main_clusters(rows, sets, alike)
    rest = rows.join(members, ["group", "node"], "left_anti")
    left = materialize(rest.groupBy("group").agg(F.count(F.lit(1)).alias("left")), "group-rests")
    mixed = None
    if may_leave:
        mixed = left.filter(F.col("left") > BUCKET_ROWS).select("group")
        mixed = None if mixed.isEmpty() else mixed
        left = left.filter(F.col("left") <= BUCKET_ROWS)
    # Any row meets any of the rest in one part: blocks of the group by blocks of its rest.
    blocks, rest_blocks = F.ceil(F.col("n") / BUCKET_ROWS), F.ceil(F.col("left") / BUCKET_ROWS)
    members = (rows.join(left, "group").withColumn("block", F.pmod(F.xxhash64("node"), blocks))
               .withColumn("rest_block", F.explode(F.sequence(F.lit(0).cast("long"), rest_blocks - 1))).withColumn("guide", F.lit(False)))
    guides = (rest.join(left, "group").withColumn("block", F.explode(F.sequence(F.lit(0).cast("long"), blocks - 1)))
              .withColumn("rest_block", F.pmod(F.xxhash64("node", F.lit(1)), rest_blocks)).withColumn("guide", F.lit(True)))
    crossed = members.unionByName(guides).withColumn("part", F.xxhash64("group", "block", "rest_block"))
    return links.union(_compared(crossed, sets, alike).filter(LINK).select("a", "b")), mixed


def _main_clusters(rows: DataFrame, sets: str, alike) -> tuple[DataFrame, DataFrame]:
    """Links ``a, b``, and the ``group, node`` rows of one large cluster in each group that they connect.

    A group is compared in blocks. The largest cluster of each block names a
    few central rows; these are compared across the blocks in the same way.
    """
    block = F.pmod(F.xxhash64("node"), F.ceil(F.col("n") / BUCKET_ROWS))
    found = materialize(_compared(rows.withColumn("part", F.xxhash64("group", block)).withColumn("guide", F.lit(True)),
                                  sets, alike), "block-links")
    links, members = found.filter(LINK).select("a", "b"), found.filter("b < 0").select("group", "part", F.col("a").alias("node"))
    central = found.filter(F.col("b") == CENTRAL).select("group", "part", F.col("a").alias("node"))
    if rows.filter(F.col("n") > BUCKET_ROWS).isEmpty():
        return links, members.select("group", "node")
    counts = central.groupBy("group").agg(F.count(F.lit(1)).alias("n"))
    upper = materialize(rows.select("group", "node", "size", sets).join(central.select("group", "node"), ["group", "node"])
                        .join(counts, "group"), "central-rows")
    more, connected = _main_clusters(upper, sets, alike)
    parts = central.join(connected, ["group", "node"]).select("part").distinct()
    return links.union(more), members.join(parts, "part", "left_semi").select("group", "node")


def _common(grams: np.ndarray, borders: np.ndarray) -> np.ndarray:
    """How many values each two of the sets share."""
    sizes = np.diff(borders)
    _, column, seen = np.unique(grams, return_inverse=True, return_counts=True)
    shared = seen[column] > 1
    row = np.repeat(np.arange(len(sizes)), sizes)[shared]
    column = np.unique(column[shared], return_inverse=True)[1]
    order = np.argsort(column, kind="stable")
    row, column = row[order], column[order]
    total = np.zeros((len(sizes), len(sizes)), np.float32)
    width = 4096
    for at in range(0, int(column[-1]) + 1 if len(column) else 0, width):
        a, b = np.searchsorted(column, [at, at + width])
        holds = np.zeros((len(sizes), width), np.float32)
        holds[row[a:b], column[a:b] - at] = 1
        total += holds @ holds.T
    return total


def _forest(linked: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """A spanning forest of the matrix ``linked``: the neighbour each row hangs on (a root on itself), and its root."""
    rows = np.arange(len(linked))
    parent, label = rows.copy(), rows.copy()
    while True:
        near = np.where(linked, label[None, :], len(rows))
        at = near.argmin(axis=1) if len(rows) else rows
        low = near[rows, at]
        lower = low < label
        if not lower.any():
            return parent, label
        label[lower], parent[lower] = low[lower], at[lower]


def _linked_rows(table: pa.Table, sets: str, alike) -> tuple[np.ndarray, np.ndarray]:
    """The nodes of a table, and which of its rows are alike."""
    lists = table.column(sets).combine_chunks()
    node, size = table.column("node").to_numpy(), table.column("size").to_numpy()
    linked = alike(_common(lists.flatten().to_numpy(), np.r_[0, np.cumsum(lists.value_lengths().to_numpy())]), size)
    np.fill_diagonal(linked, False)
    return node, linked


def _central_rows(linked: np.ndarray, cluster: np.ndarray) -> list[int]:
    """A few rows of ``cluster`` to which most of its rows are alike."""
    reach, missing, found = linked | np.eye(len(linked), dtype=bool), cluster.copy(), []
    while missing.any() and len(found) < CENTRAL_ROWS:
        found.append(int(((reach @ missing.astype(np.float32)) * cluster).argmax()))
        missing &= ~reach[found[-1]]
    return found


def _compared(rows: DataFrame, sets: str, alike) -> DataFrame:
    """``group, part, a, b``: links between alike rows of a ``part`` that connect all that are alike there.

    Two rows are compared unless both lack the mark ``guide``. Rows without a
    link partner list the largest cluster of a part: ``b`` is ``CENTRAL`` for its central
    rows and ``MEMBER`` for the others.
    """
    rows = rows.select("part", "group", "guide", "node", "size", sets)
    groups = max(1, ceil(rows.count() / TASK_ROWS))

    def compare(table: pa.Table) -> pa.Table:
        table = table.combine_chunks()
        order = np.lexsort((~table.column("guide").to_numpy(), table.column("part").to_numpy()))
        table = table.take(pa.array(order))
        part, guide, group = (table.column(c).to_numpy() for c in ("part", "guide", "group"))
        borders = np.flatnonzero(np.r_[True, part[1:] != part[:-1], True])
        out = [(np.zeros(0, np.int64),) * 4]
        for a, b in zip(borders[:-1].tolist(), borders[1:].tolist()):
            if b - a < 2 or not guide[a]:
                continue
            node, linked = _linked_rows(table.slice(a, b - a), sets, alike)
            linked &= guide[a:b, None] | guide[None, a:b]
            parent, root = _forest(linked)
            found = np.flatnonzero(node[parent] != node)
            out.append((np.full(len(found), group[a]), np.full(len(found), part[a]), node[parent[found]], node[found]))
            cluster = root == np.bincount(root).argmax()
            if guide[a:b].all() and cluster.sum() >= max(2, LEAST_SHARE * len(node)):
                kind = np.full(len(node), MEMBER)
                kind[_central_rows(linked, cluster)] = CENTRAL
                n = int(cluster.sum())
                out.append((np.full(n, group[a]), np.full(n, part[a]), node[cluster], kind[cluster]))
        return pa.table(dict(zip(("group", "part", "a", "b"), map(np.concatenate, zip(*out)))))

    return rows.groupBy(F.pmod(F.xxhash64("part"), F.lit(groups))).applyInArrow(compare, "group long, part long, a long, b long")


def _link_counts(sets: DataFrame) -> DataFrame:
    """``node, near``: how many documents (``copies`` of each set) have other sets that are alike to that of ``node``.

    All pairs of a ``group`` (of ``n`` sets) are compared, block by block: any two blocks
    meet in one ``part``, so a task's memory doesn't follow the size of the group.
    """
    blocks = F.ceil(F.col("n") / BUCKET_ROWS)
    rows = (sets.withColumn("block", F.pmod(F.xxhash64("node"), blocks))
            .withColumn("other", F.explode(F.sequence(F.lit(0).cast("long"), blocks - 1)))
            .withColumn("part", F.xxhash64("group", F.least("block", "other"), F.greatest("block", "other")))
            .select("part", "block", "other", "node", "size", "copies", "grams"))
    groups = max(1, ceil(rows.count() / TASK_ROWS))

    def count(table: pa.Table) -> pa.Table:
        table = table.combine_chunks()
        table = table.take(pa.array(np.argsort(table.column("part").to_numpy(), kind="stable")))
        part, block, other, copies = (table.column(c).to_numpy() for c in ("part", "block", "other", "copies"))
        borders = np.flatnonzero(np.r_[True, part[1:] != part[:-1], True])
        near = np.zeros(len(part), np.int64)
        for a, b in zip(borders[:-1].tolist(), borders[1:].tolist()):
            _, linked = _linked_rows(table.slice(a, b - a), "grams", _alike_sets)
            if block[a] != other[a]:  # pairs within a block are counted where it meets itself
                linked &= block[a:b, None] != block[None, a:b]
            near[a:b] = linked @ copies[a:b]
        return pa.table({"node": table.column("node"), "near": near})

    return (rows.groupBy(F.pmod(F.xxhash64("part"), F.lit(groups))).applyInArrow(count, "node long, near long")
            .groupBy("node").agg(F.sum("near").alias("near")))


def similar_documents(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text", recall: float = RECALL,
                      count_links: bool = False) -> DataFrame:
    """``doc_id, class_id, copy_of, linked_to`` for every document, and with ``count_links`` also ``n_links``.

    Two documents are linked if the Jaccard similarity of their sets of word
    5-grams is 0.8 or more. ``class_id`` is the smallest id among those
    connected by links. ``copy_of`` is the smallest id with the same set, and ``linked_to`` lists
    documents that this one's set was found to be linked to: not all of them, but
    enough to connect every class. ``n_links`` counts all links of the document, those to its copies
    included; its cost grows with the pairs of a class. Null, empty and wordless texts have no links and
    are a class each; texts of any length are compared whole, and repeated rows count as
    copies. Documents without an id never stand for others that have one. An empty table gives no rows.
    """
    rows = materialize(_sketches(docs, id_col, text_col), "gram-sketches").withColumn("row", F.monotonically_increasing_id())
    alone = F.when(F.col("size") == 0, F.col("row"))
    keyed = rows.withColumn("alone", F.coalesce(alone, F.lit(-1)))
    key = ["size", "sum1", "sum2", "alone"]
    classes = materialize(keyed.groupBy(*key).agg(
        F.min("row").alias("node"), F.min("id").alias("least_id"), F.first("sketch").alias("sketch"),
        F.count(F.lit(1)).alias("copies")), "gram-classes")
    nodes = classes.filter("size > 0").select("node", "size", "sketch")
    groups = connected_components(_search(nodes, recall))

    # Whole sets of the documents that may have a partner, each fetched once.
    sizes = groups.groupBy("component").agg(F.count(F.lit(1)).alias("n"))
    wanted = (groups.join(sizes, "component").join(classes.select("node", "size", "sum1"), "node")
              .join(rows.select(F.col("row").alias("node"), F.col("id").alias("_id"), F.col("text_hash").alias("_text_hash")), "node"))
    texts = docs.select(F.col(id_col).alias("id"), F.col(text_col).alias("text"), F.xxhash64(text_col).alias("text_hash"))
    # Ids may be null or shared by different texts.
    found = texts.join(wanted, F.col("id").eqNullSafe(F.col("_id")) & (F.col("text_hash") == F.col("_text_hash")))

    def whole(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for block, grams, borders in _blocks_of_sets(batches, "text"):
            # Another text may have the same id and hash.
            own = pa.array(_set_sums(grams, borders)[0] == block.column("sum1").to_numpy())
            yield pa.RecordBatch.from_arrays([*(block.column(c) for c in names), _lists(grams, borders)],
                                             [*names, "grams"]).filter(own)

    names = ["node", "component", "n", "size"]
    sets = materialize(found.mapInArrow(whole, ", ".join([*(f"{c} long" for c in names), "grams array<long>"]))
                       .dropDuplicates(["node"]).withColumnRenamed("component", "group"), "gram-sets")
    links = _compared(sets.filter(F.col("n") <= BUCKET_ROWS).withColumn("part", F.col("group")).withColumn("guide", F.lit(True)),
                      "grams", _alike_sets).filter(LINK).select("a", "b")
    large = sets.filter(F.col("n") > BUCKET_ROWS)
    if not large.isEmpty():
        links = links.union(_links_in_large_groups(large, "grams", _alike_sets)[0])
    links = materialize(links.distinct(), "links")

    ids = classes.select("node", "least_id")
    partners = links.join(ids.withColumnRenamed("node", "a"), "a").groupBy(F.col("b").alias("node")).agg(
        F.array_sort(F.collect_set("least_id")).alias("linked_to"))
    components = connected_components(links)
    settled = (classes.select(*key, "node", "least_id", "copies").join(partners, "node", "left").join(components, "node", "left")
               .withColumn("component", F.coalesce("component", "node")))
    columns = ["class_id", "copy_of", "linked_to"]
    if count_links:
        members = components.groupBy("component").agg(F.count(F.lit(1)).alias("n"))
        near = _link_counts(sets.select("node", "size", "grams").join(
            components.join(members, "component").withColumnRenamed("component", "group").join(classes.select("node", "copies"), "node"), "node"))
        settled = settled.join(near, "node", "left").withColumn("n_links", F.coalesce("near", F.lit(0)) + F.col("copies") - 1)
        columns.append("n_links")
    least = settled.groupBy("component").agg(F.min("least_id").alias("class_id"))
    settled = settled.join(least, "component").withColumn("copy_of", F.col("least_id")).withColumn("linked_to", F.coalesce(
        "linked_to", F.array().cast(T.ArrayType(docs.schema[id_col].dataType)))).select(*key, *columns)
    return keyed.select("id", *key).join(settled, key).select(F.col("id").alias("doc_id"), *columns)


def near_copies(spark: SparkSession, folder: str) -> DataFrame:
    """Class and number of near-duplicates of each of the ``documents``."""
    return similar_documents(table(spark, folder, "documents"), count_links=True)


def drop_near_copies(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """Of each group of near-duplicates, the document with the smallest id, with its columns as they are.

    Rows are told apart by a key of their own, so different texts stay even if
    their ids are null or the same.
    """
    keyed = materialize(boxed(docs).withColumn("key", F.monotonically_increasing_id()), "keyed-documents")
    ids = keyed.select("key", F.col("row").getField(id_col).alias("id"), F.col("row").getField(text_col).alias("text"))
    classes = similar_documents(ids, "key", "text").select(F.col("doc_id").alias("key"), "class_id")
    first = ids.select("key", "id").join(classes, "key").groupBy("class_id").agg(
        F.min(F.struct(F.col("id").isNull(), "id", "key")).getField("key").alias("key"))
    return keyed.join(first, "key", "left_semi").select("row.*")
