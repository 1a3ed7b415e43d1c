"""Shards that all hold the same mixture of sources: proportional stratified interleaving.

The rows of each source are shuffled by a seeded hash and ranked; the rank
divided by the source's row count says how far through its source a row lies.
Sorted by that fraction, every stretch of the corpus holds the sources in
proportion, so equal cuts give shards with the mixture of the whole.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from linkgauge.llm.corpus import table, unit_hash
from linkgauge.runtime import materialize

ROWS_PER_BUCKET = 50_000
"""Rows that one task sorts by itself; ranks come from bucket counts, never from one sort of a whole source."""


def interleaved_shards(docs: DataFrame, shards: int = 8, seed: int = 0, id_col: str = "doc_id",
                       stratum_col: str = "source", text_col: str = "text") -> DataFrame:
    """Place every row in a shard: ``doc_id, size, text_crc32, source, shard, slot``.

    Row counts of two shards differ by one at most. Each stratum is spread evenly
    over the sorted rows; as all of them round at a cut, the counts of a large
    stratum may differ by a few rows. ``size`` is the text's UTF-8
    bytes plus one. Null strata form a stratum, null texts count as empty,
    repeated rows are placed one by one, and an empty table gives no rows.
    """
    rows = materialize(docs.select(
        F.col(id_col).alias("doc_id"), F.col(stratum_col).cast("string").alias("source"),
        (F.coalesce(F.octet_length(text_col), F.lit(0)) + 1).cast("long").alias("size"),
        F.crc32(F.coalesce(F.col(text_col), F.lit(""))).alias("text_crc32")), "shard-rows")
    total = rows.count()
    buckets = max(1, -(-total // ROWS_PER_BUCKET))
    rows = (rows.withColumn("stratum", F.coalesce(F.concat(F.lit("="), "source"), F.lit("")))
            .withColumn("draw", unit_hash(F.lit(seed), "stratum", "doc_id", "text_crc32"))
            .withColumn("part", F.floor(F.col("draw") * buckets)))

    by_part = Window.partitionBy("stratum").orderBy("part")
    parts = (rows.groupBy("stratum", "part").agg(F.count(F.lit(1)).alias("n"))
             .select("stratum", "part",
                     (F.sum("n").over(by_part) - F.col("n")).alias("before"),
                     F.sum("n").over(Window.partitionBy("stratum")).alias("stratum_rows")))
    ranked = rows.join(parts, ["stratum", "part"]).withColumn(
        "rank", F.col("before") + F.row_number().over(
            Window.partitionBy("stratum", "part").orderBy("draw", "doc_id", "text_crc32")))
    # A phase of its own for each stratum spreads strata of a few rows over the whole range.
    placed = materialize(ranked.select(
        "doc_id", "source", "size", "text_crc32", "stratum", "draw",
        ((F.col("rank") - 1 + unit_hash(F.lit(seed), "stratum")) / F.col("stratum_rows")).alias("fraction"))
        .withColumn("stretch", F.floor(F.col("fraction") * buckets)), "shard-fractions")

    counts = placed.groupBy("stretch").agg(F.count(F.lit(1)).alias("n"))
    starts = counts.select("stretch", (F.sum("n").over(Window.orderBy("stretch")) - F.col("n")).alias("start"))
    position = F.col("start") + F.row_number().over(
        Window.partitionBy("stretch").orderBy("fraction", "stratum", "draw", "doc_id", "text_crc32")) - 1
    return (placed.join(starts, "stretch").withColumn("position", position)
            .withColumn("shard", F.expr(f"cast(position * {shards} div {max(total, 1)} as int)"))
            .withColumn("slot", F.expr(f"position - (shard * {total}L + {shards - 1}) div {shards}"))
            .select("doc_id", "size", "text_crc32", "source", "shard", "slot"))


def write_shards(docs: DataFrame, placement: DataFrame, path: str, id_col: str = "doc_id") -> None:
    """Write the rows of ``docs`` (unique ids) as Parquet under ``path``, a folder ``shard=N`` for
    each shard. Files of a shard, in name order, hold its rows in slot order."""
    slots = placement.select(F.col("doc_id").alias("_id"), "shard", "slot")
    rows = docs.drop("shard", "slot", "_id").join(slots, F.col(id_col).eqNullSafe(F.col("_id"))).drop("_id")
    (rows.repartitionByRange("shard", "slot").sortWithinPartitions("shard", "slot")
     .write.partitionBy("shard").parquet(path))


def source_balanced_shards(spark: SparkSession, folder: str) -> DataFrame:
    """All ``documents`` in eight shards of equal row counts with the same mixture of sources."""
    placed = interleaved_shards(table(spark, folder, "documents"), shards=8)
    return placed.select("doc_id", "size", "text_crc32", F.lit("rows").alias("law"), "shard", "slot",
                         F.lit(None).cast("int").alias("grown_shard"), "source")
