"""Helpers shared by the corpus operators: tables of a folder and bounded Arrow blocks of text."""

from __future__ import annotations

from collections.abc import Iterable, Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

BLOCK_BYTES = 1 << 20
"""Text bytes that one numpy pass works on, in up to 70 times as much memory; a longer text forms a block by itself."""


def table(spark: SparkSession, folder: str, name: str) -> DataFrame:
    return spark.read.parquet(f"{folder}/{name}.parquet")


def boxed(docs: DataFrame, **columns: str | Column) -> DataFrame:
    """Whole rows as one column ``row`` beside the named working columns.

    An operator that returns rows as they came works on this form and ends with
    ``select("row.*")``, so that its own names never clash with the table's.
    """
    return docs.select(F.struct(*(docs[f"`{c}`"] for c in docs.columns)).alias("row"),
                       *(F.col(c).alias(name) if isinstance(c, str) else c.alias(name) for name, c in columns.items()))


def unit_hash(*columns) -> Column:
    """A hash of the columns as a number from 0 to below 1."""
    return F.xxhash64(*columns).bitwiseAND(F.lit((1 << 52) - 1)) / F.lit(float(1 << 52))


def kth_largest(values: DataFrame, column: str, k: int, collect_rows: int = 10_000) -> float:
    """The k-th largest value (from 1), by counting ever finer bins until one is small enough to look at."""
    while True:
        low, high, n = values.agg(F.min(column), F.max(column), F.count(column)).first()
        if n <= collect_rows or low == high:
            return low if low == high else sorted((r[0] for r in values.select(column).collect()), reverse=True)[k - 1]
        bin_ = F.least(F.floor((F.lit(high) - F.col(column)) / F.lit((high - low) / 1024)), F.lit(1023))
        for number, size in values.groupBy(bin_.alias("bin")).count().orderBy("bin").collect():
            if k <= size:
                values = values.filter(bin_ == number)
                break
            k -= size


def text_blocks(batches: Iterable[pa.RecordBatch], column: str,
                block_bytes: int = BLOCK_BYTES) -> Iterator[pa.RecordBatch]:
    """Cut record batches into slices of about ``block_bytes`` of text, so that
    the working memory of a task doesn't follow the size of Spark's batches."""
    for batch in batches:
        if not batch.num_rows:
            continue
        sizes = pc.fill_null(pc.binary_length(batch.column(column)), 0).to_numpy(zero_copy_only=False)
        block = np.cumsum(sizes.astype(np.int64)) // block_bytes
        starts = [0, *(np.flatnonzero(np.diff(block)) + 1).tolist(), batch.num_rows]
        for a, b in zip(starts, starts[1:]):
            yield batch.slice(a, b - a)


def joined_bytes(column: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """The UTF-8 bytes of a text column (null: empty) as one array, and the
    ``n + 1`` offsets at which its texts start and end."""
    filled = pc.fill_null(column, "").cast(pa.large_binary())
    offsets = np.frombuffer(filled.buffers()[1], np.int64)[filled.offset:filled.offset + len(filled) + 1]
    data = filled.buffers()[2]
    whole = np.frombuffer(data, np.uint8) if data else np.zeros(0, np.uint8)
    return whole[offsets[0]:offsets[-1]], offsets - offsets[0]
