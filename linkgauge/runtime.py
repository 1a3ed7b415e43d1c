"""Scratch space and size checks shared by the operators.

Intermediate tables that cut a lineage are written under the shared folder
named by ``spark.checkpoint.dir`` (never a machine-local folder), so a lost
executor only costs the recomputation of its own tasks.
"""

from __future__ import annotations

import uuid

from pyspark.sql import DataFrame, SparkSession


def checkpoint_root(spark: SparkSession) -> str:
    """The cluster's shared checkpoint folder.

    On a cluster an unset ``spark.checkpoint.dir`` is an error. In local mode
    (one machine, so a local folder is shared by every task) a fresh temporary
    folder is used instead.
    """
    root = spark.conf.get("spark.checkpoint.dir", None) or spark.sparkContext.getCheckpointDir()
    if not root:
        if not spark.sparkContext.master.startswith("local"):
            raise RuntimeError("spark.checkpoint.dir is not set; point it at a folder shared by all executors")
        import tempfile
        root = tempfile.mkdtemp(prefix="run-linkgauge-", dir="/tmp")
        spark.conf.set("spark.checkpoint.dir", root)
    return root.rstrip("/")


def scratch_path(spark: SparkSession, label: str) -> str:
    """A fresh folder below the checkpoint root, unique to this call."""
    return f"{checkpoint_root(spark)}/linkgauge/{label}-{uuid.uuid4().hex}"


def materialize(df: DataFrame, label: str) -> DataFrame:
    """Write ``df`` to scratch Parquet and return a DataFrame reading it back.

    One job computes the table once; later consumers read the files instead of
    recomputing the lineage.
    """
    spark = df.sparkSession
    path = scratch_path(spark, label)
    df.write.mode("errorifexists").parquet(path)
    return spark.read.schema(df.schema).parquet(path)


def broadcast_limit_bytes(spark: SparkSession) -> int:
    """The session's broadcast threshold in bytes (0 when broadcasting is off)."""
    raw = spark.conf.get("spark.sql.autoBroadcastJoinThreshold", "10485760")
    raw = raw.strip().lower()
    units = {"b": 1, "k": 1 << 10, "kb": 1 << 10, "m": 1 << 20, "mb": 1 << 20, "g": 1 << 30, "gb": 1 << 30}
    for suffix in sorted(units, key=len, reverse=True):
        if raw.endswith(suffix) and raw[: -len(suffix)].strip().lstrip("-").isdigit():
            value = int(raw[: -len(suffix)]) * units[suffix]
            break
    else:
        value = int(raw)
    return max(value, 0)


def shuffle_partitions(spark: SparkSession) -> int:
    return int(spark.conf.get("spark.sql.shuffle.partitions", "200"))


def estimated_row_bytes(df: DataFrame) -> int:
    """A generous per-row size from the schema (strings and nested values 64 bytes)."""
    from pyspark.sql import types as T
    fixed = (T.ByteType, T.ShortType, T.IntegerType, T.LongType, T.FloatType, T.DoubleType, T.DateType,
             T.TimestampType, T.BooleanType)
    return 16 + sum(8 if isinstance(f.dataType, fixed) else 64 for f in df.schema.fields)


def broadcast_if_small(df: DataFrame, max_rows: int = 1_000_000) -> DataFrame:
    """Mark ``df`` for broadcast when its size is proven small.

    Small means at most ``max_rows`` rows and an estimated size within the
    session's broadcast threshold. The count runs on this (small) table only,
    stopping one row past the limit; beyond it the join falls back to a
    shuffle join chosen by the optimizer.
    """
    from pyspark.sql import functions as F
    limit_rows = min(max_rows, broadcast_limit_bytes(df.sparkSession) // estimated_row_bytes(df))
    if limit_rows <= 0:
        return df
    n = df.limit(limit_rows + 1).count()
    return F.broadcast(df) if n <= limit_rows else df
