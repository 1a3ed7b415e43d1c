"""Import of a published folder of summary files, checked against its manifest.

The folder holds ``cache/v1/{start}/{end}/{table}/data.parquet`` files, one for each
summary of a period. The manifest is a JSON object ``{"v": 0, "files": {path:
{"sha256", "url"}}}``. Files are hashed where they are read, by the tasks;
only the list of files, one entry for each summary, passes through the driver.
"""

from __future__ import annotations

import sys
from functools import reduce

import pandas as pd
import pyarrow as pa
import pyarrow.parquet as pq
from pyspark import cloudpickle
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from linkgauge import schemas as S
from linkgauge.operators.audit import MANIFEST_VERSION, PATH_PATTERN, parsed_path

# Functions that run in tasks are sent by value, so executors need no copy of this library.
cloudpickle.register_pickle_by_value(sys.modules[__name__])

TABLES = {f"{d}s_by_{suffix}": (d, g) for d in S.DIRECTIONS for g, suffix in S.GRANULARITY_TABLE_SUFFIX.items()}
IN_FOLDER = r"(cache/v1/[^/]+/[^/]+/[^/]+/[^/]+)$"


def read_manifest(spark: SparkSession, manifest: str) -> DataFrame:
    """``path, sha256, url`` of every file that a JSON manifest lists; a version other than 0 is an error."""
    parsed = spark.read.text(manifest, wholetext=True).select(F.from_json(
        "value", "v int, files map<string, struct<sha256: string, url: string>>").alias("m")).select("m.*")
    versions = [r["v"] for r in parsed.select("v").collect()]
    if versions != [MANIFEST_VERSION]:
        raise ValueError(f"unsupported manifest version: {versions}")
    return parsed.select(F.explode("files").alias("path", "file")).select("path", "file.sha256", "file.url")


FOOTER_BYTES = 1 << 20
"""End of a file that is sure to hold its description (some kilobytes for a summary)."""


def count_columns(ends: pd.Series) -> pd.Series:
    """Number of columns of Parquet files, given their last bytes; 0 for what is no Parquet file."""
    def count(end: bytes) -> int:
        try:
            return pq.read_metadata(pa.BufferReader(end)).num_columns
        except pa.ArrowInvalid:
            return 0
    return ends.map(count)


def check_files(spark: SparkSession, folder: str, listed: DataFrame) -> DataFrame:
    """``path``, ``state`` and ``columns`` of every listed data file; the state is 'matching', 'sha256_mismatch' or 'absent'."""
    columns = F.pandas_udf(count_columns, "int")
    stored = (spark.read.format("binaryFile").option("recursiveFileLookup", "true").option("pathGlobFilter", "data.parquet")
              .load(folder).select(F.regexp_extract("path", IN_FOLDER, 1).alias("path"), F.sha2("content", 256).alias("found"),
                                    columns(F.substring("content", -FOOTER_BYTES, FOOTER_BYTES)).alias("columns")))
    state = (F.when(F.col("found").isNull(), "absent").when(F.col("found") == F.lower("sha256"), "matching")
             .otherwise("sha256_mismatch"))
    data = listed.where(F.col("path").rlike(PATH_PATTERN) & F.col("path").endswith("/data.parquet"))
    return data.join(stored, "path", "left").select("path", state.alias("state"), "columns")


def import_summaries(spark: SparkSession, folder: str, manifest: str) -> tuple[DataFrame, DataFrame]:
    """The rows of all files that match the ``manifest``, and the ``path`` and ``state`` of those that don't.

    Period, granularity and direction come from a file's path. Keys and
    percentiles that a summary lacks are null.
    """
    folder = folder.rstrip("/")
    states = [tuple(r) for r in check_files(spark, folder, read_manifest(spark, manifest)).orderBy("path").collect()]
    columns = ["period_start", "period_end", "granularity", "direction", *S.ALL_KEYS, "sample_count", *S.percentile_columns()]
    kinds = {f.name: f.dataType for f in S.summary_schema(None, None).fields}
    parts = []
    for table, (direction, granularity) in TABLES.items():
        # A summary without rows may have been written without columns, which Spark can't read.
        files = [f"{folder}/{path}" for path, state, n in states if state == "matching" and n and path.split("/")[4] == table]
        schema = S.summary_schema(granularity, direction, with_period=False)
        rows = spark.read.schema(schema).parquet(*files) if files else spark.createDataFrame([], schema)
        path = F.regexp_extract("_metadata.file_path", IN_FOLDER, 1) if files else F.lit("")
        period = {c: v for c, v in zip(("period_start", "period_end"), parsed_path(path))}
        own = period | {"granularity": F.lit(granularity), "direction": F.lit(direction)} | {c: F.col(c) for c in schema.names}
        parts.append(rows.select(*(own.get(c, F.lit(None).cast(kinds.get(c, "string"))).alias(c) for c in columns)))
    problems = spark.createDataFrame([s[:2] for s in states if s[1] != "matching"], "path string, state string")
    return reduce(DataFrame.union, parts), problems
