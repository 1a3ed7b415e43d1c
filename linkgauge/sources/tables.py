"""Declared-schema readers for every input table.

Inputs are Parquet tables named after their content (``speed_downloads``,
``country_codes`` ...) inside one folder. Each reader declares its schema, so
nested fields are pruned at the scan and an empty or drifting file fails
loudly instead of being inferred.
"""

from __future__ import annotations

import os

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from linkgauge import schemas as S

TABLE_SCHEMAS: dict[str, T.StructType] = {
    "speed_downloads": S.RAW_TEST_SCHEMA,
    "speed_uploads": S.RAW_TEST_SCHEMA,
    "country_codes": S.COUNTRY_CODES_SCHEMA,
    "gazetteer": S.GAZETTEER_SCHEMA,
    "boundary_features": S.BOUNDARY_FEATURES_SCHEMA,
    "backfill_matrix": S.BACKFILL_MATRIX_SCHEMA,
    "manifest_files": S.MANIFEST_FILES_SCHEMA,
    "local_files": S.LOCAL_FILES_SCHEMA,
    "run_stats": S.RUN_STATS_SCHEMA,
    "rule_configs": S.RULE_CONFIGS_SCHEMA,
    "rule_overrides": S.RULE_OVERRIDES_SCHEMA,
    "summary_definitions": S.SUMMARY_DEFINITIONS_SCHEMA,
    "build_ledger": S.BUILD_LEDGER_SCHEMA,
    "profile_snapshots": S.PROFILE_SNAPSHOTS_SCHEMA,
}

RAW_TABLE = {"download": "speed_downloads", "upload": "speed_uploads"}


def read_table(spark: SparkSession, folder: str, name: str) -> DataFrame:
    """Read table ``name`` from ``folder`` with its declared schema."""
    if name not in TABLE_SCHEMAS:
        raise ValueError(f"unknown table {name!r}")
    path = os.path.join(folder, f"{name}.parquet")
    return spark.read.schema(TABLE_SCHEMAS[name]).parquet(path)


class TableSource:
    """All input tables of one data folder."""

    def __init__(self, spark: SparkSession, folder: str):
        self.spark = spark
        self.folder = folder

    def table(self, name: str) -> DataFrame:
        return read_table(self.spark, self.folder, name)

    def raw_tests(self, direction: str) -> DataFrame:
        S.check_direction(direction)
        return self.table(RAW_TABLE[direction])

    def measurements(self, direction: str) -> DataFrame:
        """Flattened measurements of one direction (see :func:`flatten_tests`)."""
        return flatten_tests(self.raw_tests(direction), direction)

    def all_measurements(self) -> DataFrame:
        return measurement_scan(self.raw_tests("download"), self.raw_tests("upload"))


def flat_fields(direction: str) -> list[Column]:
    """Flattening projection of a raw test table.

    Latency and loss are results of download tests only; for uploads they are
    null so that no caller mistakes them for upload metrics.
    """
    S.check_direction(direction)
    rtt = F.col("a.MinRTT") if direction == "download" else F.lit(None).cast("double")
    loss = F.col("a.LossRate") if direction == "download" else F.lit(None).cast("double")
    return [
        F.col("client.Geo.CountryCode").alias("country_code"),
        F.col("client.Geo.Subdivision1ISOCode").alias("subdivision1_iso_code"),
        F.col("client.Geo.Subdivision1Name").alias("subdivision1_name"),
        F.col("client.Geo.city").alias("city"),
        F.col("client.Network.ASNumber").alias("asn"),
        F.col("client.Network.ASName").alias("as_name"),
        F.col("a.MeanThroughputMbps").alias("throughput_mbps"),
        rtt.alias("min_rtt_ms"),
        loss.alias("loss_rate"),
    ]


def flatten_tests(raw: DataFrame, direction: str, *, keep: tuple[str, ...] = ("id", "date")) -> DataFrame:
    """One row per raw test: id, date, direction, six keys and three metrics.

    Values are copied unchanged (no trimming, case change or Unicode
    normalisation; NaN stays NaN; a null struct gives null fields).
    """
    return raw.select(
        *[F.col(c) for c in keep],
        F.lit(direction).alias("direction"),
        *flat_fields(direction),
    )


def measurement_scan(raw_downloads: DataFrame, raw_uploads: DataFrame) -> DataFrame:
    """Both raw tables flattened into one measurements table (repeats stay)."""
    return flatten_tests(raw_downloads, "download").unionByName(flatten_tests(raw_uploads, "upload"))
