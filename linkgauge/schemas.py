"""Declared schemas, granularities, percentile labels and metric names."""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import types as T

# Percentile labels carried by every summary.
LABELS: tuple[int, ...] = (1, 5, 10, 25, 50, 75, 90, 95, 99)

DIRECTIONS: tuple[str, ...] = ("download", "upload")

# Group keys of each granularity, in sort order.
GRANULARITY_KEYS: dict[str, tuple[str, ...]] = {
    "country": ("country_code",),
    "country_asn": ("country_code", "asn", "as_name"),
    "subdivision1": ("country_code", "subdivision1_iso_code", "subdivision1_name"),
    "subdivision1_asn": (
        "country_code", "subdivision1_iso_code", "subdivision1_name", "asn", "as_name",
    ),
    "city": ("country_code", "subdivision1_iso_code", "subdivision1_name", "city"),
    "city_asn": (
        "country_code", "subdivision1_iso_code", "subdivision1_name", "city", "asn", "as_name",
    ),
}
GRANULARITIES: tuple[str, ...] = tuple(GRANULARITY_KEYS)

# Stored table suffix of each granularity: {direction}s_by_{suffix}.
GRANULARITY_TABLE_SUFFIX: dict[str, str] = {
    "country": "country",
    "country_asn": "country_asn",
    "subdivision1": "country_subdivision1",
    "subdivision1_asn": "country_subdivision1_asn",
    "city": "country_city",
    "city_asn": "country_city_asn",
}

# Every key column, in the order used by tables holding several granularities.
ALL_KEYS: tuple[str, ...] = (
    "country_code", "subdivision1_iso_code", "subdivision1_name", "city", "asn", "as_name",
)
KEY_TYPES: dict[str, T.DataType] = {
    "country_code": T.StringType(),
    "subdivision1_iso_code": T.StringType(),
    "subdivision1_name": T.StringType(),
    "city": T.StringType(),
    "asn": T.LongType(),
    "as_name": T.StringType(),
}


def check_granularity(granularity: str) -> tuple[str, ...]:
    if granularity not in GRANULARITY_KEYS:
        raise ValueError(f"unknown granularity {granularity!r}; expected one of {GRANULARITIES}")
    return GRANULARITY_KEYS[granularity]


def check_direction(direction: str) -> str:
    if direction not in DIRECTIONS:
        raise ValueError(f"unknown direction {direction!r}; expected one of {DIRECTIONS}")
    return direction


@dataclass(frozen=True)
class SummaryMetric:
    """One summarised metric: its measurement column and label polarity.

    For lower-is-better metrics a label N holds raw percentile 100 - N, so a
    higher label always reads as better quality.
    """

    prefix: str
    column: str
    higher_is_better: bool

    def raw_percentile(self, label: int) -> int:
        return label if self.higher_is_better else 100 - label

    def column_names(self, labels=LABELS) -> list[str]:
        return [f"{self.prefix}_p{n}" for n in labels]


DOWNLOAD_METRICS: tuple[SummaryMetric, ...] = (
    SummaryMetric("download", "throughput_mbps", True),
    SummaryMetric("latency", "min_rtt_ms", False),
    SummaryMetric("loss", "loss_rate", False),
)
UPLOAD_METRICS: tuple[SummaryMetric, ...] = (SummaryMetric("upload", "throughput_mbps", True),)


def direction_metrics(direction: str) -> tuple[SummaryMetric, ...]:
    check_direction(direction)
    return DOWNLOAD_METRICS if direction == "download" else UPLOAD_METRICS


# Column order of the 36 percentile columns in merged and multi-direction tables.
PERCENTILE_PREFIXES: tuple[str, ...] = ("download", "upload", "latency", "loss")


def percentile_columns(prefixes=PERCENTILE_PREFIXES, labels=LABELS) -> list[str]:
    return [f"{p}_p{n}" for p in prefixes for n in labels]


# Scoring requirement names and which percentile prefix feeds each.
REQUIREMENT_PREFIX: dict[str, str] = {
    "download_throughput_mbps": "download",
    "upload_throughput_mbps": "upload",
    "latency_ms": "latency",
    "packet_loss": "loss",
}
REQUIREMENTS: tuple[str, ...] = tuple(REQUIREMENT_PREFIX)
# Requirements that pass above their threshold; the others pass below it.
HIGHER_IS_BETTER_REQUIREMENTS: frozenset[str] = frozenset(
    {"download_throughput_mbps", "upload_throughput_mbps"}
)

# Name under which the summarised speed tests enter scoring.
MEASUREMENT_SOURCE = "opentest"

# ---------------------------------------------------------------- raw tables

RAW_TEST_SCHEMA = T.StructType([
    T.StructField("id", T.StringType()),
    T.StructField("date", T.DateType()),
    T.StructField("ingest_time", T.TimestampType()),
    T.StructField("server", T.StringType()),
    T.StructField("client", T.StructType([
        T.StructField("Geo", T.StructType([
            T.StructField("CountryCode", T.StringType()),
            T.StructField("Subdivision1ISOCode", T.StringType()),
            T.StructField("Subdivision1Name", T.StringType()),
            T.StructField("city", T.StringType()),
        ])),
        T.StructField("Network", T.StructType([
            T.StructField("ASNumber", T.LongType()),
            T.StructField("ASName", T.StringType()),
        ])),
    ])),
    T.StructField("a", T.StructType([
        T.StructField("MeanThroughputMbps", T.DoubleType()),
        T.StructField("MinRTT", T.DoubleType()),
        T.StructField("LossRate", T.DoubleType()),
    ])),
])

MEASUREMENT_COLUMNS: tuple[str, ...] = (
    "id", "date", "direction", *ALL_KEYS, "throughput_mbps", "min_rtt_ms", "loss_rate",
)

COUNTRY_CODES_SCHEMA = T.StructType([
    T.StructField("alpha_2", T.StringType()),
    T.StructField("alpha_3", T.StringType()),
    T.StructField("name", T.StringType()),
])

GAZETTEER_SCHEMA = T.StructType([
    T.StructField("city", T.StringType()),
    T.StructField("iso2", T.StringType()),
    T.StructField("admin_name", T.StringType()),
    T.StructField("lat", T.DoubleType()),
    T.StructField("lng", T.DoubleType()),
    T.StructField("ordinal", T.LongType()),
])

BOUNDARY_FEATURES_SCHEMA = T.StructType([
    T.StructField("alpha_3", T.StringType()),
    T.StructField("features", T.ArrayType(T.StructType([
        T.StructField("properties", T.StructType([
            T.StructField("iso_3166_2", T.StringType()),
            T.StructField("region_cod", T.StringType()),
            T.StructField("name", T.StringType()),
            T.StructField("NAME_1", T.StringType()),
        ])),
        T.StructField("geometry", T.StringType()),
    ]))),
])

BACKFILL_MATRIX_SCHEMA = T.StructType([
    T.StructField("period_start", T.DateType()),
    T.StructField("period_end", T.DateType()),
    T.StructField("granularity", T.StringType()),
])

MANIFEST_FILES_SCHEMA = T.StructType([
    T.StructField("path", T.StringType()),
    T.StructField("v", T.IntegerType()),
    T.StructField("sha256", T.StringType()),
    T.StructField("url", T.StringType()),
])

LOCAL_FILES_SCHEMA = T.StructType([
    T.StructField("path", T.StringType()),
    T.StructField("size", T.LongType()),
    T.StructField("sha256", T.StringType()),
])

RUN_STATS_SCHEMA = T.StructType([
    T.StructField("path", T.StringType()),
    T.StructField("body", T.StringType()),
])

RULE_CONFIGS_SCHEMA = T.StructType([
    T.StructField("scenario", T.StringType()),
    T.StructField("config", T.StringType()),
])

RULE_OVERRIDES_SCHEMA = T.StructType([
    T.StructField("scenario", T.StringType()),
    T.StructField("kind", T.StringType()),
    T.StructField("use_case", T.StringType()),
    T.StructField("requirement", T.StringType()),
    T.StructField("value", T.DoubleType()),
])

PROFILE_SNAPSHOTS_SCHEMA = T.StructType([
    T.StructField("file_name", T.StringType()),
    T.StructField("body", T.StringType()),
])


def summary_schema(granularity: str | None, direction: str | None, *, with_period=True,
                   keys: tuple[str, ...] | None = None) -> T.StructType:
    """Schema of a stored summary: period, keys, sample_count, percentiles."""
    fields = []
    if with_period:
        fields += [T.StructField("period_start", T.DateType()),
                   T.StructField("period_end", T.DateType())]
    if keys is None:
        keys = GRANULARITY_KEYS[granularity] if granularity else ALL_KEYS
    fields += [T.StructField(k, KEY_TYPES[k]) for k in keys]
    fields.append(T.StructField("sample_count", T.LongType()))
    prefixes = [m.prefix for m in direction_metrics(direction)] if direction else PERCENTILE_PREFIXES
    fields += [T.StructField(c, T.DoubleType()) for c in percentile_columns(prefixes)]
    return T.StructType(fields)

SUMMARY_DEFINITIONS_SCHEMA = T.StructType([
    T.StructField("revision", T.LongType()), T.StructField("granularity", T.StringType()),
    T.StructField("direction", T.StringType()), T.StructField("fingerprint", T.StringType()),
])

BUILD_LEDGER_SCHEMA = T.StructType([
    T.StructField("build_id", T.LongType()), T.StructField("period_start", T.DateType()),
    T.StructField("period_end", T.DateType()), T.StructField("granularity", T.StringType()),
    T.StructField("direction", T.StringType()), T.StructField("row_count", T.LongType()),
    T.StructField("sample_total", T.LongType()), T.StructField("fingerprint", T.StringType()),
    T.StructField("started_at", T.TimestampType()), T.StructField("duration_seconds", T.DoubleType()),
])
