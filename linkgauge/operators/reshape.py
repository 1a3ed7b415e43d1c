"""Reshaping merged summaries: percentile slices, long tables, nested profiles."""

from __future__ import annotations

from typing import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from linkgauge import schemas as S
from linkgauge.operators.scoring import slice_metrics


def percentile_slice(merged: DataFrame, keys: Sequence[str], percentile: int = 95) -> DataFrame:
    """Keys plus the four scoring metrics at one percentile label."""
    return merged.select(*keys, *slice_metrics(merged, percentile))


def labels_in(columns: Sequence[str], prefix: str = "download") -> list[int]:
    """Percentile labels present as ``{prefix}_pN`` columns, ascending."""
    found = []
    for c in columns:
        if c.startswith(prefix + "_p") and c[len(prefix) + 2:].isdigit():
            found.append(int(c[len(prefix) + 2:]))
    return sorted(found)


def percentile_table(merged: DataFrame, keys: Sequence[str]) -> DataFrame:
    """One row per entity and percentile label with the four metric values."""
    labels = labels_in(merged.columns)
    rows = F.array(*[
        F.struct(F.lit(n).alias("percentile"),
                 *[F.col(f"{prefix}_p{n}").cast("double").alias(req) for req, prefix in S.REQUIREMENT_PREFIX.items()])
        for n in labels])
    return merged.select(*keys, F.inline(rows))


def entity_profile(merged: DataFrame, keys: Sequence[str]) -> DataFrame:
    """Fold percentiles into ``metrics: {metric: {"pN": value}}`` plus both test counts."""
    labels = labels_in(merged.columns)
    metrics = F.create_map(*[
        x for req, prefix in S.REQUIREMENT_PREFIX.items()
        for x in (F.lit(req), F.create_map(*[y for n in labels for y in (F.lit(f"p{n}"), F.col(f"{prefix}_p{n}").cast("double"))]))
    ])
    counts = F.struct(F.col("sample_count_down").alias("downloads"), F.col("sample_count_up").alias("uploads"))
    return merged.select(*keys, counts.alias("sample_counts"), metrics.alias("metrics"))


def polarity_long(summary: DataFrame, direction: str, keys: Sequence[str]) -> DataFrame:
    """Long form of one direction's summary: metric, label, raw percentile, value."""
    entries = F.array(*[
        F.struct(F.lit(m.prefix).alias("metric"), F.lit(n).alias("label"),
                 F.lit(m.raw_percentile(n)).alias("raw_percentile"), F.col(f"{m.prefix}_p{n}").alias("value"))
        for m in S.direction_metrics(direction) for n in S.LABELS])
    return summary.select(*keys, F.lit(direction).alias("direction"), "sample_count", F.inline(entries))
