"""Small stored summaries of values that merge into percentiles of any set of places and months.

A sketch keeps a sample of bounded size whose ranks are close to the true ones, and merged
sketches stay as exact as one over all tests.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from linkgauge import schemas as S
from linkgauge.operators.filters import complete_rows
from linkgauge.operators.summarize import PERIOD_COLS, with_calendar_month

SKETCH_SIZE = 4096
"""Rank errors are below about 0.1 % of the tests; a sketch takes at most some 100 kB."""

INFINITE = float("inf")


def monthly_sketches(measurements: DataFrame, direction: str, granularity: str) -> DataFrame:
    """One row per month and group of complete tests: ``sample_count`` and, for every metric, the sketch of its
    values ``{prefix}_sketch`` and the number of its NaN values ``{prefix}_nans``.

    Sketches skip NaN, so NaN enters as infinity, above every number. Beside NaN an infinite value counts as NaN.
    """
    keys = S.check_granularity(granularity)
    stats = [F.count(F.lit(1)).alias("sample_count")]
    for m in S.direction_metrics(direction):
        value = F.when(F.isnan(m.column), F.lit(INFINITE)).otherwise(F.col(m.column))
        stats += [F.kll_sketch_agg_double(value, F.lit(SKETCH_SIZE)).alias(f"{m.prefix}_sketch"),
                  F.count_if(F.isnan(m.column)).alias(f"{m.prefix}_nans")]
    return with_calendar_month(complete_rows(measurements, granularity, direction)).groupBy(*PERIOD_COLS, *keys).agg(*stats)


def _values(metric: S.SummaryMetric) -> Column:
    """The values at all percentile labels, by one search of the sketch."""
    found = F.kll_sketch_get_quantile_double(
        f"{metric.prefix}_sketch", F.array(*(F.lit(metric.raw_percentile(label) / 100) for label in S.LABELS)))
    return F.transform(found, lambda v: F.when((v == INFINITE) & (F.col(f"{metric.prefix}_nans") > 0), F.lit(float("nan"))).otherwise(v))


def merged_percentiles(sketches: DataFrame, direction: str, group_cols: Sequence[str]) -> DataFrame:
    """Percentiles of all tests behind the ``sketches`` of each group, with their ``sample_count``."""
    metrics = S.direction_metrics(direction)
    stats = [F.sum("sample_count").alias("sample_count")]
    for m in metrics:
        stats += [F.kll_merge_agg_double(f"{m.prefix}_sketch", F.lit(SKETCH_SIZE)).alias(f"{m.prefix}_sketch"),
                  F.sum(f"{m.prefix}_nans").alias(f"{m.prefix}_nans")]
    merged = sketches.groupBy(*group_cols).agg(*stats).select(
        *group_cols, "sample_count", *(_values(m).alias(m.prefix) for m in metrics))
    return merged.select(*group_cols, "sample_count", *(
        F.col(m.prefix)[i].alias(f"{m.prefix}_p{label}") for m in metrics for i, label in enumerate(S.LABELS)))
