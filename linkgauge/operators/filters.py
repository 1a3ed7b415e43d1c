"""Row filters and projections over measurements and summaries."""

from __future__ import annotations

import datetime as dt
from functools import reduce
from operator import and_
from typing import Mapping, Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from linkgauge import schemas as S


def check_period(start: dt.date, end: dt.date) -> None:
    """A period is half-open ``[start, end)`` and must not be empty."""
    if start >= end:
        raise ValueError(f"empty or reversed period: start {start} is not before end {end}")


def period_filter(df: DataFrame, start: dt.date, end: dt.date, date_col: str = "date") -> DataFrame:
    """Rows with ``start <= date < end``; an empty or reversed period is an error."""
    check_period(start, end)
    return df.where((F.col(date_col) >= F.lit(start)) & (F.col(date_col) < F.lit(end)))


def metric_columns(direction: str) -> list[str]:
    """Measurement columns that a direction's summary needs."""
    return list(dict.fromkeys(m.column for m in S.direction_metrics(direction)))


def completeness(granularity: str, direction: str) -> Column:
    """True when every key of the granularity and every metric of the direction is present.

    NaN and empty strings count as present.
    """
    needed = list(S.check_granularity(granularity)) + metric_columns(direction)
    return reduce(and_, [F.col(c).isNotNull() for c in needed])


def complete_rows(measurements: DataFrame, granularity: str, direction: str | None = None) -> DataFrame:
    """Rows usable for a summary of ``granularity``.

    With ``direction`` None the table holds both directions (a ``direction``
    column) and each row is judged by its own direction's metrics.
    """
    if direction is not None:
        return measurements.where(completeness(granularity, direction))
    return measurements.where(
        F.when(F.col("direction") == "download", completeness(granularity, "download"))
        .otherwise(completeness(granularity, "upload"))
    )


FILTERABLE = {
    "country_code": "country_code",
    "asn": "asn",
    "city": "city",
    "subdivision1": "subdivision1_name",
}


def dimension_filter(summary: DataFrame, granularity: str, filters: Mapping[str, object]) -> DataFrame:
    """Equality filters on country, network, city and region name, ANDed.

    ``filters`` maps ``country_code``, ``asn``, ``city`` or ``subdivision1``
    (matched against ``subdivision1_name``) to a value; None means no filter.
    Filtering on a key the granularity lacks is an error.
    """
    keys = S.check_granularity(granularity)
    conditions = []
    for name, value in filters.items():
        if name not in FILTERABLE:
            raise ValueError(f"unknown filter {name!r}; expected one of {sorted(FILTERABLE)}")
        if value is None:
            continue
        column = FILTERABLE[name]
        if column not in keys:
            raise ValueError(f"granularity {granularity!r} has no {column!r} to filter on")
        conditions.append(F.col(column) == F.lit(value))
    return summary.where(reduce(and_, conditions)) if conditions else summary


def column_projection(df: DataFrame, columns: Sequence[str]) -> DataFrame:
    """The named columns in the given order; an unknown name is an error."""
    missing = [c for c in columns if c not in df.columns]
    if missing:
        raise ValueError(f"unknown columns {missing}; available: {df.columns}")
    return df.select(*columns)


def min_sample_filter(summary: DataFrame, minimum: int = 100) -> DataFrame:
    """Groups with at least ``minimum`` tests."""
    return summary.where(F.col("sample_count") >= F.lit(minimum))
