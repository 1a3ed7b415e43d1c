"""Percentile summaries of speed tests per period and granularity.

One parameterised builder covers all twelve summaries (two directions times
six granularities): keep complete rows, assign each to its period, group by
the period and the granularity's keys, count, and take nine nearest-rank
percentiles of each metric.
"""

from __future__ import annotations

from functools import reduce
from operator import and_
from typing import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from linkgauge import schemas as S
from linkgauge.operators.filters import complete_rows, metric_columns
from linkgauge.runtime import broadcast_if_small, materialize
from linkgauge.operators.quantiles import (
    DEFAULT_ACCURACY, DEFAULT_SMALL_GROUP_ROWS, approximate_percentiles, key_join, nearest_rank_percentiles,
)

PERIOD_COLS = ["period_start", "period_end"]
SPAN_COLS = ["_from", "_to"]
"""Days that lie in the same periods."""


def with_calendar_month(df: DataFrame, date_col: str = "date") -> DataFrame:
    """Add the calendar month ``[first day, first day of next month)`` of each row."""
    start = F.trunc(F.col(date_col), "month")
    return df.withColumn("period_start", start).withColumn("period_end", F.add_months(start, 1))


def _days(periods: DataFrame) -> DataFrame:
    """Every distinct period (and what else the rows hold) once for each of its days, ``_day``."""
    return periods.distinct().withColumn("_day", F.explode(F.sequence(F.col("period_start"), F.date_sub(F.col("period_end"), 1))))


def with_periods(df: DataFrame, periods: DataFrame, date_col: str = "date") -> DataFrame:
    """Pair each row with every requested period containing its date.

    ``periods`` holds ``period_start``/``period_end`` (valid, half-open). They
    are expanded to one row per day and broadcast, so this is an equi-join
    on the date with no shuffle of the rows; overlapping periods
    repeat a row once per period. The day table's size follows the request
    list, not the data; it is broadcast only after its size is checked, and
    a request list too long for that takes a shuffle join instead.
    """
    days = _days(periods.select(*PERIOD_COLS))
    return df.join(broadcast_if_small(days), F.col(date_col) == F.col("_day")).drop("_day")


def summarize(measurements: DataFrame, direction: str, granularity: str, *,
              periods: DataFrame | None = None, exact: bool = True,
              accuracy: int | None = None, small_group_rows: int | None = None) -> DataFrame:
    """Summary of one direction at one granularity.

    ``measurements`` is a flattened table of that direction (see
    :func:`linkgauge.sources.tables.flatten_tests`). Without ``periods`` rows
    fall into calendar months. Output: ``period_start, period_end``, the
    granularity's keys, ``sample_count`` and the direction's percentile
    columns. ``exact=False`` gives bounded-memory approximate percentiles.
    ``small_group_rows`` moves the line between groups ranked in memory and
    groups ranked by the two-pass route.
    """
    keys = list(S.check_granularity(granularity))
    metrics = S.direction_metrics(direction)
    rows = complete_rows(measurements, granularity, direction)
    rows = with_calendar_month(rows) if periods is None else with_periods(rows, periods)
    rows = rows.select(*PERIOD_COLS, *keys, *metric_columns(direction))
    group_cols = PERIOD_COLS + keys
    if exact:
        return nearest_rank_percentiles(rows, group_cols, metrics, accuracy=accuracy or DEFAULT_ACCURACY,
                                        small_group_rows=DEFAULT_SMALL_GROUP_ROWS if small_group_rows is None
                                        else small_group_rows)
    return approximate_percentiles(rows, group_cols, metrics, accuracy=accuracy or 10_000)


def merge_directions(down: DataFrame, up: DataFrame, keys: Sequence[str],
                     period_cols: Sequence[str] = tuple(PERIOD_COLS)) -> DataFrame:
    """Inner-join a download and an upload summary on period and keys.

    ``sample_count`` becomes ``sample_count_down`` and ``sample_count_up``;
    groups seen in one direction only are dropped.
    """
    on = list(period_cols) + list(keys)
    d = down.withColumnRenamed("sample_count", "sample_count_down")
    u = up.withColumnRenamed("sample_count", "sample_count_up")
    joined = d.join(u, on, "inner")
    pct = [c for c in S.percentile_columns() if c in joined.columns]
    return joined.select(*on, "sample_count_down", "sample_count_up", *pct)


def _repeat_per_granularity(df: DataFrame, granularities: Sequence[str], carry: Sequence[str]) -> DataFrame:
    """One copy of each row per granularity whose keys it has, other keys null, with ``carry`` columns."""
    variants = []
    for g in granularities:
        keys = S.check_granularity(g)
        variants.append(F.when(reduce(and_, [F.col(k).isNotNull() for k in keys]), F.struct(
            F.lit(g).alias("granularity"),
            *[(F.col(k) if k in keys else F.lit(None).cast(S.KEY_TYPES[k])).alias(k) for k in S.ALL_KEYS])))
    out = df.select(*carry, F.explode(F.array(*variants)).alias("_v")).where(F.col("_v").isNotNull())
    return out.select(*carry, "_v.*")


def _value_lists(tests: DataFrame, columns: Sequence[str], list_rows: int) -> DataFrame:
    """Tests with equal span and keys as one row: ``_n`` and a list of values for each metric column.

    Lists hold about ``list_rows`` tests at most; what has more gets several rows.
    """
    place = [*SPAN_COLS, *S.ALL_KEYS]
    crowded = materialize(tests.groupBy(*place).agg(F.count(F.lit(1)).alias("_n")).where(F.col("_n") > list_rows)
                          .withColumn("_pieces", F.ceil(F.col("_n") / list_rows)).drop("_n"), "crowded-places")
    piece = F.lit(0)
    if not crowded.isEmpty():
        tests = key_join(tests, broadcast_if_small(crowded), place, "left")
        piece = F.pmod(F.monotonically_increasing_id(), F.coalesce("_pieces", F.lit(1)))
    lists = materialize(tests.withColumn("_piece", piece).groupBy(*place, "_piece").agg(
        F.count(F.lit(1)).alias("_n"), *[F.collect_list(c).alias(c) for c in columns]).drop("_piece"), "value-lists")
    # Stored lists may hold nulls as far as their schema tells; without that they sort much faster.
    return lists.select(*place, "_n", *[F.transform(c, lambda v: F.coalesce(v, F.lit(float("nan")))).alias(c) for c in columns])


def summarize_granularities(measurements: DataFrame, direction: str, granularities: Sequence[str] = S.GRANULARITIES,
                            *, periods: DataFrame | None = None, cells: DataFrame | None = None,
                            accuracy: int | None = None, small_group_rows: int = DEFAULT_SMALL_GROUP_ROWS) -> DataFrame:
    """Summaries of several granularities and overlapping periods from one percentile pass.

    Tests are not repeated one by one. Those with equal keys whose dates lie in
    the same periods are first gathered in one row of value lists, and only such
    rows are repeated for each granularity whose keys they have (keys outside it
    set to null) and each period.
    Output: ``period_start, period_end, granularity``, all six key columns,
    ``sample_count`` and the direction's percentiles. ``cells`` (period and
    granularity columns, a request list) restricts the build to those cells
    before any aggregation. Groups over ``small_group_rows`` tests are not ranked in memory.
    """
    columns = metric_columns(direction)
    group_cols = PERIOD_COLS + ["granularity", *S.ALL_KEYS]
    tests = measurements.where(reduce(and_, [F.col(c).isNotNull() for c in columns]))
    asked = periods if cells is None else cells
    if asked is None:
        tests = with_calendar_month(tests).withColumnsRenamed(dict(zip(PERIOD_COLS, SPAN_COLS)))
    else:
        # The latest start and the earliest end among the periods of a day are the same for all days that share their periods.
        of = PERIOD_COLS if cells is None else [*PERIOD_COLS, "granularity"]
        days = _days(asked.select(*of))
        spans = days.groupBy("_day").agg(F.max("period_start").alias(SPAN_COLS[0]), F.min("period_end").alias(SPAN_COLS[1]))
        asked = materialize(days.join(spans, "_day").select(*SPAN_COLS, *of).distinct(), "asked-periods")
        tests = tests.join(broadcast_if_small(spans), F.col("date") == F.col("_day"))
    lists = _value_lists(tests.select(*SPAN_COLS, *S.ALL_KEYS, *columns), columns, max(small_group_rows, 1))
    rows = _repeat_per_granularity(lists, list(granularities), [*SPAN_COLS, "_n", *columns])
    if asked is None:
        rows = rows.withColumnsRenamed(dict(zip(SPAN_COLS, PERIOD_COLS)))
    else:
        rows = rows.join(broadcast_if_small(asked), [c for c in [*SPAN_COLS, "granularity"] if c in asked.columns])
    return nearest_rank_percentiles(rows, group_cols, S.direction_metrics(direction),
                                    accuracy=accuracy or DEFAULT_ACCURACY, small_group_rows=small_group_rows,
                                    group_counts=rows.groupBy(*group_cols).agg(F.sum("_n").alias("_n")))
