"""Per-job access to input tables and to the monthly summaries built from them."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, SparkSession

from linkgauge import schemas as S
from linkgauge.operators.filters import period_filter
from linkgauge.operators.scoring import RuleSet, rule_table
from linkgauge.operators.summarize import merge_directions, summarize
from linkgauge.runtime import materialize
from linkgauge.sources.tables import TableSource

BASELINE_SCENARIO = "baseline"


class Job:
    """Inputs of one job over the tables of ``folder``.

    Summaries are built once per job and reused by every step that needs
    them; each one is a full aggregation over the whole raw table.
    """

    def __init__(self, spark: SparkSession, folder: str):
        self.spark = spark
        self.src = TableSource(spark, folder)
        self._summaries: dict[tuple, DataFrame] = {}
        self._rules = None

    def table(self, name: str) -> DataFrame:
        return self.src.table(name)

    def summary(self, direction: str, granularity: str, *, exact: bool = True) -> DataFrame:
        """Calendar-month summary of one direction at one granularity."""
        key = (direction, granularity, exact)
        if key not in self._summaries:
            self._summaries[key] = summarize(self.src.measurements(direction), direction, granularity, exact=exact)
        return self._summaries[key]

    def months(self, direction: str, granularity: str, start: dt.date, end: dt.date) -> DataFrame:
        """The summary of the calendar months from ``start`` to before ``end`` (firsts of a month).

        Only their tests are read, and the result is stored, so that a job
        with several uses of it aggregates the tests once.
        """
        key = (direction, granularity, start, end)
        if key not in self._summaries:
            rows = period_filter(self.src.measurements(direction), start, end)
            self._summaries[key] = materialize(summarize(rows, direction, granularity), "month-summary")
        return self._summaries[key]

    def month(self, direction: str, granularity: str, start: dt.date) -> DataFrame:
        """One calendar month of a summary, without period columns."""
        keys = S.GRANULARITY_KEYS[granularity]
        df = self.months(direction, granularity, start, next_month(start)).drop("period_start", "period_end")
        return df.select(*keys, *[c for c in df.columns if c not in keys])

    def merged_month(self, granularity: str, start: dt.date) -> DataFrame:
        """Download and upload summaries of one calendar month joined on their keys."""
        down, up = (self.months(d, granularity, start, next_month(start)) for d in ("download", "upload"))
        return merge_directions(down, up, S.GRANULARITY_KEYS[granularity])

    def merged(self, granularity: str) -> DataFrame:
        """Download and upload summaries joined on month and keys."""
        return merge_directions(self.summary("download", granularity), self.summary("upload", granularity),
                                S.GRANULARITY_KEYS[granularity])

    def rules(self) -> DataFrame:
        if self._rules is None:
            self._rules = rule_table(self.table("rule_configs"))[0]
        return self._rules

    def rule_errors(self) -> DataFrame:
        return rule_table(self.table("rule_configs"))[1]

    def baseline(self) -> RuleSet:
        return RuleSet.from_rules(self.rules(), BASELINE_SCENARIO)


def first_of_month(day: dt.date) -> dt.date:
    return day.replace(day=1)


def next_month(day: dt.date) -> dt.date:
    return (day.replace(day=28) + dt.timedelta(days=4)).replace(day=1)
