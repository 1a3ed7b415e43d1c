"""Counts of measured values that add up, and exact percentiles of any union of them.

A percentile can't be derived from percentiles of parts, but it can from counts
per value: those of two deliveries, two months or two places just add up. So
each test is read once, and late tests only bring further counts.

Ranks are found in two steps. Values fall into narrow buckets of a fixed
logarithmic scale, and a running sum over a group's buckets (a few thousand at
most, however many tests it has) tells which bucket holds the wanted rank. Only
the values of these buckets are then put in order, each bucket by itself, so that
a group with a third of all tests is spread over many tasks.
"""

from __future__ import annotations

import uuid
from collections.abc import Callable, Mapping, Sequence

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql import types as T

from linkgauge import schemas as S
from linkgauge.operators.filters import complete_rows
from linkgauge.operators.quantiles import target_rank, value_bucket

PERIOD = ["period_start", "period_end"]

Rank = tuple[str, Callable[[Column], Column]]
"""A metric's prefix, and the wanted rank (from 1, NaN last) as a function of the number of tests."""


def percentile_rank(metric: S.SummaryMetric, label: int) -> Rank:
    """The rank that a summary's percentile column ``{prefix}_p{label}`` shows."""
    return metric.prefix, lambda n: target_rank(n, metric.raw_percentile(label))


def monthly_value_counts(measurements: DataFrame, direction: str, granularity: str) -> DataFrame:
    """``month``, the granularity's keys, ``metric``, ``value`` and ``n``: how many complete tests have that value.

    Repeated tests count each time, and NaN is a value like others.
    """
    keys = S.check_granularity(granularity)
    metrics = S.direction_metrics(direction)
    rows = complete_rows(measurements, granularity, direction).select(
        F.trunc("date", "month").alias("month"), *keys, *(F.col(m.column).alias(m.prefix) for m in metrics))
    return (rows.unpivot(["month", *keys], [m.prefix for m in metrics], "metric", "value")
            .groupBy("month", *keys, "metric", "value").agg(F.count(F.lit(1)).alias("n")))


class ValueCounts:
    """Value counts of one granularity, stored below ``root``, to which deliveries of tests are added.

    The counts of a delivery are written under a name of their own and then
    listed; readers see listed counts only. So a delivery that was stopped can be
    added again, and one that is listed already is not read a second time.
    """

    def __init__(self, spark: SparkSession, root: str, granularity: str):
        self.spark, self.root, self.granularity = spark, root.rstrip("/"), granularity
        self.keys = list(S.check_granularity(granularity))
        self.schema = T.StructType([T.StructField("month", T.DateType()), *(T.StructField(k, S.KEY_TYPES[k]) for k in self.keys)]
                                   ).add("metric", "string").add("value", "double").add("n", "long")

    def _listed(self) -> dict[str, str]:
        folder = self.spark.sparkContext._jvm.org.apache.hadoop.fs.Path(f"{self.root}/deliveries")
        if not folder.getFileSystem(self.spark.sparkContext._jsc.hadoopConfiguration()).exists(folder):
            return {}
        rows = self.spark.read.schema("delivery string, counts string").parquet(f"{self.root}/deliveries")
        return {r["delivery"]: r["counts"] for r in rows.groupBy("delivery").agg(F.min("counts").alias("counts")).collect()}

    def add(self, measurements: DataFrame, direction: str, delivery: str) -> None:
        """Count the tests of one delivery; ``delivery`` names it, once for each direction."""
        name = f"{direction}/{delivery}"
        if name in self._listed():
            return
        counts = f"counts-{uuid.uuid4().hex}"
        monthly_value_counts(measurements, direction, self.granularity).write.parquet(f"{self.root}/{counts}")
        self.spark.createDataFrame([(name, counts)], "delivery string, counts string").coalesce(1).write.mode(
            "append").parquet(f"{self.root}/deliveries")

    def counts(self) -> DataFrame:
        """The counts of all deliveries; a value may have several rows."""
        paths = [f"{self.root}/{counts}" for counts in self._listed().values()]
        return self.spark.read.schema(self.schema).parquet(*paths) if paths else self.spark.createDataFrame([], self.schema)


def values_at_ranks(counts: DataFrame, keys: Sequence[str], periods: DataFrame, ranks: Mapping[str, Rank]) -> DataFrame:
    """Exact values at given ranks among all tests of each group and period.

    ``counts`` are value counts by month and ``keys`` (never null); ``periods`` lists the wanted groups with the
    first day and the day after the last of a period of whole months. Periods
    may overlap: their tests are not repeated. Returns ``keys``, the period,
    ``n_{metric}`` (number of tests) for every metric asked for and a column for each entry of
    ``ranks``; groups without tests in a period are absent, and what a metric without tests would give is null.
    """
    keys = list(keys)
    group = [*keys, *PERIOD]
    metrics = list(dict.fromkeys(metric for metric, _ in ranks.values()))
    counts = counts.where(F.col("metric").isin(metrics)).withColumn("bucket", value_bucket(F.col("value")))
    by_month = counts.groupBy(*keys, "month", "metric", "bucket").agg(F.sum("n").alias("n"))
    # Counts and periods meet by group alone: what overlapping periods repeat stays in its partition until the ranks are known.
    in_period = (F.col("month") >= F.col("period_start")) & (F.col("month") < F.col("period_end"))
    sizes = (by_month.repartition(*keys).join(periods.select(*group).distinct(), keys).where(in_period)
             .groupBy(*group, "metric", "bucket").agg(F.sum("n").alias("n")))

    whole = Window.partitionBy(*group, "metric")
    up_to = whole.orderBy("bucket").rowsBetween(Window.unboundedPreceding, Window.currentRow)
    sizes = sizes.withColumn("total", F.sum("n").over(whole)).withColumn("end", F.sum("n").over(up_to))
    asked = F.array(*(F.struct(F.lit(name).alias("name"), F.lit(metric).alias("of"), rank(F.col("total")).cast("long").alias("rank"))
                      for name, (metric, rank) in ranks.items()))
    inside = F.filter(asked, lambda a: (a["of"] == F.col("metric")) & (a["rank"] <= F.col("end"))
                      & (a["rank"] > F.col("end") - F.col("n")))
    targets = sizes.select(*group, "metric", "bucket", "total", (F.col("end") - F.col("n")).alias("before"),
                           F.explode(inside).alias("a")).select(
        *group, "metric", "bucket", "total", "a.name", (F.col("a.rank") - F.col("before")).alias("rank"))

    in_order = Window.partitionBy(*group, "name").orderBy("value").rowsBetween(Window.unboundedPreceding, Window.currentRow)
    found = (counts.join(targets, [*keys, "metric", "bucket"]).where(in_period)
             .withColumn("end", F.sum("n").over(in_order))
             .where((F.col("rank") <= F.col("end")) & (F.col("rank") > F.col("end") - F.col("n"))))
    return found.groupBy(*group).agg(
        *(F.max(F.when(F.col("metric") == m, F.col("total"))).alias(f"n_{m}") for m in metrics),
        *(F.max(F.when(F.col("name") == name, F.col("value"))).alias(name) for name in ranks))
