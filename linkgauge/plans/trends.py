"""Trend jobs: monthly score series per country, region and city."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from linkgauge import schemas as S
from linkgauge.operators import geo as G
from linkgauge.operators import scoring as SC
from linkgauge.operators.filters import complete_rows
from linkgauge.operators.summarize import with_calendar_month
from linkgauge.plans.context import Job
from linkgauge.runtime import materialize

PERIOD = ["period_start", "period_end"]
P95 = {r: f"{p}_p95" for r, p in S.REQUIREMENT_PREFIX.items()}


def _series(df: DataFrame, keys: list[str], rule_set: SC.RuleSet) -> DataFrame:
    """Score at p95, then loss shown in percent (scaled after scoring)."""
    return df.select(*keys, *PERIOD, SC.score_column(rule_set, P95).alias("score"),
                     F.col("download_p95").alias("download_throughput_mbps"),
                     F.col("upload_p95").alias("upload_throughput_mbps"),
                     F.col("latency_p95").alias("latency_ms"), (F.col("loss_p95") * 100).alias("packet_loss_pct"))


def country_trend(spark: SparkSession, folder: str) -> DataFrame:
    """Monthly score and metrics per country; months lacking a direction are skipped."""
    job = Job(spark, folder)
    return _series(job.merged("country"), ["country_code"], job.baseline())


def subdivision_trend(spark: SparkSession, folder: str) -> DataFrame:
    """Monthly score and metrics per region, from the unpaired roll-up."""
    job = Job(spark, folder)
    rolled = G.subdivision_rollup_unpaired(job.summary("download", "city"), job.summary("upload", "city"))
    return _series(rolled, ["country_code", "subdivision_code"], job.baseline())


def city_trend(spark: SparkSession, folder: str) -> DataFrame:
    """Monthly score and metrics per (country, region code, city).

    When a city name occurs under several region names with the same code,
    the row with the smallest region name is taken in each direction.
    """
    job = Job(spark, folder)
    keys = ["country_code", "subdivision1_iso_code", "city"]
    w = Window.partitionBy(*PERIOD, *keys).orderBy("subdivision1_name")

    def first(df):
        return df.withColumn("_r", F.row_number().over(w)).where("_r = 1").drop("_r", "subdivision1_name")

    down = first(job.summary("download", "city")).withColumnRenamed("sample_count", "sample_count_down")
    up = first(job.summary("upload", "city")).withColumnRenamed("sample_count", "sample_count_up")
    return _series(down.join(up, [*PERIOD, *keys], "inner"), keys, job.baseline())


def latest_periods(spark: SparkSession, folder: str, count: int = 3) -> DataFrame:
    """The newest ``count`` months with city-level download data, with labels.

    A top-k over the distinct months (a small table), newest first.
    """
    rows = complete_rows(Job(spark, folder).src.measurements("download"), "city", "download")
    months = with_calendar_month(rows).select(*PERIOD).distinct()
    top = months.orderBy(F.desc("period_start"), F.desc("period_end")).limit(count)
    label = F.concat(F.date_format("period_start", "MMM yyyy"), F.lit(" - "), F.date_format("period_end", "MMM yyyy"))
    ranked = top.withColumn("rank", F.row_number().over(
        Window.orderBy(F.desc("period_start"), F.desc("period_end"))).cast("int"))
    return ranked.select("rank", *PERIOD, label.alias("label"))


def trend_coverage(spark: SparkSession, folder: str) -> DataFrame:
    """Points and first and last month of each country's trend series."""
    return country_trend(spark, folder).groupBy("country_code").agg(
        F.count(F.lit(1)).alias("points"), F.min("period_start").alias("first_start"),
        F.max("period_start").alias("last_start"))


def trend_compare(spark: SparkSession, folder: str, primary: str = "US", secondary: str = "DE") -> DataFrame:
    """Two countries' monthly score series lined up by period.

    Either series may have gaps (a full outer join on the period, null on the
    side lacking it); when the primary entity has no points at all the result
    is empty.
    """
    series = country_trend(spark, folder)
    first, second = (F.col("country_code") == F.lit(c) for c in (primary, secondary))
    lined_up = materialize(series.where(first | second).groupBy(*PERIOD).agg(
        F.max(F.when(first, F.col("score"))).alias("primary_score"),
        F.max(F.when(second, F.col("score"))).alias("secondary_score"), F.max(first).alias("_known")), "trend-comparison")
    known = not lined_up.where("_known").isEmpty()
    return lined_up.drop("_known") if known else lined_up.drop("_known").limit(0)


def network_trend(spark: SparkSession, folder: str) -> DataFrame:
    """Month-over-month change of score and median download throughput of every network in every country.

    Changes compare with the calendar month directly before; a network
    without a row there has none. Negative changes are for the worse.
    """
    job, keys = Job(spark, folder), ["country_code", "asn", "as_name"]
    rows = job.merged("country_asn")
    rows = rows.select(*PERIOD, *keys, "sample_count_down", "sample_count_up",
                       SC.score_column(job.baseline(), P95).alias("score"), F.col("download_p50").alias("median_download_mbps"))
    months = Window.partitionBy(*keys).orderBy("period_start")
    adjacent = F.lag("period_end").over(months) == F.col("period_start")
    change = lambda c: F.when(adjacent, F.col(c) - F.lag(c).over(months))
    return rows.select(*PERIOD, *keys, "sample_count_down", "sample_count_up", "score",
                       F.round(change("score"), 6).alias("score_change"), "median_download_mbps",
                       change("median_download_mbps").alias("median_change"))


def network_directory(spark: SparkSession, folder: str) -> DataFrame:
    """One preferred name for each country and network number, with other spellings, test counts and months seen.

    The name on most tests is preferred, then the smallest. Tests are counted
    by name first, so a task holds the names of a network, never its tests.
    """
    job, network = Job(spark, folder), ["country_code", "asn"]
    tests = job.src.all_measurements().where(
        F.col("country_code").isNotNull() & F.col("asn").isNotNull() & F.col("as_name").isNotNull())
    names = tests.groupBy(*network, "as_name").agg(
        F.count_if(F.col("direction") == "download").alias("down"), F.count_if(F.col("direction") == "upload").alias("up"),
        F.min("date").alias("first"), F.max("date").alias("last"))
    listed = names.groupBy(*network).agg(
        F.min(F.struct((-F.col("down") - F.col("up")).alias("order"), "as_name"))["as_name"].alias("as_name"),
        F.sort_array(F.collect_list("as_name")).alias("names"), F.sum("down").alias("tests_down"),
        F.sum("up").alias("tests_up"), F.min("first").alias("first"), F.max("last").alias("last"))
    return listed.select(*network, "as_name", F.array_except("names", F.array("as_name")).alias("other_names"),
                         "tests_down", "tests_up", F.trunc("first", "month").alias("first_month"),
                         F.trunc("last", "month").alias("last_month"))


def trend_against_parent(spark: SparkSession, folder: str) -> DataFrame:
    """Monthly score of every region beside its country's and of every city beside its region's.

    A place has a row for each month in which it or its parent has one, so
    gaps on either side show; ``gap`` is its lead over the parent.
    """
    job = Job(spark, folder)
    rolled = G.subdivision_rollup_unpaired(job.summary("download", "city"), job.summary("upload", "city"))
    region = ["country_code", "subdivision1_iso_code"]
    scored = materialize(_series(rolled, region, job.baseline()).select(*region, *PERIOD, "score"), "region-scores")
    countries = country_trend(spark, folder).select("country_code", *PERIOD, "score")
    regions = beside_parent(scored, region, countries, ["country_code"])
    cities = beside_parent(city_trend(spark, folder).select(*region, "city", *PERIOD, "score"), [*region, "city"], scored, region)
    columns = ["level", *region, "city", *PERIOD, "score", "parent_score", "gap"]
    return (regions.select(F.lit("subdivision1").alias("level"), "*", F.lit(None).cast("string").alias("city")).select(*columns)
            .union(cities.select(F.lit("city").alias("level"), "*").select(*columns)))


def beside_parent(places: DataFrame, keys: list[str], parents: DataFrame, parent_keys: list[str]) -> DataFrame:
    """Scores of ``places`` and of their parents over the months that either has; a place needs a row of its own to appear."""
    expected = places.select(*keys).distinct().join(parents, parent_keys)
    both = places.select(*keys, *PERIOD, F.col("score"), F.lit(None).cast("double").alias("parent_score")).union(
        expected.select(*keys, *PERIOD, F.lit(None).cast("double"), "score"))
    return both.groupBy(*keys, *PERIOD).agg(F.max("score").alias("score"), F.max("parent_score").alias("parent_score")).withColumn(
        "gap", F.round(F.col("score") - F.col("parent_score"), 6))
