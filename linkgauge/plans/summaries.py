"""Summary jobs: the twelve monthly summaries and the views built on them.

Every job takes the Spark session and the folder holding the input tables.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from linkgauge import schemas as S
from linkgauge.operators.filters import (
    column_projection, complete_rows, dimension_filter, min_sample_filter, period_filter,
)
from linkgauge.operators.reshape import entity_profile, percentile_slice, percentile_table, polarity_long
from linkgauge.plans.context import Job, next_month
from linkgauge.runtime import materialize
from linkgauge.sources.tables import TableSource, flatten_tests

REPORT_MONTH = dt.date(2025, 3, 1)
PERIOD = ["period_start", "period_end"]


def _summary_job(direction: str, granularity: str):
    def job(spark: SparkSession, folder: str) -> DataFrame:
        return Job(spark, folder).summary(direction, granularity)
    job.__name__ = f"{direction}s_by_{granularity}"
    job.__doc__ = (f"Monthly {direction} percentiles and test count per {granularity.replace('_', ' and ')} "
                   f"group, over the whole raw table.")
    return job


downloads_by_country = _summary_job("download", "country")
downloads_by_country_asn = _summary_job("download", "country_asn")
downloads_by_subdivision = _summary_job("download", "subdivision1")
downloads_by_subdivision_asn = _summary_job("download", "subdivision1_asn")
downloads_by_city = _summary_job("download", "city")
downloads_by_city_asn = _summary_job("download", "city_asn")
uploads_by_country = _summary_job("upload", "country")
uploads_by_country_asn = _summary_job("upload", "country_asn")
uploads_by_subdivision = _summary_job("upload", "subdivision1")
uploads_by_subdivision_asn = _summary_job("upload", "subdivision1_asn")
uploads_by_city = _summary_job("upload", "city")
uploads_by_city_asn = _summary_job("upload", "city_asn")


def downloads_by_city_asn_approx(spark: SparkSession, folder: str) -> DataFrame:
    """City-and-network download percentiles in one bounded-memory aggregation.

    Same groups and counts as the exact summary; each value is within
    ``n / 10000`` ranks of the exact one.
    """
    return Job(spark, folder).summary("download", "city_asn", exact=False)


def polarity_percentiles(spark: SparkSession, folder: str) -> DataFrame:
    """Long-form country percentiles showing the raw percentile behind each label."""
    job = Job(spark, folder)
    keys = [*PERIOD, "country_code"]
    out = polarity_long(job.summary("download", "country"), "download", keys).unionByName(
        polarity_long(job.summary("upload", "country"), "upload", keys))
    return out.select(*PERIOD, "direction", "country_code", "metric", "label", "raw_percentile",
                      "sample_count", "value")


def measurement_scan(spark: SparkSession, folder: str) -> DataFrame:
    """Both raw tables, read with their declared schema and flattened."""
    return TableSource(spark, folder).all_measurements()


def period_filter_march(spark: SparkSession, folder: str) -> DataFrame:
    """Download tests of March 2025 (half-open period)."""
    src = TableSource(spark, folder)
    rows = flatten_tests(src.raw_tests("download"), "download")
    return period_filter(rows, REPORT_MONTH, next_month(REPORT_MONTH)).drop("direction")


def complete_rows_city_asn(spark: SparkSession, folder: str) -> DataFrame:
    """Tests of both directions usable for the city-and-network summaries."""
    return complete_rows(TableSource(spark, folder).all_measurements(), "city_asn")


def merge_directions_city_asn(spark: SparkSession, folder: str) -> DataFrame:
    """Finest-granularity download and upload summaries paired per group."""
    return Job(spark, folder).merged("city_asn")


def summary_sorted(spark: SparkSession, folder: str) -> DataFrame:
    """March 2025 city-and-network download summary in key order, with positions.

    Positions are assigned without moving the table into one task: the rows
    are range-partitioned on the keys, each partition's row count gives its
    offset, and rows are numbered inside their own partition.
    """
    keys = list(S.GRANULARITY_KEYS["city_asn"])
    month = Job(spark, folder).month("download", "city_asn", REPORT_MONTH)
    return with_positions(month, keys)


def with_positions(df: DataFrame, keys: list[str], name: str = "position") -> DataFrame:
    """Add a 1-based global position in ascending ``keys`` order (keys unique)."""
    # Range borders are sampled anew in every run, so counts and rows must come from one stored run.
    ranged = materialize(df.repartitionByRange(*keys).withColumn("_part", F.spark_partition_id()), "ranged-rows")
    counts = ranged.groupBy("_part").agg(F.count(F.lit(1)).alias("_rows"))
    offsets = counts.select("_part", F.coalesce(
        F.sum("_rows").over(Window.orderBy("_part").rowsBetween(Window.unboundedPreceding, -1)),
        F.lit(0)).alias("_offset"))
    local = Window.partitionBy("_part").orderBy(*keys)
    # One offset row per partition: a broadcast bounded by the partition count.
    out = ranged.join(F.broadcast(offsets), "_part").withColumn(
        name, (F.col("_offset") + F.row_number().over(local)).cast("long"))
    return out.select(name, *[c for c in df.columns])


def dimension_filter_us_top_network(spark: SparkSession, folder: str) -> DataFrame:
    """March 2025 city-and-network download rows of the busiest US network."""
    job = Job(spark, folder)
    by_asn = (job.month("download", "country_asn", REPORT_MONTH).where(F.col("country_code") == "US")
              .groupBy("asn").agg(F.sum("sample_count").alias("tests")))
    top = by_asn.orderBy(F.desc("tests"), F.asc("asn")).limit(1).collect()
    month = job.month("download", "city_asn", REPORT_MONTH)
    if not top:
        return month.limit(0)
    return dimension_filter(month, "city_asn", {"country_code": "US", "asn": top[0]["asn"]})


def column_projection_country(spark: SparkSession, folder: str) -> DataFrame:
    """Four named columns of the March 2025 country download summary."""
    month = Job(spark, folder).month("download", "country", REPORT_MONTH)
    return column_projection(month, ["country_code", "sample_count", "download_p95", "loss_p95"])


def percentile_slice_city(spark: SparkSession, folder: str) -> DataFrame:
    """Merged city summaries as four scoring metrics at p95, every month."""
    return percentile_slice(Job(spark, folder).merged("city"), [*PERIOD, *S.GRANULARITY_KEYS["city"]], 95)


def percentile_table_country(spark: SparkSession, folder: str) -> DataFrame:
    """Nine rows per country and month, one per percentile label."""
    return percentile_table(Job(spark, folder).merged("country"), [*PERIOD, "country_code"])


def entity_profile_country(spark: SparkSession, folder: str) -> DataFrame:
    """Each country's monthly percentiles folded into a nested metric map."""
    return entity_profile(Job(spark, folder).merged("country"), [*PERIOD, "country_code"])


def min_sample_filter_city(spark: SparkSession, folder: str, minimum: int = 100) -> DataFrame:
    """City download groups with at least ``minimum`` tests in a month."""
    keys = [*PERIOD, *S.GRANULARITY_KEYS["city"]]
    return min_sample_filter(Job(spark, folder).summary("download", "city"), minimum).select(*keys, "sample_count")


def entity_lookup_us_networks(spark: SparkSession, folder: str, country: str = "US",
                              start: dt.date = REPORT_MONTH, percentile: int = 95) -> DataFrame:
    """Metric vector per network of one country and month, with match counts per direction.

    A network whose number matches no row or several rows (two spellings of
    its name) in a direction gets null metrics.
    """
    job = Job(spark, folder)
    down = job.month("download", "country_asn", start).where(F.col("country_code") == F.lit(country))
    up = job.month("upload", "country_asn", start).where(F.col("country_code") == F.lit(country))

    def side(df, prefixes, count_name):
        cols = [F.first(f"{p}_p{percentile}").alias(f"{p}_p{percentile}") for p in prefixes]
        return df.groupBy("asn").agg(F.count(F.lit(1)).alias(count_name), *cols)

    d = side(down, ["download", "latency", "loss"], "match_down")
    u = side(up, ["upload"], "match_up")
    joined = d.join(u, "asn", "full_outer")
    ok = (F.coalesce(F.col("match_down"), F.lit(0)) == 1) & (F.coalesce(F.col("match_up"), F.lit(0)) == 1)
    metric = lambda p: F.when(ok, F.col(f"{p}_p{percentile}")).cast("double")
    return joined.select(
        "asn", F.coalesce("match_down", F.lit(0)).cast("long").alias("match_down"),
        F.coalesce("match_up", F.lit(0)).cast("long").alias("match_up"),
        metric("download").alias("download_throughput_mbps"), metric("upload").alias("upload_throughput_mbps"),
        metric("latency").alias("latency_ms"), metric("loss").alias("packet_loss"))


def country_month_lookup(spark: SparkSession, folder: str, start: dt.date = REPORT_MONTH,
                         percentile: int = 95) -> DataFrame:
    """Country metric vectors for requests given as codes in any case.

    Requests are every country code of the country table, lower-cased; the
    code is upper-cased and the period end defaults to one month after start.
    """
    job = Job(spark, folder)
    requests = job.table("country_codes").select(
        F.lower("alpha_2").alias("code"), F.lit(start).alias("period_start"),
        F.lit(None).cast("date").alias("period_end"))
    return lookup_country_months(job, requests, percentile)


def lookup_country_months(job: Job, requests: DataFrame, percentile: int = 95) -> DataFrame:
    """Resolve ``(code, period_start, period_end?)`` requests against country summaries."""
    req = requests.select(F.upper("code").alias("country_code"), "period_start",
                          F.coalesce("period_end", F.add_months("period_start", 1)).alias("period_end"))
    first, last = req.agg(F.trunc(F.min("period_start"), "month"),
                          F.add_months(F.trunc(F.max("period_end"), "month"), 1)).first()
    if first is None:
        first, last = REPORT_MONTH, next_month(REPORT_MONTH)
    down = job.months("download", "country", first, last).select(
        *PERIOD, "country_code", *[F.col(f"{p}_p{percentile}") for p in ("download", "latency", "loss")],
        F.lit(True).alias("_d"))
    up = job.months("upload", "country", first, last).select(*PERIOD, "country_code", f"upload_p{percentile}",
                                                 F.lit(True).alias("_u"))
    joined = req.join(down, [*PERIOD, "country_code"], "left").join(up, [*PERIOD, "country_code"], "left")
    found = F.col("_d").isNotNull() & F.col("_u").isNotNull()
    metric = lambda p: F.when(found, F.col(f"{p}_p{percentile}")).cast("double")
    return joined.select("country_code", *PERIOD, found.alias("found"),
                         metric("download").alias("download_throughput_mbps"),
                         metric("upload").alias("upload_throughput_mbps"),
                         metric("latency").alias("latency_ms"), metric("loss").alias("packet_loss"))
