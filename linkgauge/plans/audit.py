"""Jobs auditing the published and local summary stores, and data-quality checks."""

from __future__ import annotations

import datetime as dt
from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from linkgauge import schemas as S
from linkgauge.operators import audit as A
from linkgauge.operators.summarize import summarize
from linkgauge.plans.context import Job
from linkgauge.plans.store import validate_requests
from linkgauge.runtime import materialize

# Address prefix of newly published files.
DEFAULT_URL_BASE = "https://objects.example.net/nq-cache"


def manifest_table(spark: SparkSession, folder: str) -> DataFrame:
    """Published files with parsed paths; bad versions or paths fail the job."""
    return A.manifest_table(Job(spark, folder).table("manifest_files"))


def manifest_select(spark: SparkSession, folder: str) -> DataFrame:
    """Country data files of both directions with a period starting in the second half of 2024."""
    selected = A.manifest_select(A.manifest_table(Job(spark, folder).table("manifest_files")),
                                 datasets=["downloads_by_country", "uploads_by_country"], files=["data.parquet"],
                                 after=dt.date(2024, 6, 1), before=dt.date(2025, 1, 1))
    return selected.select("path", "period_start", "period_end", "dataset", "filename", "sha256")


def manifest_datasets(spark: SparkSession, folder: str) -> DataFrame:
    """Distinct table names of the manifest, sorted."""
    return A.manifest_table(Job(spark, folder).table("manifest_files")).select("dataset").distinct().orderBy("dataset")


def manifest_periods(spark: SparkSession, folder: str) -> DataFrame:
    """Distinct periods of the manifest, sorted."""
    return (A.manifest_table(Job(spark, folder).table("manifest_files")).select("period_start", "period_end")
            .distinct().orderBy("period_start", "period_end"))


def file_inventory(spark: SparkSession, folder: str) -> DataFrame:
    """Locally stored files with well-formed paths, parsed, with size and hash."""
    return A.file_inventory(Job(spark, folder).table("local_files"))


def manifest_diff(spark: SparkSession, folder: str) -> DataFrame:
    """Every published or local file classified against the other side."""
    job = Job(spark, folder)
    return A.manifest_diff(job.table("manifest_files"), A.file_inventory(job.table("local_files")))


def cache_pull_plan(spark: SparkSession, folder: str) -> DataFrame:
    """Files to fetch so the local store matches the manifest, without and with force."""
    job = Job(spark, folder)
    remote, local = job.table("manifest_files"), job.table("local_files")
    return A.fetch_worklist(remote, local, False).unionByName(A.fetch_worklist(remote, local, True))


def cache_publish(spark: SparkSession, folder: str, force: bool = False, url_base: str = DEFAULT_URL_BASE,
                  upload: Callable[[str, str], None] | None = None) -> DataFrame:
    """The manifest after publishing local-only files.

    ``upload(path, url)`` is called on the executors for every file to
    publish; it should replace a file that is there already, as a lost task runs
    again. The new manifest is written (to the shared scratch folder) only if
    every upload succeeded, and returned as read back. Without ``upload`` the
    files are taken to be in place.
    """
    job = Job(spark, folder)
    remote = job.table("manifest_files")
    published = materialize(A.publish_worklist(remote, job.table("local_files"), force, url_base), "publish-worklist")
    if upload is not None:
        def send(rows):
            for row in rows:
                upload(row["path"], row["url"])
        published.foreachPartition(send)
    return materialize(A.publish_manifest(remote, published), "manifest")


def cache_usage_report(spark: SparkSession, folder: str) -> DataFrame:
    """Per stored period and in total: tables, data bytes, billed bytes, query seconds."""
    job = Job(spark, folder)
    return A.usage_rollup(job.table("local_files"), job.table("run_stats"))


def field_fill_rates(spark: SparkSession, folder: str) -> DataFrame:
    """Share of tests carrying each geographic and network field, per direction."""
    job = Job(spark, folder)
    return A.field_fill_rates(job.src.raw_tests("download"), "download").unionByName(
        A.field_fill_rates(job.src.raw_tests("upload"), "upload"))


def late_arrival_profile(spark: SparkSession, folder: str) -> DataFrame:
    """Per month and direction, how many tests arrived on their day, 1-7, 8-30,
    31-60 or more days late: how far back a rebuild for late rows must reach."""
    job = Job(spark, folder)
    return A.arrival_lag_profile(job.src.raw_tests("download"), "download").unionByName(
        A.arrival_lag_profile(job.src.raw_tests("upload"), "upload"))


def percentile_drift(spark: SparkSession, folder: str, cutoff: dt.datetime = dt.datetime(2025, 10, 1, tzinfo=dt.timezone.utc),
                     tolerance: float = 0.03) -> DataFrame:
    """Change of each country percentile between a build without late rows and a full build."""
    job = Job(spark, folder)
    keys = ["period_start", "period_end", "country_code"]

    def build(rows_filter):
        merged = None
        parts = {}
        for direction in S.DIRECTIONS:
            raw = job.src.raw_tests(direction)
            if rows_filter is not None:
                raw = raw.where(rows_filter)
            from linkgauge.sources.tables import flatten_tests
            parts[direction] = summarize(flatten_tests(raw, direction), direction, "country")
        merged = parts["download"].join(parts["upload"].drop("sample_count"), keys, "full_outer")
        return merged

    early = build(F.col("ingest_time") < F.lit(cutoff))
    full = build(None)
    drift = A.percentile_drift(early, full, keys, S.percentile_columns(), tolerance)
    return drift.where(F.col("a").isNotNull() & F.col("b").isNotNull())


def snapshot_read(spark: SparkSession, folder: str) -> DataFrame:
    """Stored per-country monthly profile files as merged summary rows."""
    return A.snapshot_read(Job(spark, folder).table("profile_snapshots"))


def stale_definition_cells(spark: SparkSession, folder: str) -> DataFrame:
    """Stored cells whose latest build used another definition than the current one: what to rebuild."""
    job = Job(spark, folder)
    return A.outdated_cells(job.table("build_ledger"), job.table("summary_definitions"))


def request_coverage(spark: SparkSession, folder: str) -> DataFrame:
    """Every file of every requested summary: published, stored locally, differing or missing altogether."""
    job = Job(spark, folder)
    cells, _ = validate_requests(job.table("backfill_matrix"))
    return A.file_coverage(cells, job.table("manifest_files"), job.table("local_files"))


def cell_size_forecast(spark: SparkSession, folder: str) -> DataFrame:
    """Expected rows and tests of every requested summary cell still to build, to size a backfill."""
    job = Job(spark, folder)
    cells, _ = validate_requests(job.table("backfill_matrix"))
    return A.forecast_sizes(cells, job.table("build_ledger"))
