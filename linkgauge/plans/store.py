"""Jobs that build, store, read and audit summary cells."""

from __future__ import annotations

import datetime as dt
import logging
from functools import reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from linkgauge import schemas as S
from linkgauge.operators.filters import dimension_filter, period_filter
from linkgauge.operators.summarize import summarize_granularities
from linkgauge.plans.context import Job, next_month
from linkgauge.runtime import materialize, scratch_path
from linkgauge.sources.store import CELL_COLS, SummaryStore, fingerprint, to_store_rows

PERIOD = ["period_start", "period_end"]
REPORT_MONTH = dt.date(2025, 3, 1)
LATE_FROM = dt.datetime(2025, 10, 1, tzinfo=dt.timezone.utc)
BATCH_CELLS = 500
"""Cells that are built and recorded together; what a stopped build may have to repeat."""

LOG = logging.getLogger(__name__)


def validate_requests(requests: DataFrame) -> tuple[DataFrame, DataFrame]:
    """Split build requests into distinct valid cells (both directions unless one is named) and rejected
    requests with a reason."""
    reason = (F.when(F.col("period_start").isNull() | F.col("period_end").isNull(), F.lit("missing period bound"))
              .when(F.col("period_start") >= F.col("period_end"), F.lit("empty or reversed period"))
              .when(~F.col("granularity").isin(*S.GRANULARITIES), F.lit("unknown granularity")))
    if "direction" not in requests.columns:
        both = F.explode(F.array(*map(F.lit, S.DIRECTIONS))).alias("direction")
        valid = requests.where(reason.isNull()).select(*PERIOD, "granularity", both).distinct()
    else:
        valid = requests.where(reason.isNull()).select(*PERIOD, "granularity", "direction").distinct()
    tagged = requests.select(*PERIOD, "granularity", reason.alias("reason"))
    return valid, tagged.where(F.col("reason").isNotNull())


def month_requests(spark: SparkSession, year: int, granularities=S.GRANULARITIES) -> DataFrame:
    rows = []
    for m in range(1, 13):
        start = dt.date(year, m, 1)
        rows += [(start, next_month(start), g) for g in granularities]
    return spark.createDataFrame(rows, "period_start date, period_end date, granularity string")


def build_cells(job: Job, store: SummaryStore, requests: DataFrame, *, force: bool = False,
                batch_cells: int = BATCH_CELLS) -> DataFrame:
    """Build the cells of every valid request into ``store``; returns the ledger rows appended.

    A request covers both directions unless it names one in a column
    ``direction``. Invalid requests are logged and skipped, and so, unless
    ``force``, are cells that the ledger records with the current definition.
    Cells are committed batch by batch in period order, so a build that was
    stopped goes on with the first unfinished batch.
    """
    valid, rejected = validate_requests(requests)
    for r in rejected.limit(20).collect():
        LOG.warning("request rejected (%s): %s to %s, %s", r["reason"], r["period_start"], r["period_end"], r["granularity"])
    wanted = valid.select(*CELL_COLS)
    if not force:
        definitions = job.spark.createDataFrame(
            [(g, d, fingerprint(d, g)) for g in S.GRANULARITIES for d in S.DIRECTIONS],
            "granularity string, direction string, fingerprint string")
        current = store.recorded_cells().join(F.broadcast(definitions), ["granularity", "direction", "fingerprint"])
        wanted = wanted.join(current.select(*CELL_COLS), CELL_COLS, "left_anti")
    cells = [tuple(r) for r in wanted.orderBy(*PERIOD, "granularity", "direction").collect()]
    ledger = store.ledger().limit(0)
    for at in range(0, len(cells), batch_cells):
        ledger = ledger.unionByName(_build_batch(job, store, cells[at:at + batch_cells]))
    return ledger


def _build_batch(job: Job, store: SummaryStore, cells: list[tuple]) -> DataFrame:
    """Build cells (``CELL_COLS``) with one scan for each direction, reading only the dates they span."""
    started = dt.datetime.now(dt.timezone.utc)
    parts = []
    for direction in sorted({c[1] for c in cells}):
        own = [c for c in cells if c[1] == direction]
        requested = job.spark.createDataFrame([(c[2], c[3], c[0]) for c in own],
                                              "period_start date, period_end date, granularity string")
        tests = period_filter(job.src.measurements(direction), min(c[2] for c in own), max(c[3] for c in own))
        summary = summarize_granularities(tests, direction, sorted({c[0] for c in own}), periods=requested, cells=requested)
        parts.append(to_store_rows(summary, direction).withColumn("direction", F.lit(direction)))
    return store.write_cells(reduce(DataFrame.unionByName, parts), cells, started)


def open_store(spark: SparkSession, path: str | None = None) -> SummaryStore:
    """The store at ``path``, a folder shared by all executors, or a new one in scratch space."""
    return SummaryStore(spark, path or scratch_path(spark, "summary-store"))


def summary_backfill(spark: SparkSession, folder: str, force: bool = False, store_path: str | None = None) -> DataFrame:
    """Build every valid requested (period, granularity) cell of both directions.

    Requests come from the backfill matrix; invalid ones (empty or reversed
    periods, unknown granularities) are reported, repeats count once, and each
    period is summarised over its own dates. With ``store_path``, a rerun builds
    only what that store lacks. Returns the stored table.
    """
    job = Job(spark, folder)
    store = open_store(spark, store_path)
    build_cells(job, store, job.table("backfill_matrix"), force=force)
    return store.table()


def rejected_requests(spark: SparkSession, folder: str) -> DataFrame:
    """Backfill requests that cannot be built, with the reason."""
    return validate_requests(Job(spark, folder).table("backfill_matrix"))[1]


def run_ledger(spark: SparkSession, folder: str, store_path: str | None = None) -> DataFrame:
    """Ledger after a build of every 2025 month, granularity and direction; each rerun appends to it."""
    job = Job(spark, folder)
    store = open_store(spark, store_path)
    build_cells(job, store, month_requests(spark, 2025), force=True)
    return store.ledger()


def summary_write(spark: SparkSession, folder: str, store_path: str | None = None) -> DataFrame:
    """Store 2025 monthly country summaries as replaceable cells and read them back."""
    job = Job(spark, folder)
    store = open_store(spark, store_path)
    build_cells(job, store, month_requests(spark, 2025, ["country"]), force=True)
    pct = S.percentile_columns()
    return store.table().where(F.col("granularity") == "country").select(
        *PERIOD, "granularity", "direction", "country_code", "sample_count", *pct)


def _store_with(job: Job, granularity: str, start: dt.date) -> SummaryStore:
    """A stand-in store that holds the requested month if the raw tables have tests in it."""
    store, end = open_store(job.spark), next_month(start)
    held = [d for d in S.DIRECTIONS if not period_filter(job.src.raw_tests(d), start, end).select("date").isEmpty()]
    build_cells(job, store, job.spark.createDataFrame(
        [(start, end, granularity, d) for d in held],
        "period_start date, period_end date, granularity string, direction string"))
    return store


def summary_read(spark: SparkSession, folder: str, direction: str = "download", granularity: str = "city",
                 start: dt.date = REPORT_MONTH, store_path: str | None = None) -> DataFrame:
    """One stored cell's rows: the granularity's keys, sample_count and the direction's percentiles.

    Reads the store at ``store_path``, or one built for this call from the raw
    tables. A month that is not stored is an error.
    """
    store = open_store(spark, store_path) if store_path else _store_with(Job(spark, folder), granularity, start)
    return read_summary(store, direction, granularity, start, next_month(start))


def read_summary(store: SummaryStore, direction: str, granularity: str, start: dt.date, end: dt.date) -> DataFrame:
    keys = list(S.GRANULARITY_KEYS[granularity])
    pct = [c for m in S.direction_metrics(direction) for c in m.column_names()]
    return store.read_cell(direction, granularity, start, end).select(*keys, "sample_count", *pct)


def summary_pair_read(spark: SparkSession, folder: str, granularity: str = "country_asn",
                      start: dt.date = REPORT_MONTH, country_code: str = "US",
                      store_path: str | None = None) -> DataFrame:
    """Download and upload rows of one stored period and granularity under the same filters."""
    store = open_store(spark, store_path) if store_path else _store_with(Job(spark, folder), granularity, start)
    keys = list(S.GRANULARITY_KEYS[granularity])
    parts = []
    for direction in S.DIRECTIONS:
        cell = store.read_cell(direction, granularity, start, next_month(start))
        cell = dimension_filter(cell, granularity, {"country_code": country_code})
        parts.append(cell.select("direction", *keys, "sample_count", *S.percentile_columns()))
    return parts[0].unionByName(parts[1])


def summary_rebuild_late(spark: SparkSession, folder: str, cutoff: dt.datetime = LATE_FROM,
                         store_path: str | None = None) -> DataFrame:
    """Monthly cells made stale by tests ingested at or after ``cutoff`` (with a time zone) for earlier dates.

    Lists each stale (month, granularity, direction) with its late-row count,
    then rebuilds exactly those cells from all raw rows, replacing them in the
    store (recorded in the ledger).
    """
    job = Job(spark, folder)
    parts = []
    for direction in S.DIRECTIONS:
        raw = job.src.raw_tests(direction)
        late = raw.where((F.col("ingest_time") >= F.lit(cutoff)) & (F.col("date") < F.lit(cutoff.astimezone(dt.timezone.utc).date())))
        start = F.trunc("date", "month")
        parts.append(late.groupBy(start.alias("period_start")).agg(F.count(F.lit(1)).alias("late_rows"))
                     .select("period_start", F.add_months("period_start", 1).alias("period_end"),
                             F.lit(direction).alias("direction"), "late_rows"))
    stale = parts[0].unionByName(parts[1])
    listed = stale.withColumn("granularity", F.explode(F.array(*[F.lit(g) for g in S.GRANULARITIES])))
    listed = listed.select(*PERIOD, "granularity", "direction", F.col("late_rows").cast("long"))
    listed = materialize(listed, "stale-cells")
    build_cells(job, open_store(spark, store_path), listed, force=True)
    return listed
