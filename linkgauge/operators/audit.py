"""Audits of the published and local summary stores, and data-quality checks.

Stored files follow ``cache/v1/{start}/{end}/{table}/{file}`` where both
timestamps are ``yyyyMMddT000000Z``-style tokens (``\\d{8}T\\d{6}Z``), the
table name is ``[a-z0-9_]+`` and the file is ``data.parquet`` or
``stats.json``.
"""

from __future__ import annotations

import datetime as dt
from typing import Iterable, Sequence

from pyspark.sql import Column, DataFrame, Row
from pyspark.sql import functions as F
from pyspark.sql import types as T

from linkgauge import schemas as S

# Grammar of a stored file path.
PATH_PATTERN = r"^cache/v1/(\d{8}T\d{6}Z)/(\d{8}T\d{6}Z)/([a-z0-9_]+)/(data\.parquet|stats\.json)$"
MANIFEST_VERSION = 0

STATS_SCHEMA = T.StructType([
    T.StructField("query_start_time", T.StringType()),
    T.StructField("query_duration_seconds", T.DoubleType()),
    T.StructField("template_hash", T.StringType()),
    T.StructField("total_bytes_processed", T.LongType()),
    T.StructField("total_bytes_billed", T.LongType()),
])

PROFILE_SCHEMA = T.StructType([
    T.StructField("sample_counts", T.StructType([
        T.StructField("downloads", T.LongType()), T.StructField("uploads", T.LongType())])),
    T.StructField("metrics", T.MapType(T.StringType(), T.MapType(T.StringType(), T.DoubleType()))),
])


def well_formed(path: Column) -> Column:
    return path.rlike(PATH_PATTERN)


def parsed_path(path: Column) -> list[Column]:
    """period_start, period_end, dataset and filename of a well-formed path; an impossible date gives null."""
    token = lambda i: F.regexp_extract(path, PATH_PATTERN, i)
    to_day = lambda c: F.try_to_date(F.substring(c, 1, 8), "yyyyMMdd")
    return [to_day(token(1)).alias("period_start"), to_day(token(2)).alias("period_end"),
            token(3).alias("dataset"), token(4).alias("filename")]


def manifest_table(manifest_files: DataFrame) -> DataFrame:
    """One row per published file with its parsed path.

    A version other than 0 or a malformed path fails the whole job.
    """
    checked = manifest_files.select(
        F.when(F.col("v") != F.lit(MANIFEST_VERSION),
               F.raise_error(F.concat(F.lit("unsupported manifest version "), F.col("v").cast("string"))))
        .when(~well_formed(F.col("path")), F.raise_error(F.concat(F.lit("malformed manifest path: "), F.col("path"))))
        .otherwise(F.col("path")).alias("path"), "sha256", "url")
    return checked.select("path", *parsed_path(F.col("path")), "sha256", "url")


def manifest_select(manifest: DataFrame, datasets: Iterable[str] | None = None, files: Iterable[str] | None = None,
                    after: dt.date | None = None, before: dt.date | None = None) -> DataFrame:
    """Filter by table names, file names and ``after <= period_start < before``; empty filters keep all."""
    out = manifest
    if datasets:
        out = out.where(F.col("dataset").isin(*list(datasets)))
    if files:
        out = out.where(F.col("filename").isin(*list(files)))
    if after is not None:
        out = out.where(F.col("period_start") >= F.lit(after))
    if before is not None:
        out = out.where(F.col("period_start") < F.lit(before))
    return out


def manifest_entry(manifest_files: DataFrame, path: str) -> Row:
    """The published file at ``path``; a path that the manifest lacks is a ``LookupError``."""
    found = manifest_files.where(F.col("path") == F.lit(path)).first()
    if found is None:
        raise LookupError(f"not in the manifest: {path}")
    return found


def file_inventory(local_files: DataFrame) -> DataFrame:
    """Local files with well-formed paths (others skipped silently), parsed, with size and hash."""
    ok = local_files.where(well_formed(F.col("path")))
    return ok.select("path", *parsed_path(F.col("path")), "size", "sha256")


STATES = {"only_remote": "D", "only_local": "A", "sha256_mismatch": "M", "matching": " "}


def manifest_diff(remote: DataFrame, local: DataFrame) -> DataFrame:
    """Classify every path of either side: only_remote, only_local, sha256_mismatch or matching."""
    r = remote.select("path", "url", F.col("sha256").alias("remote_sha256"), F.lit(True).alias("_r"))
    l = local.select("path", F.col("sha256").alias("local_sha256"), F.lit(True).alias("_l"))
    joined = r.join(l, "path", "full_outer")
    state = (F.when(F.col("_l").isNull(), F.lit("only_remote")).when(F.col("_r").isNull(), F.lit("only_local"))
             .when(F.col("remote_sha256") != F.col("local_sha256"), F.lit("sha256_mismatch"))
             .otherwise(F.lit("matching")))
    status = F.create_map(*[x for k, v in STATES.items() for x in (F.lit(k), F.lit(v))])
    return joined.select("path", "url", "remote_sha256", "local_sha256", state.alias("state")).withColumn(
        "status", status[F.col("state")])


def fetch_worklist(remote: DataFrame, local: DataFrame, force: bool) -> DataFrame:
    """Published files to fetch: only-remote ones, plus hash mismatches when forced."""
    diff = manifest_diff(remote, local)
    wanted = ["only_remote"] + (["sha256_mismatch"] if force else [])
    return diff.where(F.col("state").isin(*wanted)).select(
        F.lit(force).alias("force"), "path", "url", F.col("remote_sha256").alias("sha256"),
        F.col("state").alias("reason"))


def publish_worklist(remote: DataFrame, local: DataFrame, force: bool, url_base: str) -> DataFrame:
    """Files to publish: local-only ones (and mismatches when forced).

    They get the local hash and an address under ``url_base`` built from the
    hash prefix and the path below ``cache/v1``.
    """
    inventory = file_inventory(local)
    diff = manifest_diff(remote, inventory)
    wanted = ["only_local"] + (["sha256_mismatch"] if force else [])
    return diff.where(F.col("state").isin(*wanted)).select(
        "path", F.col("local_sha256").alias("sha256"),
        F.concat(F.lit(url_base.rstrip("/") + "/"), F.substring("local_sha256", 1, 8), F.lit("/"),
                 F.regexp_replace("path", r"^cache/v1/", "")).alias("url"))


def publish_manifest(remote: DataFrame, published: DataFrame) -> DataFrame:
    """The manifest with the published files' entries added or replaced."""
    kept = remote.select("path", "sha256", "url").join(published.select("path"), "path", "left_anti")
    return kept.unionByName(published).select("path", F.lit(MANIFEST_VERSION).cast("int").alias("v"), "sha256", "url")


def usage_rollup(local_files: DataFrame, run_stats: DataFrame) -> DataFrame:
    """Per stored period and in total: tables, data bytes, billed bytes and query seconds.

    An entry is a (period, table) folder with a data file; statistics that are
    missing, unparseable or null count as 0. The total row has null periods.
    """
    files = file_inventory(local_files)
    data = files.where(F.col("filename") == "data.parquet").select(
        "period_start", "period_end", "dataset", F.col("size").alias("parquet_bytes"))
    stats = (run_stats.where(well_formed(F.col("path")))
             .select(*parsed_path(F.col("path")), F.from_json("body", STATS_SCHEMA).alias("s"))
             .where(F.col("filename") == "stats.json")
             .select("period_start", "period_end", "dataset",
                     F.col("s.total_bytes_billed").alias("billed"), F.col("s.query_duration_seconds").alias("secs")))
    entries = data.join(stats, ["period_start", "period_end", "dataset"], "left").select(
        "period_start", "period_end", "parquet_bytes",
        F.coalesce("billed", F.lit(0)).cast("long").alias("billed_bytes"),
        F.coalesce("secs", F.lit(0.0)).cast("double").alias("query_seconds"))
    aggs = [F.count(F.lit(1)).alias("tables"), F.sum("parquet_bytes").cast("long").alias("parquet_bytes"),
            F.sum("billed_bytes").cast("long").alias("billed_bytes"),
            F.sum("query_seconds").cast("double").alias("query_seconds")]
    per_period = entries.groupBy("period_start", "period_end").agg(*aggs)
    total = entries.agg(*aggs).select(F.lit(None).cast("date").alias("period_start"),
                                      F.lit(None).cast("date").alias("period_end"), "*")
    return per_period.unionByName(total)


FILL_FIELDS = {
    "country_code": "client.Geo.CountryCode",
    "subdivision1_iso_code": "client.Geo.Subdivision1ISOCode",
    "subdivision1_name": "client.Geo.Subdivision1Name",
    "city": "client.Geo.city",
    "asn": "client.Network.ASNumber",
    "as_name": "client.Network.ASName",
}


def field_fill_rates(raw: DataFrame, direction: str, fraction: float | None = None, seed: int = 7) -> DataFrame:
    """Share of tests carrying each geographic and network field (one aggregation).

    ``fraction`` optionally measures a sample instead of the whole table.
    """
    rows = raw.sample(fraction=fraction, seed=seed) if fraction else raw
    agg = rows.agg(F.count(F.lit(1)).alias("total"),
                   *[F.count(F.col(path)).alias(name) for name, path in FILL_FIELDS.items()])
    long = agg.unpivot(["total"], list(FILL_FIELDS), "field", "filled")
    return long.select(F.lit(direction).alias("direction"), "field", F.col("filled").cast("long"),
                       F.col("total").cast("long"), F.try_divide(F.col("filled"), F.col("total")).alias("rate"))


# Arrival-lag bands (whole days after the test's UTC date) of the lag profile.
LAG_BANDS = [("lag_1_7", 1, 7), ("lag_8_30", 8, 30), ("lag_31_60", 31, 60)]


def arrival_lag_profile(raw: DataFrame, direction: str) -> DataFrame:
    """How late tests reach the table, per calendar month of their date.

    The lag is the number of whole days from the start of the test's date
    (UTC) to its ``ingest_time``. Counts per month: all tests, those ingested
    on their own day (lag 0 or less), those in each band of ``LAG_BANDS``,
    those later than the last band, and those without an ingest time;
    ``late_share`` is the share of tests with a lag of 1 day or more and
    ``max_lag_days`` the largest lag. Repeated rows count; rows without a
    date have no month and are left out. One map-side-combined aggregation
    keyed by month, so the shuffle carries one row per month and task.
    """
    lag = F.floor((F.unix_seconds(F.col("ingest_time")) - F.unix_date(F.col("date")).cast("long") * 86400) / 86400)
    rows = raw.where(F.col("date").isNotNull()).select(F.trunc("date", "month").alias("period_start"),
                                                       lag.cast("long").alias("_lag"))

    last = LAG_BANDS[-1][2]
    agg = rows.groupBy("period_start").agg(
        F.count(F.lit(1)).alias("tests"),
        F.count_if(F.col("_lag") <= 0).alias("on_time"),
        *[F.count_if(F.col("_lag").between(lo, hi)).alias(name) for name, lo, hi in LAG_BANDS],
        F.count_if(F.col("_lag") > last).alias(f"lag_over_{last}"),
        F.count_if(F.col("_lag").isNull()).alias("unknown_arrival"),
        F.count_if(F.col("_lag") >= 1).alias("_late"),
        F.max("_lag").alias("max_lag_days"))
    return agg.select("period_start", F.add_months("period_start", 1).alias("period_end"),
                      F.lit(direction).alias("direction"), "tests", "on_time", *[n for n, _, _ in LAG_BANDS],
                      f"lag_over_{last}", "unknown_arrival",
                      (F.col("_late") / F.col("tests")).alias("late_share"), "max_lag_days")


def percentile_drift(a: DataFrame, b: DataFrame, keys: Sequence[str], columns: Sequence[str],
                     tolerance: float = 0.03) -> DataFrame:
    """Relative change per group and percentile column between two builds.

    drift = |a - b| / |a|; 0 when both are 0, null when only a is 0.
    """
    la = a.unpivot(list(keys), list(columns), "column_name", "a")
    lb = b.unpivot(list(keys), list(columns), "column_name", "b")
    joined = la.join(lb, [*keys, "column_name"], "inner")
    drift = (F.when((F.col("a") == 0) & (F.col("b") == 0), F.lit(0.0))
             .when(F.col("a") == 0, F.lit(None).cast("double"))
             .otherwise(F.abs(F.col("a") - F.col("b")) / F.abs(F.col("a"))))
    return joined.select(*keys, "column_name", "a", "b", drift.alias("drift")).withColumn(
        "flagged", F.col("drift") > F.lit(tolerance))


SNAPSHOT_NAME = r"^([a-z]{2})_(\d{4})_(0[1-9]|1[0-2])\.json$"


def snapshot_read(snapshots: DataFrame) -> DataFrame:
    """Stored per-country monthly profiles (``{cc}_{yyyy}_{mm}.json``) as merged summary rows."""
    ok = snapshots.where(F.col("file_name").rlike(SNAPSHOT_NAME))
    part = lambda i: F.regexp_extract("file_name", SNAPSHOT_NAME, i)
    start = F.make_date(part(2).cast("int"), part(3).cast("int"), F.lit(1))
    body = F.from_json("body", PROFILE_SCHEMA)
    rows = ok.select(start.alias("period_start"), F.upper(part(1)).alias("country_code"), body.alias("b"))
    pct = [F.try_element_at(F.try_element_at(F.col("b.metrics"), F.lit(req)), F.lit(f"p{n}")).alias(f"{prefix}_p{n}")
           for prefix in S.PERCENTILE_PREFIXES for req, p in S.REQUIREMENT_PREFIX.items() if p == prefix
           for n in S.LABELS]
    return rows.select("period_start", F.add_months("period_start", 1).alias("period_end"), "country_code",
                       F.col("b.sample_counts.downloads").alias("sample_count_down"),
                       F.col("b.sample_counts.uploads").alias("sample_count_up"), *pct)


def outdated_cells(ledger: DataFrame, definitions: DataFrame) -> DataFrame:
    """Cells whose latest build (by start, then id) lacks a fingerprint or has another than the current definition.

    The current definition of a granularity and direction is its greatest
    revision; cells without any definition are left out.
    """
    cell = ["period_start", "period_end", "granularity", "direction"]
    latest = ledger.groupBy(*cell).agg(
        F.max_by(F.struct("fingerprint", "started_at"), F.struct("started_at", "build_id")).alias("latest"))
    current = definitions.groupBy("granularity", "direction").agg(
        F.max_by("fingerprint", "revision").alias("current_fingerprint"))
    return latest.join(current, ["granularity", "direction"]).where(
        ~F.col("latest.fingerprint").eqNullSafe(F.col("current_fingerprint"))).select(
        *cell, F.col("latest.fingerprint").alias("stored_fingerprint"), "current_fingerprint",
        F.col("latest.started_at").alias("last_built_at"))


def file_coverage(cells: DataFrame, remote: DataFrame, local: DataFrame) -> DataFrame:
    """State of the data and statistics file of every cell; ``missing`` if neither side has it."""
    suffix = F.create_map(*[F.lit(x) for g, s in S.GRANULARITY_TABLE_SUFFIX.items() for x in (g, s)])
    bound = lambda c: F.date_format(c, "yyyyMMdd'T000000Z'")
    needed = cells.withColumn("filename", F.explode(F.array(F.lit("data.parquet"), F.lit("stats.json")))).withColumn(
        "path", F.concat_ws("/", F.lit("cache/v1"), bound("period_start"), bound("period_end"),
                            F.concat("direction", F.lit("s_by_"), suffix[F.col("granularity")]), "filename"))
    found = manifest_diff(remote, local).select("path", "state", "url")
    return needed.join(found, "path", "left").select(
        "path", "period_start", "period_end", "granularity", "direction", "filename",
        F.coalesce("state", F.lit("missing")).alias("state"), "url")


def forecast_sizes(wanted: DataFrame, ledger: DataFrame) -> DataFrame:
    """Expected rows and tests of every ``wanted`` cell that ``ledger`` lacks, from its cells of the same granularity and direction.

    Each built cell counts once, with its latest build. Rows are their mean, as longer periods mostly repeat the same
    groups; tests grow with the days of the period. Both are null without an earlier cell.
    """
    cell, kind = ["period_start", "period_end", "granularity", "direction"], ["granularity", "direction"]
    days = F.datediff("period_end", "period_start")
    built = ledger.where("period_start < period_end").groupBy(*cell).agg(
        F.max_by(F.struct("row_count", "sample_total"), F.struct("started_at", "build_id")).alias("latest"))
    rates = built.groupBy(*kind).agg(
        F.count(F.lit(1)).alias("earlier_cells"), F.avg("latest.row_count").alias("expected_rows"),
        (F.sum("latest.sample_total") / F.sum(days)).alias("_daily_tests"))
    return wanted.select(*cell).distinct().join(ledger, cell, "left_anti").join(rates, kind, "left").select(
        *cell, F.coalesce("earlier_cells", F.lit(0)).alias("earlier_cells"), "expected_rows",
        (F.col("_daily_tests") * days).alias("expected_tests"))
