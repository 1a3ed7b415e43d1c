"""Stored value counts, trailing years, sampling bounds, shares of tests and merged sketches, against all values in order."""

from __future__ import annotations

import datetime as dt
import math
import os
import random
from collections import Counter, defaultdict

import pytest
from pyspark.sql import functions as F
from table_compare import assert_same_rows, duckdb_over

from linkgauge import schemas as S
from linkgauge.operators.value_counts import ValueCounts, percentile_rank, values_at_ranks
from linkgauge.plans import audit, audit_sql, geo, scores, scores_sql, steadiness
from linkgauge.runtime import scratch_path
from linkgauge.sources.tables import TableSource

NAN_LAST = lambda v: (math.isnan(v), v)


def month_after(month: dt.date, k: int) -> dt.date:
    at = month.year * 12 + month.month - 1 + k
    return dt.date(at // 12, at % 12 + 1, 1)


def values_by_group(spark, folder: str, keys: list[str]) -> dict:
    """(keys, month) -> metric -> values of the complete tests."""
    found = defaultdict(lambda: defaultdict(list))
    for direction in S.DIRECTIONS:
        metrics = S.direction_metrics(direction)
        for r in TableSource(spark, folder).measurements(direction).collect():
            if all(r[c] is not None for c in [*keys, *(m.column for m in metrics)]):
                for m in metrics:
                    found[tuple(r[k] for k in keys), r.date.replace(day=1)][m.prefix].append(r[m.column])
    return found


def at_rank(values: list[float], rank: int) -> float:
    return sorted(values, key=NAN_LAST)[rank - 1]


def same(a: float, b: float) -> bool:
    return a == b or math.isnan(a) and math.isnan(b)


def test_values_at_ranks_equal_sorted_values(spark):
    draw = random.Random(5)
    months = [dt.date(2025, m, 1) for m in range(1, 6)]
    pool = [-2.5, -0.0, 0.0, 1e-9, 7.0, 7.0000001, 1e12, math.inf, math.nan]
    rows = [("A" if draw.random() < 0.8 else "B", draw.choice(months[:4]), draw.choice(pool) if draw.random() < 0.3 else draw.lognormvariate(3, 2), draw.randint(1, 3))
            for _ in range(3_000)]
    counts = spark.createDataFrame([(k, m, "download", v, n) for k, m, v, n in rows], "place string, month date, metric string, value double, n long")
    periods = [("A", months[0], months[4]), ("A", months[1], months[2]), ("B", months[0], months[2]), ("C", months[0], months[1])]
    ranks = {f"p{q}": ("download", lambda n, q=q: F.ceil(n * q / 100)) for q in (1, 50, 95, 100)}
    got = values_at_ranks(counts, ["place"], spark.createDataFrame(periods, "place string, period_start date, period_end date"), ranks).collect()
    assert len(got) == 3  # no tests at C
    for r in got:
        values = [v for k, m, v, n in rows for _ in range(n) if k == r.place and r.period_start <= m < r.period_end]
        assert r.n_download == len(values)
        assert all(same(r[f"p{q}"], at_rank(values, math.ceil(len(values) * q / 100))) for q in (1, 50, 95, 100))


def test_overlapping_periods_send_no_count_twice(spark):
    counts = spark.createDataFrame([("A", dt.date(2025, 1, 1), "download", 1.0, 1)], "place string, month date, metric string, value double, n long")
    periods = counts.select("place", F.col("month").alias("period_start"), F.add_months("month", 12).alias("period_end"))
    limit = spark.conf.get("spark.sql.autoBroadcastJoinThreshold")
    spark.conf.set("spark.sql.autoBroadcastJoinThreshold", "-1")  # as for large tables
    try:
        found = values_at_ranks(counts, ["place"], periods, {"top": ("download", lambda n: n)})
        plan = found._jdf.queryExecution().executedPlan().toString()
    finally:
        spark.conf.set("spark.sql.autoBroadcastJoinThreshold", limit)
    sent_by = [line for line in plan.splitlines() if "Exchange hashpartitioning" in line]
    assert sent_by and not [line for line in sent_by if "period_start" in line and ("bucket" in line or "metric" in line)]


def test_deliveries_add_up_in_any_order(spark, odd_dir):
    tests = TableSource(spark, odd_dir).measurements("download").withColumn("_part", F.crc32("id") % 3)
    months = None
    results = []
    for order in ((0, 1, 2), (2, 2, 0, 1, 0)):
        store = ValueCounts(spark, scratch_path(spark, "counts"), "country")
        assert store.counts().isEmpty()
        for part in order:
            store.add(tests.where(F.col("_part") == part), "download", f"part {part}")
        counts = store.counts()
        months = months or counts.select("country_code", F.col("month").alias("period_start"), F.add_months("month", 1).alias("period_end"))
        median = values_at_ranks(counts, ["country_code"], months, {"median": percentile_rank(S.DOWNLOAD_METRICS[0], 50)})
        results.append(Counter(map(str, median.collect())))
    assert results[0] == results[1] and results[0]


@pytest.mark.parametrize("folder_name", ["sf0.001", "odd"])
def test_trailing_years_hold_all_tests_of_their_months(spark, data_root, folder_name):
    folder = os.path.join(data_root, folder_name)
    keys = list(S.GRANULARITY_KEYS["city"])
    values = values_by_group(spark, folder, keys)
    both = {k for k, v in values.items() if len(v) == 4}
    got = steadiness.city_rolling_year_score(spark, folder).collect()
    assert {(tuple(r[k] for k in keys), month_after(r.period_end, -1)) for r in got} == both and len(got) == len(both)
    for r in got:
        assert r.period_start == month_after(r.period_end, -12)
        parts = [values.get((tuple(r[k] for k in keys), month_after(r.period_start, k)), {}) for k in range(12)]
        for requirement, prefix in S.REQUIREMENT_PREFIX.items():
            held = [v for p in parts for v in p.get(prefix, [])]
            q = 95 if prefix in ("download", "upload") else 5
            assert same(r[requirement], at_rank(held, -(-q * len(held) // 100)))
        assert r.sample_count_down == sum(len(p.get("download", [])) for p in parts)


@pytest.mark.parametrize("folder_name", ["sf0.001", "odd"])
def test_scores_lie_within_their_sampling_bounds(spark, data_root, folder_name):
    folder = os.path.join(data_root, folder_name)
    values = values_by_group(spark, folder, ["country_code"])
    score = {(r.country_code, r.period_start): r.score for r in scores.composite_score(spark, folder).collect()}
    got = steadiness.score_error_bounds(spark, folder).collect()
    assert {(r.country_code, r.period_start): r.score for r in got} == score and len(got) == len(score)
    for r in got:
        of = values[(r.country_code,), r.period_start]
        for prefix, q in (("download", 95), ("upload", 95), ("latency", 5), ("loss", 5)):
            n = len(of[prefix])
            middle, width = q * n / 100, 1.96 * math.sqrt(n * (q / 100) * (1 - q / 100))
            assert same(r[f"{prefix}_low"], at_rank(of[prefix], max(1, math.floor(middle - width))))
            assert same(r[f"{prefix}_high"], at_rank(of[prefix], min(n, math.ceil(middle + width))))
        if not any(math.isnan(v) for v in of["download"] + of["upload"]):
            assert r.score_low - 1e-9 <= r.score <= r.score_high + 1e-9


@pytest.mark.parametrize("folder_name", ["sf0.001", "odd"])
def test_shares_and_forecasts_equal_sql(spark, data_root, folder_name):
    folder = os.path.join(data_root, folder_name)
    tables = duckdb_over(folder)
    reach = steadiness.use_case_reach(spark, folder)
    assert reach.where("use_case_score is null").count() < reach.count()
    assert_same_rows(reach.drop("period_end", "use_case_score").collect(), tables.sql(scores_sql.USE_CASE_SHARES_SQL).fetchall())
    assert_same_rows(audit.cell_size_forecast(spark, folder).collect(), tables.sql(audit_sql.CELL_SIZES_SQL).fetchall())


@pytest.mark.parametrize("folder_name", ["sf0.01", "odd"])
def test_merged_sketches_are_close_to_the_regions_percentiles(spark, data_root, folder_name):
    folder = os.path.join(data_root, folder_name)
    region = ["period_start", "period_end", "country_code", "subdivision1_iso_code"]
    counted = [*region, "subdivision_code", "sample_count_down", "sample_count_up"]
    got = geo.region_percentiles_merged(spark, folder).cache()
    assert Counter(got.select(*counted).collect()) == Counter(geo.subdivision_rollup_unpaired(spark, folder).select(*counted).collect())
    values = defaultdict(lambda: defaultdict(list))
    for (place, month), metrics in values_by_group(spark, folder, list(S.GRANULARITY_KEYS["city"])).items():
        for prefix, held in metrics.items():
            values[month, place[0], place[1]][prefix] += held
    for r in got.collect():
        for prefix, held in values[r.period_start, r.country_code, r.subdivision1_iso_code].items():
            held.sort(key=NAN_LAST)
            n = len(held)
            for label in S.LABELS:
                rank = -(-(label if prefix in ("download", "upload") else 100 - label) * n // 100)
                near = held[max(0, math.ceil(rank - 0.005 * n - 1) - 1):math.floor(rank + 0.005 * n + 1)]
                assert any(same(r[f"{prefix}_p{label}"], v) for v in near)


def test_sketches_stay_close_for_many_tests_and_cities(spark):
    """Sketches of over 100 cities and 200,000 tests, far beyond what a sketch holds, some values NaN."""
    from linkgauge.operators.sketches import merged_percentiles, monthly_sketches
    value = F.when(F.col("id") % 50 == 0, F.lit(math.nan)).otherwise(F.exp(F.randn(3) * 2))
    tests = spark.range(200_000).select(
        F.lit(dt.date(2025, 3, 5)).alias("date"), F.lit("AA").alias("country_code"), F.lit("x").alias("subdivision1_iso_code"),
        F.lit("x").alias("subdivision1_name"), (F.floor(F.sqrt("id") / 4)).cast("string").alias("city"), value.alias("throughput_mbps")).cache()
    (got,) = merged_percentiles(monthly_sketches(tests, "upload", "city"), "upload", ["country_code"]).collect()
    held = sorted((r[0] for r in tests.select("throughput_mbps").collect()), key=NAN_LAST)
    for label in S.LABELS:
        if label == 99:
            assert math.isnan(got.upload_p99)
        else:
            below, up_to = (sum(v < got[f"upload_p{label}"] for v in held), sum(v <= got[f"upload_p{label}"] for v in held))
            assert below < up_to and below - 1_000 <= label * 2_000 <= up_to + 1_000
