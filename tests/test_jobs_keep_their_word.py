"""Order, errors, resumed builds, time zones, region matching and publishing, on small or made-up tables."""

from __future__ import annotations

import datetime as dt
import os
import time
from itertools import pairwise

import pytest
from pyspark.sql import functions as F

from linkgauge.operators import geo as G
from linkgauge.operators import scoring as SC
from linkgauge.plans import audit, geo, scores, store, summaries, trends
from linkgauge.plans.context import Job
from linkgauge.runtime import scratch_path

MARCH = (dt.date(2025, 3, 1), dt.date(2025, 4, 1))
REQUEST = "period_start date, period_end date, granularity string"


@pytest.mark.parametrize("adaptive", ["true", "false"])
def test_positions_are_complete_and_in_order_for_many_wide_rows(spark, adaptive):
    n = 1_000_000
    key = F.xxhash64("id")
    wide = spark.range(n).select(key.alias("a"), "id", *[F.xxhash64("id", F.lit(k)).alias(f"c{k}") for k in range(12)])
    spark.conf.set("spark.sql.adaptive.enabled", adaptive)
    try:
        rows = summaries.with_positions(wide, ["a", "id"]).select("position", "a")
        path = scratch_path(spark, "positions")
        rows.write.parquet(path)
        stored = spark.read.parquet(path)
        assert stored.agg(F.count("position"), F.countDistinct("position"), F.min("position"), F.max("position")).first()[:] == (n, n, 1, n)
        by_position = [r.a for r in stored.filter("position <= 2000 or position between 500000 and 501000").orderBy("position").collect()]
        assert all(x <= y for x, y in pairwise(by_position))
    finally:
        spark.conf.set("spark.sql.adaptive.enabled", "true")


def test_month_summary_reads_only_its_tests(spark, small_dir):
    job = Job(spark, small_dir)
    month = {tuple(r) for r in job.month("download", "country", MARCH[0]).collect()}
    full = job.summary("download", "country").where(F.col("period_start") == F.lit(MARCH[0])).drop("period_start", "period_end")
    assert month == {tuple(r) for r in full.collect()} and month


def test_a_month_without_tests_is_not_stored(spark, small_dir):
    with pytest.raises(LookupError):
        store.summary_read(spark, small_dir, start=dt.date(2023, 1, 1))


def test_unknown_requirement_is_an_error(spark, small_dir):
    rules = Job(spark, small_dir).rules().where("scenario = 'baseline'").withColumn("requirement", F.lit("jitter_ms"))
    with pytest.raises(ValueError, match="jitter_ms"):
        SC.requirement_pass(scores.source_union(spark, small_dir), rules, ["period_start", "country_code"])


def test_broken_rule_sets_are_reported(spark, tmp_path):
    # The second rule set is broken on purpose.
    good = '{"use cases": {"web": {"w": 1, "network requirements": {"latency_ms": {"w": 1, "threshold min": 9, "datasets": {"opentest": {"w": 1}}}}}}}'
    spark.createDataFrame([("good", good), ("bad", good.replace('"threshold min": 9, ', ""))], "scenario string, config string").write.parquet(
        str(tmp_path / "rule_configs.parquet"))
    assert [r.scenario for r in scores.rule_table(spark, str(tmp_path)).collect()] == ["good"]
    assert [r.scenario for r in scores.rule_errors(spark, str(tmp_path)).collect()] == ["bad"]


def test_a_stopped_build_goes_on_where_it_ended(spark, odd_dir, monkeypatch):
    job, place = Job(spark, odd_dir), scratch_path(spark, "lasting-store")
    requests = spark.createDataFrame([(*MARCH, g) for g in ("country", "country_asn", "city")] + [(MARCH[1], MARCH[0], "city")], REQUEST)
    real, calls = store._build_batch, []

    def stops(*args):
        calls.append(args[2])
        if len(calls) == 3:
            raise RuntimeError("stopped")
        return real(*args)

    monkeypatch.setattr(store, "_build_batch", stops)
    with pytest.raises(RuntimeError):
        store.build_cells(job, store.open_store(spark, place), requests, batch_cells=2)
    monkeypatch.setattr(store, "_build_batch", real)
    assert store.build_cells(job, store.open_store(spark, place), requests, batch_cells=2).count() == 2
    again = store.open_store(spark, place)
    assert again.ledger().count() == 6 and store.build_cells(job, again, requests).count() == 0
    assert not store.summary_read(spark, odd_dir, start=MARCH[0], store_path=place).isEmpty()
    late = store.summary_rebuild_late(spark, odd_dir, store_path=place).count()
    assert again.ledger().count() == 6 + late


def test_cutoffs_are_utc_whatever_the_local_zone(spark, odd_dir):
    def listed():
        stale = sorted(tuple(r) for r in store.summary_rebuild_late(spark, odd_dir).collect())
        return stale, sorted(map(str, audit.percentile_drift(spark, odd_dir).collect()))

    expected, zone = listed(), os.environ.get("TZ")
    os.environ["TZ"] = "America/New_York"
    time.tzset()
    try:
        assert listed() == expected
    finally:
        os.environ.pop("TZ") if zone is None else os.environ.update(TZ=zone)
        time.tzset()


def test_outlines_match_by_iso_code_region_code_and_name(spark):
    # Regions and outlines are made up for the test.
    regions = spark.createDataFrame(
        [("US", "AA", "US-AA", "Alpha", 5), ("US", "US-BB", "US-BB", "Beta", 5), ("US", "CC", "US-CC", "Gamma", 9), ("us", "DD", "us-DD", "Gamma", 1)],
        "country_code string, subdivision1_iso_code string, subdivision_code string, subdivision1_name string, sample_count_down long")
    features = spark.createDataFrame(
        [("USA", 0, "US-AA", "US-AA", None, "x"), ("USA", 1, "US-BB", "", "US-BB", "x"), ("USA", 2, "g", None, None, " gamma "), ("USA", 3, "n", None, None, "none")],
        "alpha_3 string, feature_index int, feature_id string, iso_3166_2 string, region_cod string, feature_name string")
    codes = spark.createDataFrame([("US", "USA", "United States")], "alpha_2 string, alpha_3 string, name string")
    got = {r.feature_index: (r.matched_by, r.subdivision_code) for r in G.boundary_match(features, regions, codes).collect()}
    assert got == {0: ("iso_3166_2", "US-AA"), 1: ("region_cod", "US-BB"), 2: ("name", "US-CC"), 3: (None, None)}


def test_top_region_counts_both_spellings_of_its_code(spark, data_root):
    folder = os.path.join(data_root, "sf0.01")
    every = geo.city_drilldown(spark, folder).collect()
    tests = {}
    for r in every:
        code = r.subdivision1_iso_code.rsplit("-", 1)[-1]
        tests[code] = tests.get(code, 0) + r.sample_count_down
    top = min(tests, key=lambda c: (-tests[c], c))
    assert {r.subdivision1_iso_code.rsplit("-", 1)[-1] for r in geo.city_drilldown_top_region(spark, folder).collect()} == {top}


def test_trend_comparison_equals_the_two_series(spark, small_dir):
    series = {(r.period_start, r.country_code): r.score for r in trends.country_trend(spark, small_dir).collect()}
    got = {r.period_start: (r.primary_score, r.secondary_score) for r in trends.trend_compare(spark, small_dir).collect()}
    assert got == {p: (series.get((p, "US")), series.get((p, "DE"))) for p, c in series if c in ("US", "DE")}
    assert trends.trend_compare(spark, small_dir, primary="nowhere").isEmpty()


def test_manifest_is_written_only_after_every_upload(spark, small_dir, monkeypatch):
    written = []
    real = audit.materialize
    monkeypatch.setattr(audit, "materialize", lambda df, label: written.append(label) or real(df, label))

    def fails(path, url):
        if path.endswith("stats.json"):
            raise OSError("no space")

    with pytest.raises(Exception, match="no space"):
        audit.cache_publish(spark, small_dir, upload=fails)
    assert "manifest" not in written
    assert audit.cache_publish(spark, small_dir, upload=lambda path, url: None).count() == audit.cache_publish(spark, small_dir).count()


def test_network_changes_compare_with_the_month_before(spark, small_dir):
    rows = trends.network_trend(spark, small_dir).collect()
    held = {(r.country_code, r.asn, r.as_name, r.period_start): r for r in rows}
    assert len(held) == len(rows) and any(r.score_change is not None for r in rows)
    for r in rows:
        before = held.get((r.country_code, r.asn, r.as_name, (r.period_start - dt.timedelta(days=1)).replace(day=1)))
        known = before is not None and before.score is not None and r.score is not None
        assert (r.score_change is not None) == known
        if known:
            assert abs(r.score_change - (r.score - before.score)) <= 1e-6
        if before is not None:
            assert r.median_change == pytest.approx(r.median_download_mbps - before.median_download_mbps, nan_ok=True)
