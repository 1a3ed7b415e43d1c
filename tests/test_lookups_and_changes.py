"""Lookups at all levels, score changes, trends beside their parents, landed tests and impossible dates."""

from __future__ import annotations

import datetime as dt
from collections import Counter, defaultdict

import pytest
from pyspark.sql import functions as F

from linkgauge import schemas as S
from linkgauge.operators import audit as A
from linkgauge.plans import lookups, scores, trends
from linkgauge.runtime import scratch_path
from linkgauge.sources.tables import TableSource
from linkgauge.streaming.ingest import MeasurementIngest, measurement_ingest_stream

MARCH, APRIL = dt.date(2025, 3, 1), dt.date(2025, 4, 1)


def test_found_missing_and_ambiguous_entities(spark):
    def summary(direction, rows):
        schema = "period_start date, period_end date, granularity string, country_code string, subdivision1_name string, city string, asn long"
        df = spark.createDataFrame([(MARCH, APRIL, *r[:-1]) for r in rows], schema)
        values = {m.prefix: r for r, m in enumerate(S.direction_metrics(direction))}
        return df.select("*", *(F.lit(float(v + 1)).alias(f"{p}_p95") for p, v in values.items()))

    down = summary("download", [("country", "US", None, None, None, 0), ("country", "DE", None, None, None, 0),
                                ("country_asn", "US", None, None, 7, 0), ("country_asn", "US", None, None, 7, 1)])
    up = summary("upload", [("country", "US", None, None, None, 0), ("country_asn", "US", None, None, 7, 0),
                            ("country_asn", "US", None, None, 8, 0)])
    got = lookups.match_entities(down, up).cache()
    assert {(r.granularity, r.country_code, r.asn): (r.match_down, r.match_up, r.status, r.latency_ms) for r in got.collect()} == {
        ("country", "US", None): (1, 1, "found", 2.0), ("country", "DE", None): (1, 0, "missing", None),
        ("country_asn", "US", 7): (2, 1, "ambiguous", None), ("country_asn", "US", 8): (0, 1, "missing", None)}
    assert lookups.lookup_entity(got, "country", MARCH, country_code="US").packet_loss == 3.0
    for entity in ({"country_code": "DE"}, {"country_code": "XX"}):
        with pytest.raises(LookupError):
            lookups.lookup_entity(got, "country", MARCH, **entity)
    with pytest.raises(LookupError, match="ambiguous"):
        lookups.lookup_entity(got, "country_asn", MARCH, country_code="US", asn=7)
    with pytest.raises(ValueError):
        lookups.lookup_entity(got, "country_asn", MARCH, country_code="US")


def test_contributions_add_up_to_the_change_of_the_score(spark, small_dir):
    score = {(r.country_code, r.period_start): r.score for r in scores.composite_score(spark, small_dir).collect()}
    share, change, months = defaultdict(float), defaultdict(float), {}
    for r in scores.score_change_drivers(spark, small_dir).collect():
        key = r.country_code, r.period_start
        share[key] += r.share
        change[key] += r.contribution
    for country, month in score:
        before = (month - dt.timedelta(days=1)).replace(day=1)
        if score[country, month] is not None and score.get((country, before)) is not None:
            months[country, month] = score[country, month] - score[country, before]
    assert months and set(share) == set(months)
    assert all(abs(s - 1) < 1e-9 for s in share.values())
    assert all(abs(change[k] - months[k]) < 1e-9 for k in months)


def test_gaps_show_beside_the_parent(spark):
    months = [dt.date(2025, m, 1) for m in range(1, 5)]
    period = lambda k: (months[k], months[k + 1])
    places = spark.createDataFrame([("A", "x", *period(0), 0.5), ("A", "x", *period(2), None), ("B", "y", *period(1), 0.25)],
                                   "country_code string, city string, period_start date, period_end date, score double")
    parents = spark.createDataFrame([("A", *period(0), 0.75), ("A", *period(1), 1.0), ("C", *period(0), 1.0)],
                                    "country_code string, period_start date, period_end date, score double")
    got = {(r.country_code, r.period_start): (r.score, r.parent_score, r.gap)
           for r in trends.beside_parent(places, ["country_code", "city"], parents, ["country_code"]).collect()}
    assert got == {("A", months[0]): (0.5, 0.75, -0.25), ("A", months[1]): (None, 1.0, None), ("A", months[2]): (None, None, None),
                   ("B", months[1]): (0.25, None, None)}


def test_parents_of_the_stored_tests(spark, small_dir):
    rows = trends.trend_against_parent(spark, small_dir).collect()
    regions = {(r.country_code, r.subdivision1_iso_code, r.period_start): r.score for r in rows if r.level == "subdivision1"}
    cities = [r for r in rows if r.level == "city" and r.parent_score is not None]
    assert cities and all(regions[r.country_code, r.subdivision1_iso_code, r.period_start] == r.parent_score for r in cities)


def by_hand(rows):
    """Landed tests: each id once, with the needed fields it lacks."""
    found = {}
    for r in rows:
        needed = ["country_code", "throughput_mbps"] + ["min_rtt_ms", "loss_rate"] * (r.direction == "download")
        found[r.direction, r.id] = ",".join(c for c in needed if r[c] is None) or None
    return found


def test_streamed_tests_land_once(spark, odd_dir):
    got = measurement_ingest_stream(spark, odd_dir).collect()
    assert len(got) == len({(r.direction, r.id) for r in got})
    assert {(r.direction, r.id): r.missing for r in got} == by_hand(TableSource(spark, odd_dir).all_measurements().collect())
    assert all(r.accepted == (r.missing is None) for r in got)


def test_order_repeats_and_stops_change_nothing(spark, odd_dir):
    raw = TableSource(spark, odd_dir).raw_tests("download").orderBy("id").limit(400).cache()
    results = []
    for cuts in ([(0, 400)], [(200, 400), (0, 250), (100, 300)]):
        ingest = MeasurementIngest(spark, scratch_path(spark, "ingest"), files_per_batch=1)
        rows = raw.collect()
        source = scratch_path(spark, "arrivals")
        for k, (a, b) in enumerate(cuts):
            spark.createDataFrame(rows[a:b], S.RAW_TEST_SCHEMA).coalesce(1).write.parquet(f"{source}/arrival-{k}")
            ingest.run_available(f"{source}/arrival-*", "download")
        ingest.run_available(f"{source}/arrival-*", "download")  # nothing new
        last = spark.createDataFrame(rows[slice(*cuts[-1])], S.RAW_TEST_SCHEMA)
        ingest.land(last, len(cuts) - 1, "download")  # the last batch runs again, as after a stop
        results.append(Counter(str(r) for r in ingest.result().collect()))
    assert results[0] == results[1] and max(results[0].values()) == 1


def test_impossible_dates_stop_nothing(spark):
    path = "cache/v1/20251301T000000Z/20250201T000000Z/downloads_by_country/data.parquet"
    files = spark.createDataFrame([(path, 1, "00")], "path string, size long, sha256 string")
    assert A.file_inventory(files).first()[1:3] == (None, dt.date(2025, 2, 1))
    names = spark.createDataFrame([("us_2025_13.json", "{}"), ("us_2025_12.json", "{}")], "file_name string, body string")
    assert [r.period_start for r in A.snapshot_read(names).collect()] == [dt.date(2025, 12, 1)]
    with pytest.raises(LookupError):
        A.manifest_entry(files, "cache/v1/absent")
    assert A.manifest_entry(files, path).sha256 == "00"
