"""Behaviour of scoring, weight trees, the summary store and the store audit.

Scoring and weights run on the rule sets of the small table folder; audit
cases use rows built here, each made up for the test.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import functions as F

from linkgauge import schemas as S
from linkgauge.operators import audit as A
from linkgauge.operators import scoring as SC
from linkgauge.operators.summarize import summarize
from linkgauge.plans import scores, weights
from linkgauge.plans.context import Job
from linkgauge.plans.store import build_cells, open_store

PERIOD = ["period_start", "period_end"]


def _country_metrics(job, percentile):
    merged = job.merged("country")
    return merged.select(*PERIOD, "country_code", *SC.slice_metrics(merged, percentile))


def test_scorers_agree_and_scores_are_fractions(spark, small_dir):
    job = Job(spark, small_dir)
    compiled = {(r["period_start"], r["country_code"]): r["score"] for r in _country_metrics(job, 95)
                .select(*PERIOD, "country_code", SC.score_column(job.baseline()).alias("score")).collect()}
    passes = SC.requirement_pass(scores.source_union(spark, small_dir), SC.scenario_rules(job.rules(), "baseline"),
                                 [*PERIOD, "country_code"])
    rules = SC.scenario_rules(job.rules(), "baseline").where("source_weight > 0")
    entity = [*PERIOD, "country_code"]
    use_cases = SC.use_case_scores(SC.requirement_agreement(passes, entity), rules, entity)
    long_form = {(r["period_start"], r["country_code"]): r["score"]
                 for r in SC.composite_scores(use_cases, rules, entity).collect()}
    assert compiled.keys() == long_form.keys()
    for key, value in compiled.items():
        other = long_form[key]
        assert (value is None and other is None) or abs(value - other) < 1e-12, key
        assert value is None or 0.0 <= value <= 1.0


def test_scaling_weights_leaves_scores_unchanged(spark, small_dir):
    job = Job(spark, small_dir)
    base = job.baseline()
    scaled = base.with_overrides(
        {}, {(u, r): 3 * req["w"] for u, uc in base.use_cases.items() for r, req in uc["reqs"].items()},
        {u: 2 * uc["w"] for u, uc in base.use_cases.items()})
    rows = _country_metrics(job, 95).select(SC.score_column(base).alias("a"), SC.score_column(scaled).alias("b"))
    for r in rows.collect():
        assert (r["a"] is None and r["b"] is None) or abs(r["a"] - r["b"]) < 1e-12


def test_score_never_falls_when_percentile_rises(spark, small_dir):
    job = Job(spark, small_dir)
    score = SC.score_column(job.baseline())
    low = {(r["period_start"], r["country_code"]): r["s"]
           for r in _country_metrics(job, 50).select(*PERIOD, "country_code", score.alias("s")).collect()}
    high = {(r["period_start"], r["country_code"]): r["s"]
            for r in _country_metrics(job, 95).select(*PERIOD, "country_code", score.alias("s")).collect()}
    for key, s50 in low.items():
        if s50 is not None and high[key] is not None:
            assert high[key] >= s50 - 1e-12, key


def _children_sum_to_parents(tree, parent_keys, child_level):
    parents = tree.where(F.col("level") == child_level - 1).select(*parent_keys, F.col("value").alias("_p"))
    kids = (tree.where(F.col("level") == child_level).groupBy(*parent_keys).agg(F.sum("value").alias("_c")))
    bad = kids.join(parents, parent_keys).where(F.abs(F.col("_c") - F.col("_p")) > 1e-9)
    assert bad.count() == 0


def test_weight_trees_children_sum_to_parents(spark, small_dir):
    uc_tree = weights.weight_tree_use_cases(spark, small_dir)
    _children_sum_to_parents(uc_tree, ["scenario"], 1)
    _children_sum_to_parents(uc_tree, ["scenario", "use_case"], 2)
    full = weights.weight_tree_full(spark, small_dir)
    _children_sum_to_parents(full, ["scenario", "use_case", "requirement"], 3)
    req_tree = weights.weight_tree_requirements(spark, small_dir)
    _children_sum_to_parents(req_tree, ["scenario"], 1)
    _children_sum_to_parents(req_tree, ["scenario", "requirement"], 2)


def test_store_round_trip_and_rerun_writes_nothing(spark, odd_dir):
    job = Job(spark, odd_dir)
    store = open_store(spark)
    month = (dt.date(2025, 3, 1), dt.date(2025, 4, 1))
    requests = spark.createDataFrame([(*month, "country"), (*month, "city")],
                                     "period_start date, period_end date, granularity string")
    first = build_cells(job, store, requests)
    assert first.count() == 4                      # two granularities x two directions
    again = build_cells(job, store, requests)
    assert again.count() == 0                      # nothing rebuilt
    assert store.ledger().count() == 4
    stored = store.read_cell("download", "country", *month).select("country_code", "sample_count", "download_p50")
    direct = (summarize(job.src.measurements("download"), "download", "country")
              .where(F.col("period_start") == F.lit(month[0])).select("country_code", "sample_count", "download_p50"))
    assert sorted(stored.collect()) == sorted(direct.collect())


def test_reading_a_cell_never_built_is_an_error(spark):
    import pytest
    store = open_store(spark)
    with pytest.raises(LookupError):
        store.read_cell("upload", "country", dt.date(2025, 1, 1), dt.date(2025, 2, 1))


def test_manifest_diff_has_four_states(spark):
    # Paths and hashes are made up for the test.
    p = "cache/v1/20250101T000000Z/20250201T000000Z/downloads_by_country/{}"
    remote = spark.createDataFrame([(p.format("data.parquet"), 0, "aa", "u1"), (p.format("stats.json"), 0, "bb", "u2"),
                                    (p.format("x").replace("downloads", "uploads").replace("/x", "/data.parquet"),
                                     0, "cc", "u3")], "path string, v int, sha256 string, url string")
    local = spark.createDataFrame([(p.format("data.parquet"), 10, "aa"), (p.format("stats.json"), 5, "zz"),
                                   (p.format("data.parquet").replace("country", "country_asn"), 7, "dd"),
                                   ("cache/v1/2025-01-01/x/data.parquet", 1, "ee")],
                                  "path string, size bigint, sha256 string")
    diff = {r["path"]: (r["state"], r["status"]) for r in A.manifest_diff(remote, A.file_inventory(local)).collect()}
    assert sorted(s for s, _ in diff.values()) == ["matching", "only_local", "only_remote", "sha256_mismatch"]
    assert {v[0]: v[1] for v in diff.values()} == {"matching": " ", "only_local": "A", "only_remote": "D",
                                                    "sha256_mismatch": "M"}
    assert "cache/v1/2025-01-01/x/data.parquet" not in diff


def test_usage_counts_corrupt_statistics_as_zero(spark):
    # Statistics bodies are made up for the test: valid, truncated, null fields, missing fields, null body.
    base = "cache/v1/2025{:02d}01T000000Z/2025{:02d}01T000000Z/downloads_by_country/{}"
    files, stats = [], []
    bodies = ['{"query_duration_seconds": 2.5, "total_bytes_billed": 100}', '{"query_duration_seconds": 3',
              '{"query_duration_seconds": null, "total_bytes_billed": null}', '{}', None]
    for i, body in enumerate(bodies, start=1):
        files.append((base.format(i, i + 1, "data.parquet"), 1000 * i, f"h{i}"))
        stats.append((base.format(i, i + 1, "stats.json"), body))
    local = spark.createDataFrame(files, "path string, size bigint, sha256 string")
    run_stats = spark.createDataFrame(stats, "path string, body string")
    rows = A.usage_rollup(local, run_stats).collect()
    total = [r for r in rows if r["period_start"] is None][0]
    assert total["tables"] == 5 and total["parquet_bytes"] == 15000
    assert total["billed_bytes"] == 100 and abs(total["query_seconds"] - 2.5) < 1e-12
    assert len(rows) == 6


def test_trend_compare_keeps_gaps_of_either_side(spark, small_dir):
    from linkgauge.plans import trends
    series = trends.country_trend(spark, small_dir)
    points = {}
    for r in series.collect():
        points.setdefault(r["country_code"], {})[r["period_start"]] = r["score"]
    # The busiest country against the one with the fewest months: the second has gaps.
    first = max(points, key=lambda c: len(points[c]))
    second = min(points, key=lambda c: len(points[c]))
    got = {r["period_start"]: (r["primary_score"], r["secondary_score"])
           for r in trends.trend_compare(spark, small_dir, first, second).collect()}
    assert set(got) == set(points[first]) | set(points[second])
    for month, (a, b) in got.items():
        assert a == points[first].get(month)
        assert b == points[second].get(month)
    assert trends.trend_compare(spark, small_dir, "ZZ", first).count() == 0


def test_multi_granularity_pass_equals_single_summaries(spark, odd_dir):
    from linkgauge.operators.summarize import summarize_granularities
    from linkgauge.sources.tables import TableSource
    src = TableSource(spark, odd_dir)
    for direction in ("download", "upload"):
        both = summarize_granularities(src.measurements(direction), direction, ["country", "city_asn"])
        for g in ("country", "city_asn"):
            keys = list(S.GRANULARITY_KEYS[g])
            single = summarize(src.measurements(direction), direction, g)
            cols = single.columns
            part = both.where(F.col("granularity") == g).select(*cols)
            assert sorted(map(repr, part.collect())) == sorted(map(repr, single.collect())), (direction, g, keys)


def test_requested_cells_equal_single_summaries_of_each_request(spark, odd_dir):
    from linkgauge.operators.summarize import summarize_granularities
    from linkgauge.sources.tables import TableSource
    src = TableSource(spark, odd_dir)
    # Overlapping requests: a month and the quarter holding it for one
    # granularity, only the month for the other.
    requests = [(dt.date(2025, 3, 1), dt.date(2025, 4, 1), "country"),
                (dt.date(2025, 1, 1), dt.date(2025, 4, 1), "country"),
                (dt.date(2025, 3, 1), dt.date(2025, 4, 1), "city_asn")]
    cells = spark.createDataFrame(requests, "period_start date, period_end date, granularity string")
    for direction in ("download", "upload"):
        built = summarize_granularities(src.measurements(direction), direction, ["city_asn", "country"],
                                        periods=cells, cells=cells)
        for g in ("country", "city_asn"):
            periods = cells.where(F.col("granularity") == g).drop("granularity")
            single = summarize(src.measurements(direction), direction, g, periods=periods)
            part = built.where(F.col("granularity") == g).select(*single.columns)
            assert single.count() > 0
            assert sorted(map(repr, part.collect())) == sorted(map(repr, single.collect())), (direction, g)


def test_overlapping_requests_repeat_places_and_not_their_tests(spark, monkeypatch):
    from linkgauge.operators import summarize as summaries
    # Made-up tests: 600 of one network in one city, on all days of March.
    tests = spark.range(600).selectExpr(
        "date_add(date'2025-03-01', int(id % 31)) AS date", "'AA' AS country_code", "'R' AS subdivision1_iso_code",
        "'Region' AS subdivision1_name", "'City' AS city", "7L AS asn", "'Net' AS as_name", "double(id) AS throughput_mbps")
    cells = spark.createDataFrame(
        [(start, dt.date(2025, 4, 1), g) for start in (dt.date(2025, 1, 1), dt.date(2025, 3, 1)) for g in S.GRANULARITIES],
        "period_start date, period_end date, granularity string")
    real, ranked = summaries.nearest_rank_percentiles, []

    def counting(rows, *args, **options):
        ranked.append(rows.count())
        return real(rows, *args, **options)

    monkeypatch.setattr(summaries, "nearest_rank_percentiles", counting)
    built = summaries.summarize_granularities(tests, "upload", periods=cells, cells=cells).collect()
    assert len(built) == 12 and {(r["sample_count"], r["upload_p50"]) for r in built} == {(600, 299.0)}
    assert ranked == [12]


def test_crowded_places_and_big_groups_get_the_same_summaries(spark, odd_dir):
    from linkgauge.operators.summarize import summarize_granularities
    from linkgauge.sources.tables import TableSource
    cells = spark.createDataFrame(
        [(dt.date(2025, 1, 1), dt.date(2025, 7, 1), g) for g in S.GRANULARITIES]
        + [(dt.date(2025, 1, 1), dt.date(2025, 2, 10), "country"), (dt.date(2025, 1, 15), dt.date(2025, 7, 1), "city")],
        "period_start date, period_end date, granularity string")
    for direction in ("download", "upload"):
        tests = TableSource(spark, odd_dir).measurements(direction)
        tests = tests.unionByName(tests).unionByName(tests)
        plain, split = (summarize_granularities(tests, direction, periods=cells, cells=cells, small_group_rows=n).collect()
                        for n in (100_000, 2))
        assert plain and sorted(map(repr, plain)) == sorted(map(repr, split))


def test_broadcast_only_with_a_proven_size(spark):
    from linkgauge.runtime import broadcast_if_small
    df = spark.range(5000).selectExpr("id", "cast(id as string) as name")
    assert broadcast_if_small(df) is not df                       # 5000 small rows: broadcast
    assert broadcast_if_small(df, max_rows=100) is df              # too many rows
    old = spark.conf.get("spark.sql.autoBroadcastJoinThreshold")
    spark.conf.set("spark.sql.autoBroadcastJoinThreshold", "64k")
    try:
        assert broadcast_if_small(df) is df                        # too many bytes for the threshold
    finally:
        spark.conf.set("spark.sql.autoBroadcastJoinThreshold", old)


def test_score_bands_edges_and_nulls(spark):
    # Made-up scores on the band edges, inside bands and missing.
    rows = [("a", 0.0, 3), ("a", 0.2, 4), ("a", 0.39, 5), ("a", 1.0, 6), ("a", 0.8, 7), ("a", None, 8),
            ("b", None, 1), ("b", 0.5, 2)]
    scored = spark.createDataFrame(rows, "g string, score double, sample_count_down bigint")
    got = {(r["g"], r["band_low"], r["band_high"]): (r["groups"], r["tests"])
           for r in SC.score_bands(scored, ["g"]).collect()}
    assert got == {("a", 0.0, 0.2): (1, 3), ("a", 0.2, 0.4): (2, 9), ("a", 0.8, 1.0): (2, 13),
                   ("a", None, None): (1, 8), ("b", None, None): (1, 1), ("b", 0.4, 0.6): (1, 2)}


def test_score_distribution_counts_every_scored_group(spark, small_dir):
    import math
    from collections import Counter
    groups, tests = Counter(), Counter()
    for r in scores.score_all_levels(spark, small_dir).collect():
        band = None if r["score"] is None else min(math.floor(r["score"] * 5), 4)
        key = (r["period_start"], r["granularity"], band)
        groups[key] += 1
        tests[key] += r["sample_count_down"]
    got = scores.score_distribution(spark, small_dir).collect()
    assert len(got) == len(groups)
    for r in got:
        band = None if r["band_low"] is None else round(r["band_low"] * 5)
        key = (r["period_start"], r["granularity"], band)
        assert (r["groups"], r["tests"]) == (groups[key], tests[key]), key


def test_network_rank_orders_each_country_by_score_then_network(spark, small_dir):
    ranked = scores.network_rank(spark, small_dir).collect()
    assert ranked
    by_country = {}
    for r in ranked:
        by_country.setdefault((r["period_start"], r["country_code"]), []).append(r)
    for rows in by_country.values():
        rows.sort(key=lambda r: r["rank"])
        assert [r["rank"] for r in rows] == list(range(1, len(rows) + 1))
        expected = sorted(rows, key=lambda r: (r["score"] is None, -(r["score"] or 0), r["asn"], r["as_name"]))
        assert [(r["asn"], r["as_name"]) for r in rows] == [(r["asn"], r["as_name"]) for r in expected]
    # The same networks and scores as the all-levels pass.
    levels = {(r["period_start"], r["country_code"], r["asn"], r["as_name"]): r["score"]
              for r in scores.score_all_levels(spark, small_dir).where(F.col("granularity") == "country_asn").collect()}
    assert {(r["period_start"], r["country_code"], r["asn"], r["as_name"]): r["score"] for r in ranked} == levels
