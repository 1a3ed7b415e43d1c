"""Exact nearest-rank percentiles against a brute-force computation.

The operator's two paths (bracket table broadcast to the rows, and a shuffle
join in which big groups are split into pieces) must both give the value at
rank ceil(q * n / 100) of each group's sorted values, NaN above every number.
"""

from __future__ import annotations

import math
import random

import pytest
from pyspark.sql import functions as F
from pyspark.sql import types as T

from linkgauge import schemas as S
from linkgauge.operators.quantiles import approximate_percentiles, nearest_rank_percentiles

METRICS = S.direction_metrics("download")


def sort_key(v: float):
    return (1, 0.0) if math.isnan(v) else (0, v)


def brute_force(values: list[float], q: int) -> float:
    ordered = sorted(values, key=sort_key)
    return ordered[math.ceil(q * len(ordered) / 100) - 1]


def make_rows(seed: int) -> list[tuple]:
    rng = random.Random(seed)
    rows = []
    # One big group with heavy ties, a few NaN and zeros.
    for _ in range(5000):
        rows.append(("big", rng.choice([0.0, 1.0, 2.5, rng.random() * 100]),
                     float(rng.randint(1, 40)), rng.choice([0.0, 0.0, 0.01, float("nan")])))
    # Tiny groups: one row, two rows, all NaN, all equal.
    rows.append(("one", 3.0, 7.0, 0.5))
    rows += [("two", 9.0, 1.0, 0.0), ("two", -1.0, 2.0, 1.0)]
    rows += [("nan", float("nan"), float("nan"), float("nan"))] * 3
    rows += [("same", 4.0, 4.0, 4.0)] * 17
    for i in range(400):
        rows.append(("mid", rng.gauss(50, 20), rng.expovariate(0.1), rng.random()))
    return rows


SCHEMA = T.StructType([
    T.StructField("g", T.StringType()),
    T.StructField("throughput_mbps", T.DoubleType()),
    T.StructField("min_rtt_ms", T.DoubleType()),
    T.StructField("loss_rate", T.DoubleType()),
])


def expected(rows):
    groups: dict[str, list[tuple]] = {}
    for r in rows:
        groups.setdefault(r[0], []).append(r)
    out = {}
    for g, rs in groups.items():
        cols = {"throughput_mbps": [r[1] for r in rs], "min_rtt_ms": [r[2] for r in rs],
                "loss_rate": [r[3] for r in rs]}
        vals = {}
        for m in METRICS:
            for lab in S.LABELS:
                vals[f"{m.prefix}_p{lab}"] = brute_force(cols[m.column], m.raw_percentile(lab))
        out[g] = (len(rs), vals)
    return out


def same(a: float, b: float) -> bool:
    return (math.isnan(a) and math.isnan(b)) or a == b


ROUTES = {
    # Every group is small enough to be ranked in memory.
    "in_memory": {},
    # Every group takes the bracket route, brackets broadcast to the rows.
    "brackets_broadcast": {"small_group_rows": 0},
    # Bracket route without broadcasts; groups split every 300 rows.
    "brackets_split": {"small_group_rows": 0, "broadcast_bytes": 0, "split_rows": 300},
    # Big groups take the bracket route, the rest are ranked in memory, and
    # the big-group list is joined by shuffle.
    "mixed": {"small_group_rows": 100, "broadcast_bytes": 0, "split_rows": 1000},
}


@pytest.mark.parametrize("route", sorted(ROUTES))
def test_exact_percentiles_match_brute_force(spark, route):
    rows = make_rows(11)
    df = spark.createDataFrame(rows, SCHEMA).repartition(5)
    got = nearest_rank_percentiles(df, ["g"], METRICS, **ROUTES[route])
    assert got.columns == ["g", "sample_count"] + [f"{m.prefix}_p{lab}" for m in METRICS for lab in S.LABELS]
    want = expected(rows)
    result = {r["g"]: r for r in got.collect()}
    assert set(result) == set(want)
    for g, (n, vals) in want.items():
        assert result[g]["sample_count"] == n
        for col, v in vals.items():
            assert same(result[g][col], v), (g, col, result[g][col], v)


@pytest.mark.parametrize("route", sorted(ROUTES))
def test_lists_of_values_match_brute_force(spark, route):
    rows = make_rows(13)
    df = spark.createDataFrame(rows, SCHEMA).repartition(5)
    lists = df.groupBy("g", F.spark_partition_id()).agg(*[F.collect_list(m.column).alias(m.column) for m in METRICS])
    result = {r["g"]: r for r in nearest_rank_percentiles(lists, ["g"], METRICS, **ROUTES[route]).collect()}
    want = expected(rows)
    assert set(result) == set(want)
    for g, (n, vals) in want.items():
        assert result[g]["sample_count"] == n
        for col, v in vals.items():
            assert same(result[g][col], v), (g, col, result[g][col], v)


def test_low_accuracy_still_exact(spark):
    """A coarse sketch widens the brackets but cannot change the answer."""
    rows = make_rows(5)
    df = spark.createDataFrame(rows, SCHEMA)
    got = {r["g"]: r for r in nearest_rank_percentiles(df, ["g"], METRICS, accuracy=200,
                                                         small_group_rows=0).collect()}
    for g, (n, vals) in expected(rows).items():
        for col, v in vals.items():
            assert same(got[g][col], v), (g, col)


def test_null_group_keys_are_groups(spark):
    rows = [(None, 1.0, 1.0, 0.0), (None, 2.0, 2.0, 0.0), ("x", 5.0, 5.0, 0.0)]
    df = spark.createDataFrame(rows, SCHEMA)
    for small in (0, 1, 100):
        got = nearest_rank_percentiles(df, ["g"], METRICS, small_group_rows=small).collect()
        assert {r["g"]: r["sample_count"] for r in got} == {None: 2, "x": 1}


def test_approximate_percentiles_are_close_in_rank(spark):
    rows = make_rows(3)
    df = spark.createDataFrame(rows, SCHEMA)
    got = {r["g"]: r for r in approximate_percentiles(df, ["g"], METRICS, accuracy=10_000).collect()}
    values = sorted((r[1] for r in rows if r[0] == "mid"), key=sort_key)
    n = len(values)
    for lab in S.LABELS:
        v = got["mid"][f"download_p{lab}"]
        rank = values.index(v) + 1
        assert abs(rank - math.ceil(lab * n / 100)) <= max(1, n // 1000 + 1)


def test_approximate_percentiles_exact_up_to_1000_rows_then_small_rank_error(spark):
    rng = random.Random(23)
    rows = []
    sizes = {"g7": 7, "g100": 100, "g999": 999, "g1000": 1000, "g20000": 20_000}
    for g, n in sizes.items():
        for _ in range(n):
            v = rng.choice([float(rng.randint(0, 50)), rng.random() * 1000, float("nan")]) \
                if rng.random() < 0.05 else rng.lognormvariate(3, 1)
            rows.append((g, v, rng.expovariate(0.05), rng.choice([0.0, 0.0, rng.random() / 10])))
    df = spark.createDataFrame(rows, SCHEMA).repartition(7)
    got = {r["g"]: r for r in approximate_percentiles(df, ["g"], METRICS).collect()}
    for g, n in sizes.items():
        group = [r for r in rows if r[0] == g]
        assert got[g]["sample_count"] == n
        for m in METRICS:
            idx = {"throughput_mbps": 1, "min_rtt_ms": 2, "loss_rate": 3}[m.column]
            ordered = sorted((r[idx] for r in group), key=sort_key)
            for lab in S.LABELS:
                value = got[g][f"{m.prefix}_p{lab}"]
                k = math.ceil(m.raw_percentile(lab) * n / 100)
                if n <= 1000:
                    assert same(value, ordered[k - 1]), (g, m.prefix, lab)
                else:
                    ranks = [i + 1 for i, x in enumerate(ordered) if same(x, value)]
                    assert ranks and min(abs(r - k) for r in ranks) <= 0.001 * n + 1, (g, m.prefix, lab)


def test_counts_given_by_the_caller_route_groups_the_same(spark):
    rows = make_rows(17)
    df = spark.createDataFrame(rows, SCHEMA)
    counts = df.groupBy("g").agg(F.count(F.lit(1)).alias("_n"))
    plain = nearest_rank_percentiles(df, ["g"], METRICS, small_group_rows=100).collect()
    hinted = nearest_rank_percentiles(df, ["g"], METRICS, small_group_rows=100, group_counts=counts).collect()
    assert sorted(map(repr, plain)) == sorted(map(repr, hinted))


def test_a_rank_outside_its_bracket_is_tried_again(spark, monkeypatch):
    from linkgauge import schemas as S
    from linkgauge.operators import quantiles as Q
    rows = spark.range(2_000).selectExpr("id % 2 AS g", "double(id) AS throughput_mbps")
    metrics, real, tries = S.direction_metrics("upload"), Q.percentile_brackets, []

    def misses_once(rows, *args, accuracy):
        tries.append(accuracy)
        # The first brackets belong to other values, so that every rank misses.
        shifted = rows.withColumn("throughput_mbps", F.col("throughput_mbps") + 5_000) if len(tries) == 1 else rows
        return real(shifted, *args, accuracy=accuracy)

    expected = sorted(Q.nearest_rank_percentiles(rows, ["g"], metrics, small_group_rows=10_000).collect())
    monkeypatch.setattr(Q, "percentile_brackets", misses_once)
    assert sorted(Q.nearest_rank_percentiles(rows, ["g"], metrics, small_group_rows=10).collect()) == expected
    assert len(tries) == 2 and tries[1] > tries[0]
