"""Exact nearest-rank percentiles that never hold a whole group in one task.

Definition: for a group of ``n`` values sorted ascending (NaN above every
number), the raw percentile ``q`` is the value at 1-based rank
``ceil(q * n / 100)``.

Spark's exact aggregates (``percentile_disc``, ``sort_array(collect_list)``)
keep a group's values in memory, and a real group (one country in one month)
holds tens of millions of tests. This operator instead works in two passes:

1. **Brackets.** One partial/final aggregation per group computes the row
   count and a bounded-memory quantile sketch (``percentile_approx``). For each
   target fraction ``f`` the sketch is queried at ``f - d`` and ``f + d``; with
   ``d`` larger than the sketch's rank error, the exact answer lies between the
   two returned values. The bracket table (one row per group) is written to the
   shared checkpoint folder, so its lineage is cut and it is computed once.
2. **Exact ranks.** Every row is matched to its group's brackets - by a
   broadcast join when the bracket table is small, otherwise by a shuffle join
   in which the few groups too big for one task are split into pieces (salted)
   and their brackets replicated per piece. Each row falls into one "cell" of
   the value line cut by the bracket bounds. Rows outside every bracket are
   only counted; rows inside a bracket keep their value. A partial aggregation
   collapses each cell to a count before the shuffle, so what reaches a reducer
   per group is a few dozen cell counts plus the distinct values inside the
   brackets - a share of about ``6 / accuracy`` of the group.
   A running sum over the ordered cells then gives every cell its rank range,
   and each target rank picks its value.

If a target rank ever lands outside its bracket (it cannot while the sketch
keeps its error bound), the job fails with an error rather than return an
inexact value.

Most groups (a city network in one month) are small, and for them the
brackets would cover every value anyway. A first aggregation counts each
group and keeps the list of groups above ``small_group_rows``; the rest are
ranked directly in one aggregation that sorts each group's values (at most
``small_group_rows`` per group, a bounded amount of memory), and only the
rows of the big groups take the two-pass route above.

A row may also hold lists of values, those of many tests with equal keys. Lists
are cheaper to repeat than tests when groups overlap. Small groups join their
lists and sort them; for big groups, values are counted in the narrow buckets of
a fixed logarithmic scale, which tells the bucket of every wanted rank, and only
the values of these buckets are put in order.
"""

from __future__ import annotations

import math
from typing import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql import types as T

from linkgauge.runtime import broadcast_limit_bytes, materialize, shuffle_partitions
from linkgauge.schemas import LABELS, SummaryMetric

INF = float("inf")
NAN = float("nan")

# Sketch accuracy of the bracket pass: brackets are exact up to n / accuracy
# ranks, so this bounds the per-group data left for the exact pass.
DEFAULT_ACCURACY = 100_000
# Bracket half-width in units of the sketch's relative error.
BRACKET_SLACK = 3
# A group is split across several join tasks once it exceeds this many rows
# (or a share of all rows, whichever is larger).
DEFAULT_SPLIT_ROWS = 4_000_000
# At most this many groups are split, so their table is always broadcastable.
MAX_SPLIT_GROUPS = 65_536
# Groups up to this many rows are ranked in memory: their sorted values take
# at most 8 bytes x rows x metrics in one task.
DEFAULT_SMALL_GROUP_ROWS = 100_000
BUCKETS_PER_E_FOLD = 128
_SMALLEST = float(1 << 20)
"""Values below one over this are hardly told apart by their bucket."""


def target_rank(n: Column, raw_percentile: int) -> Column:
    """1-based nearest rank ``ceil(q * n / 100)`` in exact integer arithmetic."""
    return F.floor((n * F.lit(raw_percentile) + F.lit(99)) / F.lit(100)).cast("long")


def value_bucket(value: Column) -> Column:
    """Number of a value's bucket; never falls as values rise, NaN being the highest."""
    scaled = F.signum(value) * F.log1p(F.abs(value) * F.lit(_SMALLEST)) * F.lit(BUCKETS_PER_E_FOLD)
    return F.when(F.isnan(value), F.lit(1 << 30)).otherwise(
        F.floor(F.greatest(F.least(scaled, F.lit(1e9)), F.lit(-1e9))).cast("int"))


def _bracket_fractions(metric: SummaryMetric, labels: Sequence[int], accuracy: int) -> list[float]:
    half = BRACKET_SLACK / accuracy
    fractions = []
    for label in labels:
        q = metric.raw_percentile(label) / 100
        fractions += [max(0.0, q - half), min(1.0, q + half)]
    return fractions


def _sketch_value(column: str) -> Column:
    # The sketch orders NaN inconsistently; it sees NaN as +inf, and an upper
    # bound of +inf is widened to NaN (the top of the order) afterwards.
    return F.when(F.isnan(column), F.lit(INF)).otherwise(F.col(column))


def _pairs(raw: str, n_labels: int) -> Column:
    """(lo, hi) bracket of each label from the sketch's interleaved answers."""
    return F.transform(F.sequence(F.lit(0), F.lit(n_labels - 1)),
                       lambda i: F.struct(F.col(raw)[2 * i].alias("lo"), F.col(raw)[2 * i + 1].alias("hi")))


def _gap_bit(bounds: Column, pairs: Column):
    def step(acc, g):
        inside = F.exists(pairs, lambda p: (p["lo"] <= F.element_at(bounds, g))
                          & (F.element_at(bounds, g + 1) <= p["hi"]) & (p["lo"] < p["hi"]))
        return acc + F.when(inside, F.call_function("shiftleft", F.lit(1).cast("long"), g)).otherwise(F.lit(0).cast("long"))
    return step


def percentile_brackets(rows: DataFrame, group_cols: Sequence[str], metrics: Sequence[SummaryMetric],
                        labels: Sequence[int] = LABELS, *, accuracy: int = DEFAULT_ACCURACY) -> DataFrame:
    """Pass 1: per group ``sample_count`` and, per metric ``j``:

    * ``_b{j}``: the sorted bracket bounds (a lower and an upper one per label),
    * ``_in{j}``: a bit mask of the gaps between consecutive bounds that lie
      strictly inside some bracket (their values must be kept individually).
    """
    stats = rows.groupBy(*group_cols).agg(
        F.count(F.lit(1)).alias("sample_count"),
        *[F.percentile_approx(_sketch_value(m.column), _bracket_fractions(m, labels, accuracy), accuracy)
          .alias(f"_sk{j}") for j, m in enumerate(metrics)],
    )
    keep = [*group_cols, "sample_count"]
    m_range = range(len(metrics))
    # Upper bounds of +inf stand for the top of the order, NaN included.
    raw = stats.select(*keep, *[F.transform(F.col(f"_sk{j}"), lambda x, i: F.when(
        (i % 2 == 1) & (x == F.lit(INF)), F.lit(NAN)).otherwise(x)).alias(f"_r{j}") for j in m_range])
    shaped = raw.select(*keep, *[c for j in m_range for c in (
        F.array_sort(f"_r{j}").alias(f"_b{j}"),
        _pairs(f"_r{j}", len(labels)).alias(f"_p{j}"))])
    # Gap g lies between bounds[g-1] and bounds[g]; it is inside bracket
    # (lo, hi) when lo <= bounds[g-1] and bounds[g] <= hi. Bit g of `_in{j}`
    # marks such gaps.
    n_bounds = 2 * len(labels)
    out = [*keep]
    for j in m_range:
        out += [F.col(f"_b{j}"), F.aggregate(
            F.sequence(F.lit(1), F.lit(n_bounds - 1)), F.lit(0).cast("long"),
            _gap_bit(F.col(f"_b{j}"), F.col(f"_p{j}"))).alias(f"_in{j}")]
    return shaped.select(*out)


def key_join(left: DataFrame, right: DataFrame, keys: list[str], how: str = "inner") -> DataFrame:
    """Join on ``keys`` treating null keys as equal (keys outside a granularity are null)."""
    renamed = right.select(*[F.col(c).alias(f"_r_{c}") if c in keys else F.col(c) for c in right.columns])
    cond = [left[c].eqNullSafe(renamed[f"_r_{c}"]) for c in keys]
    return left.join(renamed, cond, how).drop(*[f"_r_{c}" for c in keys])


def _attach_brackets(rows: DataFrame, brackets: DataFrame, group_cols: list[str], n_groups: int,
                     n_rows: int, row_bytes: int, split_rows: int, broadcast_bytes: int | None) -> DataFrame:
    spark = rows.sparkSession
    limit = broadcast_limit_bytes(spark) if broadcast_bytes is None else broadcast_bytes
    if n_groups * row_bytes <= limit:
        # Small bracket table (checked size): no shuffle of the raw rows at all.
        return key_join(rows, F.broadcast(brackets), group_cols)
    # Large bracket table: shuffle join. Groups above `split` rows are cut into
    # pieces by a per-row position, and their brackets are copied per piece.
    # Fewer than MAX_SPLIT_GROUPS groups can exceed `split`, which bounds the
    # broadcast `hot` table.
    split = max(split_rows, math.ceil(n_rows / min(4 * shuffle_partitions(spark), MAX_SPLIT_GROUPS)), 1)
    hot = brackets.where(F.col("sample_count") > split).select(
        *group_cols, F.ceil(F.col("sample_count") / F.lit(split)).cast("int").alias("_pieces"))
    tagged = (key_join(rows, F.broadcast(hot), group_cols, "left")
              .withColumn("_piece", F.when(F.col("_pieces").isNull(), F.lit(0))
                          .otherwise(F.pmod(F.monotonically_increasing_id(), F.col("_pieces")).cast("int")))
              .drop("_pieces"))
    spread = (key_join(brackets, F.broadcast(hot), group_cols, "left")
              .withColumn("_piece", F.explode(F.sequence(F.lit(0), F.coalesce(F.col("_pieces"), F.lit(1)) - 1)))
              .drop("_pieces"))
    return key_join(tagged, spread, group_cols + ["_piece"]).drop("_piece")


def _below(bounds: Column, v: Column, size: int) -> Column:
    """Number of bounds strictly below ``v`` (bounds sorted, ``size`` of them)."""
    terms = [(bounds[i] < v).cast("int") for i in range(size)]
    while len(terms) > 1:
        terms = [terms[i] + terms[i + 1] if i + 1 < len(terms) else terms[i] for i in range(0, len(terms), 2)]
    return terms[0]


def nearest_rank_percentiles(rows: DataFrame, group_cols: Sequence[str], metrics: Sequence[SummaryMetric],
                             labels: Sequence[int] = LABELS, *, accuracy: int = DEFAULT_ACCURACY,
                             split_rows: int = DEFAULT_SPLIT_ROWS, broadcast_bytes: int | None = None,
                             small_group_rows: int = DEFAULT_SMALL_GROUP_ROWS,
                             group_counts: DataFrame | None = None) -> DataFrame:
    """Exact nearest-rank percentiles per group.

    ``rows`` holds ``group_cols`` and each metric's column, with no nulls in
    them; metric columns may be lists of values instead, equally long in a row,
    and every place in them then counts as a row. Returns ``group_cols``,
    ``sample_count`` (rows per group) and one
    column ``{prefix}_p{label}`` per metric and label, in that order. Runs the
    group count eagerly (and, when some group is big, the bracket pass); the
    rest stays lazy. ``group_counts`` (``group_cols`` and ``_n``, the rows per
    group) replaces the counting of ``rows`` when the caller can count more
    cheaply, e.g. before the rows are repeated.
    """
    group_cols = list(group_cols)
    rows = rows.select(*group_cols, *dict.fromkeys(m.column for m in metrics))
    if group_counts is None:
        group_counts = rows.groupBy(*group_cols).agg(_tests(rows, metrics[0].column).alias("_n"))
    big = materialize(group_counts.where(F.col("_n") > F.lit(small_group_rows)).select(*group_cols), "big-groups")
    n_big = big.count()
    if n_big == 0:
        return _in_memory_percentiles(rows, group_cols, metrics, labels)
    limit = broadcast_limit_bytes(rows.sparkSession) if broadcast_bytes is None else broadcast_bytes
    # The big-group list has at most (all rows / small_group_rows) entries;
    # broadcast it when its estimated size fits, else let Spark shuffle.
    fits = n_big * (24 * len(group_cols) + 16) <= limit
    listed = F.broadcast(big) if fits else big
    small_part = _in_memory_percentiles(key_join(rows, listed, group_cols, "left_anti"), group_cols, metrics, labels)
    if _holds_lists(rows, metrics[0].column):
        return small_part.unionByName(_counted_percentiles(rows, big, group_cols, metrics, labels, limit))
    result, pending = small_part, key_join(rows, listed, group_cols, "left_semi")
    while True:
        found = materialize(_bracketed_percentiles(pending, group_cols, metrics, labels, accuracy=accuracy,
                                                   split_rows=split_rows, broadcast_bytes=broadcast_bytes), "big-group-ranks")
        result = result.unionByName(found.where(~F.col("_missed")).drop("_missed"))
        missed = found.where("_missed").select(*group_cols)
        if missed.isEmpty():
            return result
        # A sketch may miss its error bound; a finer one settles the groups it failed for.
        accuracy *= 10
        pending = key_join(pending, missed, group_cols, "left_semi")


def _holds_lists(rows: DataFrame, column: str) -> bool:
    return isinstance(rows.schema[column].dataType, T.ArrayType)


def _tests(rows: DataFrame, column: str) -> Column:
    """Number of tests in a group of ``rows``."""
    return F.sum(F.size(column)).cast("long") if _holds_lists(rows, column) else F.count(F.lit(1))


def _in_memory_percentiles(rows: DataFrame, group_cols: list[str], metrics: Sequence[SummaryMetric],
                           labels: Sequence[int]) -> DataFrame:
    """Nearest ranks by sorting each group's values in one aggregation (small groups only).

    ``sort_array`` orders NaN above every number, as the definition asks.
    """
    columns = list(dict.fromkeys(m.column for m in metrics))
    values = F.flatten if _holds_lists(rows, columns[0]) else lambda collected: collected
    lists = rows.groupBy(*group_cols).agg(
        _tests(rows, columns[0]).alias("sample_count"),
        *[F.sort_array(values(F.collect_list(c))).alias(f"_s{i}") for i, c in enumerate(columns)])
    values = [F.element_at(F.col(f"_s{columns.index(m.column)}"),
                           target_rank(F.col("sample_count"), m.raw_percentile(label)).cast("int"))
              .alias(f"{m.prefix}_p{label}") for m in metrics for label in labels]
    return lists.select(*group_cols, "sample_count", *values)


def _counted_percentiles(rows: DataFrame, big: DataFrame, group_cols: list[str], metrics: Sequence[SummaryMetric],
                         labels: Sequence[int], limit: int) -> DataFrame:
    """Nearest ranks of the groups ``big`` from rows that hold lists: bucket counts, then the values of the wanted buckets.

    Values are counted before they are shuffled, and a bucket's values are ordered by themselves, so no task
    holds a whole group. Groups go by a number, which is shorter than their keys.
    """
    m_range = range(len(metrics))
    big = materialize(big.withColumn("_group", F.monotonically_increasing_id()), "numbered-groups")

    def values(groups: DataFrame, row_bytes: int, *wanted: str) -> DataFrame:
        fits = groups.count() * (24 * len(group_cols) + row_bytes) <= limit
        found = key_join(rows, F.broadcast(groups) if fits else groups, group_cols)
        lists = F.array(*[F.struct(F.lit(j).alias("metric"), F.col(m.column).alias("values"),
                                   *[F.col(w)[j].alias(w) for w in wanted]) for j, m in enumerate(metrics)])
        return (found.select("_group", F.explode(lists).alias("_l"))
                .select("_group", "_l.metric", *[f"_l.{w}" for w in wanted], F.explode("_l.values").alias("value"))
                .withColumn("bucket", value_bucket(F.col("value"))))

    sizes = values(big, 24).groupBy("_group", "metric", "bucket").agg(F.count(F.lit(1)).alias("n"))
    whole = Window.partitionBy("_group", "metric")
    up_to = whole.orderBy("bucket").rowsBetween(Window.unboundedPreceding, Window.currentRow)
    sizes = sizes.withColumn("sample_count", F.sum("n").over(whole)).withColumn("end", F.sum("n").over(up_to))
    ranks = F.array(*[F.struct(F.lit(j).alias("of"), F.lit(label).alias("label"),
                               target_rank(F.col("sample_count"), m.raw_percentile(label)).alias("rank"))
                      for j, m in enumerate(metrics) for label in labels])
    inside = F.filter(ranks, lambda r: (r["of"] == F.col("metric")) & (r["rank"] <= F.col("end"))
                      & (r["rank"] > F.col("end") - F.col("n")))
    targets = materialize(
        sizes.withColumn("_r", F.explode(inside))
        .select("_group", "metric", "bucket", "sample_count", "_r.label", (F.col("_r.rank") - F.col("end") + F.col("n")).alias("rank")),
        "wanted-buckets")

    buckets = targets.groupBy("_group").agg(F.array(*[F.collect_set(F.when(F.col("metric") == j, F.col("bucket")))
                                                      for j in m_range]).alias("buckets"))
    in_order = (Window.partitionBy("_group", "metric", "bucket").orderBy("value")
                .rowsBetween(Window.unboundedPreceding, Window.currentRow))
    counted = (values(big.join(buckets, "_group"), 24 + 8 * len(metrics) * len(labels), "buckets")
               .where(F.array_contains("buckets", F.col("bucket")))
               .groupBy("_group", "metric", "bucket", "value").agg(F.count(F.lit(1)).alias("n"))
               .withColumn("end", F.sum("n").over(in_order)))
    hits = (counted.join(targets, ["_group", "metric", "bucket"])
            .where((F.col("rank") <= F.col("end")) & (F.col("rank") > F.col("end") - F.col("n"))))
    found = hits.groupBy("_group").agg(
        F.max("sample_count").alias("sample_count"),
        *[F.max(F.when((F.col("metric") == j) & (F.col("label") == label), F.col("value"))).alias(f"{m.prefix}_p{label}")
          for j, m in enumerate(metrics) for label in labels])
    return big.join(found, "_group").drop("_group")


def _bracketed_percentiles(rows: DataFrame, group_cols: list[str], metrics: Sequence[SummaryMetric],
                           labels: Sequence[int], *, accuracy: int, split_rows: int,
                           broadcast_bytes: int | None) -> DataFrame:
    """The two-pass route (brackets, then exact ranks inside them) for big groups.

    ``_missed`` marks groups with a rank outside its bracket, whose values are incomplete.
    """
    n_labels = len(labels)
    n_bounds = 2 * n_labels
    brackets = materialize(percentile_brackets(rows, group_cols, metrics, labels, accuracy=accuracy),
                           "percentile-brackets")
    totals = brackets.agg(F.count(F.lit(1)).alias("groups"), F.sum("sample_count").alias("rows")).first()
    n_groups, n_rows = int(totals["groups"]), int(totals["rows"] or 0)
    row_bytes = 24 * len(group_cols) + 8 * (1 + len(metrics) * (2 * n_bounds + n_labels + 8)) + 64
    payload = [c for j in range(len(metrics)) for c in (f"_b{j}", f"_in{j}")]
    joined = _attach_brackets(rows.select(*group_cols, *dict.fromkeys(m.column for m in metrics)),
                              brackets.select(*group_cols, "sample_count", *payload), group_cols, n_groups, n_rows,
                              row_bytes, split_rows, broadcast_bytes).drop("sample_count")

    # Each row falls into one cell of the value line: an odd cell is a bound
    # itself, an even cell the open gap below the next bound. Values are kept
    # only in cells that can hold a target rank; elsewhere rows are counted.
    cells = []
    for j, m in enumerate(metrics):
        v = F.col(m.column)
        bounds = F.col(f"_b{j}")
        below = _below(bounds, v, n_bounds)
        at = F.array_contains(bounds, v)
        keep = at | (F.call_function("shiftright", F.col(f"_in{j}"), below) % 2 == 1)
        cells.append(F.struct(F.lit(j).alias("metric"), (below * 2 + at.cast("int")).alias("cell"),
                              F.when(keep, v).alias("value")))
    counted = (joined.select(*group_cols, F.explode(F.array(*cells)).alias("_c"))
               .select(*group_cols, "_c.*")
               .groupBy(*group_cols, "metric", "cell", "value")
               .agg(F.count(F.lit(1)).alias("cnt")))

    # Each metric contributes exactly n rows of the group, so ranks restart
    # at metric * n inside the group's running sum.
    group = Window.partitionBy(*group_cols)
    w = group.orderBy("metric", "cell", "value").rowsBetween(Window.unboundedPreceding, Window.currentRow)
    n = (F.sum("cnt").over(group) / F.lit(len(metrics))).cast("long")
    ranked = (counted.withColumn("sample_count", n)
              .withColumn("_end", F.sum("cnt").over(w) - F.col("metric") * F.col("sample_count"))
              .withColumn("_start", F.col("_end") - F.col("cnt") + 1))
    ranks = None
    for j, m in enumerate(metrics):
        arr = F.array(*[F.struct(F.lit(i).alias("label"), target_rank(F.col("sample_count"), m.raw_percentile(lab))
                                 .alias("k")) for i, lab in enumerate(labels)])
        ranks = arr if ranks is None else F.when(F.col("metric") == j, arr).otherwise(ranks)
    hits = ranked.select(
        *group_cols, "sample_count", "metric", F.col("value"),
        F.explode(F.filter(ranks, lambda t: (t["k"] >= F.col("_start")) & (t["k"] <= F.col("_end")))).alias("_t"))
    hits = hits.select(*group_cols, "sample_count",
                       F.struct("metric", F.col("_t.label").alias("label"), "value").alias("_hit"))
    picked = hits.groupBy(*group_cols, "sample_count").agg(F.array_sort(F.collect_list("_hit")).alias("_hits"))
    values = [F.col("_hits")[j * n_labels + i]["value"].alias(f"{m.prefix}_p{label}")
              for j, m in enumerate(metrics) for i, label in enumerate(labels)]
    return picked.select(*group_cols, "sample_count", *values,
                         F.exists("_hits", lambda hit: hit["value"].isNull()).alias("_missed"))


def approximate_percentiles(rows: DataFrame, group_cols: Sequence[str], metrics: Sequence[SummaryMetric],
                            labels: Sequence[int] = LABELS, *, accuracy: int = 10_000) -> DataFrame:
    """Bounded-memory percentiles in one aggregation (rank error <= n / accuracy).

    Each value is a kept value of its group; NaN stays above every number.
    """
    aggs = [F.count(F.lit(1)).alias("sample_count")]
    for j, m in enumerate(metrics):
        fractions = [m.raw_percentile(label) / 100 for label in labels]
        aggs.append(F.percentile_approx(_sketch_value(m.column), fractions, accuracy).alias(f"_sk{j}"))
        aggs.append(F.sum(F.isnan(m.column).cast("long")).alias(f"_nan{j}"))
    stats = rows.groupBy(*group_cols).agg(*aggs)
    out = [F.col(c) for c in group_cols] + [F.col("sample_count")]
    for j, m in enumerate(metrics):
        for i, label in enumerate(labels):
            raw = F.col(f"_sk{j}")[i]
            k = target_rank(F.col("sample_count"), m.raw_percentile(label))
            # +inf from the sketch stands for NaN when the rank is among the NaNs.
            is_nan = (raw == F.lit(INF)) & (k > F.col("sample_count") - F.col(f"_nan{j}"))
            out.append(F.when(is_nan, F.lit(NAN)).otherwise(raw).alias(f"{m.prefix}_p{label}"))
    return stats.select(*out)
