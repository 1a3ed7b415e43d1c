"""Quality scores from 0 to 1 against weighted thresholds.

A rule set is a tree: use case (weight) > requirement (weight, threshold) >
source (weight). The score is three nested weighted means:

    pass(u,r,s)    = value(s,r) > threshold(u,r)  for throughput (strictly)
                     value(s,r) < threshold(u,r)  for latency and loss (strictly)
    agreement(u,r) = sum_s w(u,r,s) pass / sum_s w(u,r,s)  over present sources with w > 0
    use_case(u)    = sum_r w(u,r) agreement / sum_r w(u,r)
    score          = sum_u w(u) use_case / sum_u w(u)

NaN fails every comparison; a null value, a requirement with no usable
source, or a zero total weight gives a null score.

Rule sets arrive as nested JSON and are flattened by :func:`rule_table` into
one row per (scenario, use case, requirement, source). Two scorers use them:

* the relational scorer joins entity metrics to the (broadcast) rule table
  and aggregates level by level - it yields the per-requirement and per-use
  case rows as well;
* :func:`score_column` compiles one small rule set into a single Column
  expression with literal thresholds, so scoring a table of any size is a
  projection with no join and no shuffle.
"""

from __future__ import annotations

from collections import OrderedDict
from typing import Iterable, Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from linkgauge import schemas as S
from linkgauge.runtime import broadcast_if_small

MAX_RULE_ROWS = 100_000

SOURCE_SCHEMA = T.StructType([T.StructField("w", T.DoubleType())])
REQUIREMENT_SCHEMA = T.StructType([
    T.StructField("w", T.DoubleType()),
    T.StructField("threshold min", T.DoubleType()),
    T.StructField("datasets", T.MapType(T.StringType(), SOURCE_SCHEMA)),
])
USE_CASE_SCHEMA = T.StructType([
    T.StructField("w", T.DoubleType()),
    T.StructField("network requirements", T.MapType(T.StringType(), REQUIREMENT_SCHEMA)),
])
RULE_CONFIG_SCHEMA = T.StructType([
    T.StructField("use cases", T.MapType(T.StringType(), USE_CASE_SCHEMA)),
])

RULE_COLUMNS = ["scenario", "use_case", "use_case_weight", "requirement", "requirement_weight",
                "threshold", "source", "source_weight"]
METRIC_COLUMNS = list(S.REQUIREMENTS)


def _flatten_configs(rule_configs: DataFrame) -> DataFrame:
    parsed = rule_configs.select("scenario", F.from_json("config", RULE_CONFIG_SCHEMA).alias("c"))
    uc = parsed.select("scenario", "c", F.explode_outer("c.`use cases`").alias("use_case", "u"))
    req = uc.select("*", F.explode_outer("u.`network requirements`").alias("requirement", "r"))
    src = req.select("*", F.explode_outer("r.datasets").alias("source", "s"))
    broken = (F.col("c").isNull() | F.col("c.`use cases`").isNull() | F.col("u").isNull()
              | F.col("u.w").isNull() | F.col("u.`network requirements`").isNull() | F.col("r").isNull()
              | F.col("r.w").isNull() | F.col("r.`threshold min`").isNull() | F.col("r.datasets").isNull()
              | F.col("s").isNull() | F.col("s.w").isNull())
    return src.select(
        "scenario", "use_case", F.col("u.w").alias("use_case_weight"), "requirement",
        F.col("r.w").alias("requirement_weight"), F.col("r.`threshold min`").alias("threshold"),
        "source", F.col("s.w").alias("source_weight"), broken.alias("_broken"))


def rule_table(rule_configs: DataFrame) -> tuple[DataFrame, DataFrame]:
    """Flatten nested rule sets; returns ``(rules, errors)``.

    ``rules`` has one row per scenario, use case, requirement and source
    (names kept exactly, weights and thresholds as doubles). A rule set that
    does not parse or lacks a key yields no rules and one ``errors`` row
    (``scenario, error``).
    """
    flat = _flatten_configs(rule_configs)
    bad = flat.groupBy("scenario").agg(F.max(F.col("_broken").cast("int")).alias("_bad")).where("_bad = 1")
    errors = bad.select("scenario", F.lit("invalid rule set: unparseable or missing key").alias("error"))
    rules = flat.join(bad.select("scenario"), "scenario", "left_anti").select(*RULE_COLUMNS)
    return rules, errors


def check_requirements(rules: DataFrame) -> None:
    """Raise when any rule names an unknown requirement."""
    bad = rules.where(~F.col("requirement").isin(*S.REQUIREMENTS)).select("requirement").distinct().limit(5).collect()
    if bad:
        raise ValueError(f"unknown requirement(s): {[r['requirement'] for r in bad]}")


def scenario_rules(rules: DataFrame, scenario: str) -> DataFrame:
    return rules.where(F.col("scenario") == F.lit(scenario))


# ------------------------------------------------------------------ passing

def pass_column(requirement: str, value: Column, threshold: Column) -> Column:
    """1 or 0 per strict comparison; NaN fails; a null value stays null."""
    cmp = value > threshold if requirement in S.HIGHER_IS_BETTER_REQUIREMENTS else value < threshold
    return F.when(F.isnan(value), F.lit(0)).otherwise(cmp.cast("int"))


def _pass_expr(req_col: Column, value: Column, threshold: Column) -> Column:
    higher = req_col.isin(*S.HIGHER_IS_BETTER_REQUIREMENTS)
    known = req_col.isin(*S.REQUIREMENTS)
    cmp = F.when(higher, value > threshold).otherwise(value < threshold)
    return (F.when(~known, F.raise_error(F.concat(F.lit("unknown requirement: "), req_col)))
            .when(F.isnan(value), F.lit(0)).otherwise(cmp.cast("int")))


def metrics_long(metrics: DataFrame, entity_cols: Sequence[str], source_col: str | None = "source") -> DataFrame:
    """One row per entity, source and requirement with its metric value."""
    ids = list(entity_cols) + ([source_col] if source_col else [])
    long = metrics.unpivot(ids, METRIC_COLUMNS, "requirement", "value")
    if not source_col:
        long = long.withColumn("source", F.lit(S.MEASUREMENT_SOURCE))
    return long


def requirement_pass(metrics: DataFrame, rules: DataFrame, entity_cols: Sequence[str],
                     source_col: str | None = "source") -> DataFrame:
    """Pass or fail per entity, scenario, use case, requirement and present source (weight > 0).

    An unknown requirement in the rules is an error.
    """
    check_requirements(rules)
    long = metrics_long(metrics, entity_cols, source_col)
    usable = rules.where(F.col("source_weight") > 0)
    joined = long.join(broadcast_if_small(usable, MAX_RULE_ROWS), ["requirement", "source"])
    return joined.select(
        *entity_cols, "scenario", "use_case", "use_case_weight", "requirement", "requirement_weight",
        "source", "source_weight",
        _pass_expr(F.col("requirement"), F.col("value"), F.col("threshold")).alias("pass"))


def _null_if_any_null(col: str) -> Column:
    return F.max(F.col(col).isNull().cast("int")) == 1


def requirement_agreement(passes: DataFrame, entity_cols: Sequence[str]) -> DataFrame:
    """Source-weighted mean of ``pass``; null when the total is 0 or a pass is null."""
    keys = [*entity_cols, "scenario", "use_case", "requirement"]
    return passes.groupBy(*keys).agg(
        F.first("use_case_weight").alias("use_case_weight"),
        F.first("requirement_weight").alias("requirement_weight"),
        F.when(_null_if_any_null("pass"), F.lit(None).cast("double"))
        .otherwise(F.try_divide(F.sum(F.col("source_weight") * F.col("pass")), F.sum("source_weight")))
        .alias("agreement"))


def use_case_scores(agreement: DataFrame, rules: DataFrame, entity_cols: Sequence[str]) -> DataFrame:
    """Requirement-weighted mean of agreements over all requirements of each use case.

    Requirements without any usable source have no agreement row; they are
    restored from the rules so that the use case's score becomes null instead
    of silently renormalising over the rest.
    """
    req_per_uc = (rules.select("scenario", "use_case", "requirement").distinct()
                  .groupBy("scenario", "use_case").agg(F.count(F.lit(1)).alias("_n_req")))
    keys = [*entity_cols, "scenario", "use_case"]
    agg = agreement.groupBy(*keys).agg(
        F.first("use_case_weight").alias("use_case_weight"),
        F.count(F.lit(1)).alias("_n_seen"),
        F.max(F.col("agreement").isNull().cast("int")).alias("_any_null"),
        F.sum(F.col("requirement_weight") * F.col("agreement")).alias("_num"),
        F.sum("requirement_weight").alias("_den"))
    agg = agg.join(broadcast_if_small(req_per_uc, MAX_RULE_ROWS), ["scenario", "use_case"])
    complete = (F.col("_n_seen") == F.col("_n_req")) & (F.col("_any_null") == 0)
    return agg.select(*keys, "use_case_weight",
                      F.when(complete, F.try_divide(F.col("_num"), F.col("_den"))).alias("use_case_score"))


def composite_scores(use_cases: DataFrame, rules: DataFrame, entity_cols: Sequence[str]) -> DataFrame:
    """Use-case-weighted mean of use case scores (null if any is null or missing)."""
    uc_per_scenario = (rules.select("scenario", "use_case").distinct()
                       .groupBy("scenario").agg(F.count(F.lit(1)).alias("_n_uc")))
    keys = [*entity_cols, "scenario"]
    agg = use_cases.groupBy(*keys).agg(
        F.count(F.lit(1)).alias("_n_seen"),
        F.max(F.col("use_case_score").isNull().cast("int")).alias("_any_null"),
        F.sum(F.col("use_case_weight") * F.col("use_case_score")).alias("_num"),
        F.sum("use_case_weight").alias("_den"))
    agg = agg.join(broadcast_if_small(uc_per_scenario, MAX_RULE_ROWS), "scenario")
    complete = (F.col("_n_seen") == F.col("_n_uc")) & (F.col("_any_null") == 0)
    return agg.select(*keys, F.when(complete, F.try_divide(F.col("_num"), F.col("_den"))).alias("score"))


# ------------------------------------------------------- compiled rule sets

class RuleSet:
    """A small rule set held on the driver, for compiling into a Column."""

    def __init__(self, rows: Iterable[dict]):
        self.use_cases: "OrderedDict[str, dict]" = OrderedDict()
        for row in rows:
            uc = self.use_cases.setdefault(row["use_case"], {"w": row["use_case_weight"], "reqs": OrderedDict()})
            req = uc["reqs"].setdefault(row["requirement"], {"w": row["requirement_weight"],
                                                            "threshold": row["threshold"], "sources": OrderedDict()})
            req["sources"][row["source"]] = row["source_weight"]

    @classmethod
    def from_rules(cls, rules: DataFrame, scenario: str) -> "RuleSet":
        rows = (scenario_rules(rules, scenario)
                .orderBy("use_case", "requirement", "source").limit(MAX_RULE_ROWS + 1).collect())
        if len(rows) > MAX_RULE_ROWS:
            raise ValueError(f"rule set {scenario!r} has more than {MAX_RULE_ROWS} rules")
        return cls(r.asDict() for r in rows)

    def unknown_requirements(self) -> list[str]:
        return sorted({r for uc in self.use_cases.values() for r in uc["reqs"]} - set(S.REQUIREMENTS))

    def with_overrides(self, thresholds: dict, requirement_weights: dict, use_case_weights: dict) -> "RuleSet":
        """Copy with overridden values; names not in the rule set are ignored."""
        out = RuleSet([])
        for name, uc in self.use_cases.items():
            reqs = OrderedDict()
            for rname, req in uc["reqs"].items():
                reqs[rname] = {"w": requirement_weights.get((name, rname), req["w"]),
                               "threshold": thresholds.get((name, rname), req["threshold"]),
                               "sources": OrderedDict(req["sources"])}
            out.use_cases[name] = {"w": use_case_weights.get(name, uc["w"]), "reqs": reqs}
        return out


def score_column(rule_set: RuleSet, metric_cols: dict[str, str] | None = None,
                 sources_present: Sequence[str] = (S.MEASUREMENT_SOURCE,)) -> Column:
    """The composite score as one Column over per-requirement metric columns.

    ``metric_cols`` maps requirement name to the column holding that metric
    (default: the requirement names themselves); the columns are the
    measurements of every source in ``sources_present``.
    """
    unknown = rule_set.unknown_requirements()
    if unknown:
        raise ValueError(f"unknown requirement(s): {unknown}")
    metric_cols = metric_cols or {r: r for r in S.REQUIREMENTS}
    null = F.lit(None).cast("double")
    uc_terms, uc_total = [], 0.0
    for uc in rule_set.use_cases.values():
        req_terms, req_total = [], 0.0
        for rname, req in uc["reqs"].items():
            usable = [(s, w) for s, w in req["sources"].items() if s in sources_present and w > 0]
            total = sum(w for _, w in usable)
            if total > 0:
                value = F.col(metric_cols[rname])
                num = sum(F.lit(w) * pass_column(rname, value, F.lit(req["threshold"])) for _, w in usable)
                agreement = num / F.lit(total)
            else:
                agreement = null
            req_terms.append(F.lit(req["w"]) * agreement)
            req_total += req["w"]
        score_uc = (sum(req_terms) / F.lit(req_total)) if req_terms and req_total != 0 else null
        uc_terms.append(F.lit(uc["w"]) * score_uc)
        uc_total += uc["w"]
    if not uc_terms or uc_total == 0:
        return null
    return (sum(uc_terms) / F.lit(uc_total)).cast("double")


def slice_metrics(merged: DataFrame, percentile: int = 95) -> list[Column]:
    """The four scoring metrics at one percentile label of a merged summary."""
    cols = []
    for requirement, prefix in S.REQUIREMENT_PREFIX.items():
        name = f"{prefix}_p{percentile}"
        if name not in merged.columns:
            raise ValueError(f"no percentile column {name!r}; available labels are {list(S.LABELS)}")
        cols.append(F.col(name).cast("double").alias(requirement))
    return cols


def score_bands(scored: DataFrame, group_cols: Sequence[str], n_bands: int = 5) -> DataFrame:
    """How many scored groups fall in each equal-width score band, per ``group_cols``.

    Scores in [0, 1] are cut into ``n_bands`` bands ``[low, high)``; the last
    band also holds 1. Groups without a score (a null score) form a row of
    their own with null band bounds. Output: ``group_cols``, ``band_low``,
    ``band_high``, ``groups`` and ``tests`` (their summed download tests),
    one row per non-empty band. A partial aggregation per task keeps the
    shuffle at one row per band, group and task.
    """
    # ``least`` skips nulls, so a missing score is kept null explicitly.
    band = F.when(F.col("score").isNotNull(), F.least(F.floor(F.col("score") * n_bands), F.lit(n_bands - 1)))
    banded = scored.select(*group_cols, band.alias("_band"), "sample_count_down")
    agg = banded.groupBy(*group_cols, "_band").agg(F.count(F.lit(1)).alias("groups"),
                                                   F.sum("sample_count_down").alias("tests"))
    return agg.select(*group_cols, (F.col("_band") / n_bands).alias("band_low"),
                      ((F.col("_band") + 1) / n_bands).alias("band_high"), "groups", "tests")
