"""Scoring jobs over monthly summaries and stored rule sets."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from linkgauge import schemas as S
from linkgauge.operators import scoring as SC
from linkgauge.operators.geo import country_enrich
from linkgauge.operators.reshape import percentile_slice
from linkgauge.operators.summarize import summarize_granularities
from linkgauge.plans.context import BASELINE_SCENARIO, Job
from linkgauge.runtime import broadcast_if_small

PERIOD = ["period_start", "period_end"]
COUNTRY = [*PERIOD, "country_code"]


def country_metrics(job: Job, percentile: int = 95) -> DataFrame:
    """Merged country summaries as four metrics at one percentile, with test counts."""
    merged = job.merged("country")
    return merged.select(*COUNTRY, "sample_count_down", "sample_count_up", *SC.slice_metrics(merged, percentile))


def source_union(spark: SparkSession, folder: str) -> DataFrame:
    """Per-source metric vectors of every country and month.

    Only the summarised speed tests carry data, so every row has the
    measurement source; sources without data get no rows (never zeros).
    """
    job = Job(spark, folder)
    vectors = percentile_slice(job.merged("country"), COUNTRY, 95).withColumn("source", F.lit(S.MEASUREMENT_SOURCE))
    return vectors.select(*COUNTRY, "source", *SC.METRIC_COLUMNS)


def _baseline_rules(job: Job) -> DataFrame:
    return broadcast_if_small(SC.scenario_rules(job.rules(), BASELINE_SCENARIO), SC.MAX_RULE_ROWS)


def requirement_pass(spark: SparkSession, folder: str) -> DataFrame:
    """Pass or fail per country, month, use case, requirement and source (baseline rules)."""
    job = Job(spark, folder)
    metrics = percentile_slice(job.merged("country"), COUNTRY, 95)
    passes = SC.requirement_pass(metrics, _baseline_rules(job), COUNTRY, source_col=None)
    return passes.select(*COUNTRY, "use_case", "requirement", "source", "pass")


def requirement_agreement(spark: SparkSession, folder: str) -> DataFrame:
    """Source-weighted share of passing sources per country, month, use case and requirement."""
    job = Job(spark, folder)
    metrics = percentile_slice(job.merged("country"), COUNTRY, 95)
    agreement = SC.requirement_agreement(SC.requirement_pass(metrics, _baseline_rules(job), COUNTRY, None), COUNTRY)
    return agreement.select(*COUNTRY, "use_case", "requirement", "agreement")


def use_case_score(spark: SparkSession, folder: str) -> DataFrame:
    """Requirement-weighted score of each use case per country and month."""
    job = Job(spark, folder)
    rules = _baseline_rules(job)
    metrics = percentile_slice(job.merged("country"), COUNTRY, 95)
    agreement = SC.requirement_agreement(SC.requirement_pass(metrics, rules, COUNTRY, None), COUNTRY)
    return SC.use_case_scores(agreement, rules, COUNTRY).select(*COUNTRY, "use_case", "use_case_score")


def composite_score(spark: SparkSession, folder: str) -> DataFrame:
    """Overall 0-1 score per country and month under the baseline rules.

    The rule set is compiled into one Column, so scoring is a projection of
    the merged summary with no join or shuffle of its own.
    """
    job = Job(spark, folder)
    metrics = country_metrics(job)
    return metrics.select(*COUNTRY, *SC.METRIC_COLUMNS, SC.score_column(job.baseline()).alias("score"))


def country_score_report(spark: SparkSession, folder: str) -> DataFrame:
    """Score, four metrics, country names and test counts per country and month.

    Codes are matched to the country table in upper case; codes it lacks are
    dropped, while a lower-case code stays its own row.
    """
    job = Job(spark, folder)
    scored = country_metrics(job).withColumn("score", SC.score_column(job.baseline()))
    enriched = country_enrich(scored, job.table("country_codes"))
    return enriched.select(*COUNTRY, "alpha_3", "country_name", "sample_count_down", "sample_count_up",
                           *SC.METRIC_COLUMNS, "score")


def custom_rule_score(spark: SparkSession, folder: str) -> DataFrame:
    """Score every country and month under each stored rule set.

    Each rule set becomes one score column; the columns are then stacked into
    rows, so the metrics are read once whatever the number of rule sets. A
    rule set naming an unknown requirement gives null scores and an error.
    """
    job = Job(spark, folder)
    rules = job.rules()
    scenarios = [r["scenario"] for r in rules.select("scenario").distinct().orderBy("scenario").collect()]
    metrics = country_metrics(job)
    entries = []
    for name in scenarios:
        rule_set = SC.RuleSet.from_rules(rules, name)
        if rule_set.unknown_requirements():
            score, error = F.lit(None).cast("double"), F.lit("unknown requirement")
        else:
            score, error = SC.score_column(rule_set), F.lit(None).cast("string")
        entries.append(F.struct(F.lit(name).alias("scenario"), score.alias("score"), error.alias("error")))
    if not entries:
        return metrics.select(F.lit(None).cast("string").alias("scenario"), *COUNTRY,
                              F.lit(None).cast("double").alias("score"),
                              F.lit(None).cast("string").alias("error")).limit(0)
    stacked = metrics.select(*COUNTRY, F.inline(F.array(*entries)))
    return stacked.select("scenario", *COUNTRY, "score", "error")


def latest_overrides(overrides: DataFrame) -> DataFrame:
    """One value per override key; a later row of the table replaces an earlier one."""
    from pyspark.sql import Window
    ordered = overrides.withColumn("_seq", F.monotonically_increasing_id())
    w = Window.partitionBy("scenario", "kind", "use_case", "requirement").orderBy(F.desc("_seq"))
    return ordered.withColumn("_r", F.row_number().over(w)).where("_r = 1").drop("_r", "_seq")


def scenario_score(spark: SparkSession, folder: str) -> DataFrame:
    """What-if scores: baseline rules with per-scenario overridden thresholds and weights.

    Overrides naming unknown use cases or requirements are ignored; source
    weights stay as in the baseline.
    """
    job = Job(spark, folder)
    base = job.baseline()
    overrides = latest_overrides(job.table("rule_overrides")).collect()
    by_scenario: dict[str, tuple[dict, dict, dict]] = {}
    for o in overrides:
        th, rw, uw = by_scenario.setdefault(o["scenario"], ({}, {}, {}))
        if o["kind"] == "threshold":
            th[(o["use_case"], o["requirement"])] = o["value"]
        elif o["kind"] == "requirement_weight":
            rw[(o["use_case"], o["requirement"])] = o["value"]
        elif o["kind"] == "use_case_weight":
            uw[o["use_case"]] = o["value"]
    metrics = country_metrics(job)
    entries = [F.struct(F.lit(name).alias("scenario"), SC.score_column(base.with_overrides(*ov)).alias("score"))
               for name, ov in sorted(by_scenario.items())]
    if not entries:
        return metrics.select(F.lit(None).cast("string").alias("scenario"), *COUNTRY,
                              F.lit(None).cast("double").alias("score")).limit(0)
    return metrics.select(*COUNTRY, F.inline(F.array(*entries))).select("scenario", *COUNTRY, "score")


def rule_table(spark: SparkSession, folder: str) -> DataFrame:
    """Stored rule sets flattened to one row per scenario, use case, requirement and source."""
    return Job(spark, folder).rules()


def rule_errors(spark: SparkSession, folder: str) -> DataFrame:
    """Scenarios whose stored rule set cannot be used, with the reason; they have no rows in the rule table."""
    return Job(spark, folder).rule_errors()


def source_weight_audit(spark: SparkSession, folder: str) -> DataFrame:
    """Requirements whose source weights miss a total of 1 by more than 0.01."""
    rules = Job(spark, folder).rules()
    return (rules.groupBy("scenario", "use_case", "requirement").agg(F.sum("source_weight").alias("total"))
            .withColumn("flagged", F.abs(F.col("total") - 1) > 0.01))


def score_all_levels(spark: SparkSession, folder: str) -> DataFrame:
    """Score of every group of all six granularities and months, in one table.

    Each direction is summarised at all six granularities by one scan and one
    percentile pass (keys outside a granularity are null), and the two
    directions are joined once on month, granularity and keys, null-safely.
    """
    job = Job(spark, folder)
    score = SC.score_column(job.baseline())
    group = [*PERIOD, "granularity", *S.ALL_KEYS]
    down = (summarize_granularities(job.src.measurements("download"), "download")
            .withColumnRenamed("sample_count", "sample_count_down"))
    up = summarize_granularities(job.src.measurements("upload"), "upload")
    up = up.select(*[F.col(c).alias(f"_u_{c}") for c in group],
                   F.col("sample_count").alias("sample_count_up"), *[c for c in up.columns if c.startswith("upload_")])
    merged = down.join(up, [down[c].eqNullSafe(up[f"_u_{c}"]) for c in group], "inner")
    return merged.select(*group, "sample_count_down", "sample_count_up",
                         *SC.slice_metrics(merged, 95)).withColumn("score", score)


def score_distribution(spark: SparkSession, folder: str) -> DataFrame:
    """Per month and granularity, how many groups score in each fifth of [0, 1].

    Tracks how quality spreads across regions, cities and networks, beyond
    the country means: the groups of ``score_all_levels`` counted per score
    band, with the download tests they hold.
    """
    return SC.score_bands(score_all_levels(spark, folder), [*PERIOD, "granularity"])


def network_rank(spark: SparkSession, folder: str, percentile: int = 95) -> DataFrame:
    """Networks of each country and month ranked by score, with their test counts.

    Rank 1 is the best score; groups without a score come last; ties are
    broken by network number, then network name. The window runs over the
    merged per-network summaries (one row per network), so a country's
    partition holds its networks, not its tests.
    """
    job = Job(spark, folder)
    merged = job.merged("country_asn")
    scored = merged.select(*COUNTRY, "asn", "as_name", "sample_count_down", "sample_count_up",
                           *SC.slice_metrics(merged, percentile)).withColumn("score", SC.score_column(job.baseline()))
    order = Window.partitionBy(*COUNTRY).orderBy(F.desc_nulls_last("score"), F.asc_nulls_last("asn"),
                                                 F.asc_nulls_last("as_name"))
    return scored.select(*COUNTRY, F.row_number().over(order).alias("rank"), "asn", "as_name",
                         "sample_count_down", "sample_count_up", "score")


def score_change_drivers(spark: SparkSession, folder: str) -> DataFrame:
    """How much each use case and requirement adds to a country's score change from the month before.

    Only countries with a score in both months appear. A country's shares in a
    month add up to 1, its contributions to the change of its score.
    """
    job = Job(spark, folder)
    metrics = country_metrics(job).withColumn("score", SC.score_column(job.baseline())).where("score is not null")
    rules = _baseline_rules(job)
    agreement = SC.requirement_agreement(SC.requirement_pass(metrics, rules, COUNTRY, None), COUNTRY)
    return change_drivers(agreement, rules)


def change_drivers(agreement: DataFrame, rules: DataFrame) -> DataFrame:
    """Split score changes of adjacent months, given the requirements' ``agreement`` where a score exists, by ``rules``."""
    weights = rules.select("use_case", "use_case_weight", "requirement", "requirement_weight").distinct()
    within = weights.groupBy("use_case").agg(F.first("use_case_weight").alias("_w"), F.sum("requirement_weight").alias("_requirements"))
    overall = within.agg(F.sum("_w").alias("_use_cases"))
    shares = weights.join(within, "use_case").join(broadcast_if_small(overall), F.lit(True)).where(
        (F.col("use_case_weight") != 0) & (F.col("requirement_weight") != 0)).select(
        "use_case", "requirement", (F.col("use_case_weight") / F.col("_use_cases") * F.col("requirement_weight")
                                    / F.col("_requirements")).alias("share"))
    months = Window.partitionBy("country_code", "use_case", "requirement").orderBy("period_start")
    before = agreement.select(*COUNTRY, "use_case", "requirement", "agreement", F.when(
        F.lag("period_end").over(months) == F.col("period_start"), F.lag("agreement").over(months)).alias("previous_agreement"))
    return before.where("previous_agreement is not null").join(broadcast_if_small(shares), ["use_case", "requirement"]).select(
        *COUNTRY, "use_case", "requirement", "share", "previous_agreement", "agreement",
        (F.col("share") * (F.col("agreement") - F.col("previous_agreement"))).alias("contribution"))
