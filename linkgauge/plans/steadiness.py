"""Jobs on how far scores can be trusted: trailing years for small cities, sampling error, tests behind a score."""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from linkgauge import schemas as S
from linkgauge.operators import scoring as SC
from linkgauge.operators.filters import complete_rows
from linkgauge.operators.summarize import with_calendar_month
from linkgauge.operators.value_counts import PERIOD, ValueCounts, percentile_rank, values_at_ranks
from linkgauge.plans.context import Job
from linkgauge.plans.scores import COUNTRY, use_case_score
from linkgauge.runtime import scratch_path

METRICS = {m.prefix: m for direction in ("download", "upload") for m in S.direction_metrics(direction)}
REPORT_LABEL = 95
NORMAL_95 = 1.96
"""Standard errors on either side that hold 95 % of a normal distribution."""


def _stored_counts(job: Job, granularity: str) -> ValueCounts:
    """Counts of all tests in the tables, as a first delivery."""
    store = ValueCounts(job.spark, scratch_path(job.spark, "value-counts"), granularity)
    for direction in ("download", "upload"):
        store.add(job.src.measurements(direction), direction, "all tests")
    return store


def _months_in_both(counts: DataFrame, keys: list[str]) -> DataFrame:
    """Groups and months that have tests of both directions."""
    seen = counts.where(F.col("metric").isin("download", "upload")).select("month", *keys, "metric").distinct()
    return seen.groupBy("month", *keys).agg(F.count(F.lit(1)).alias("_directions")).where("_directions = 2").drop("_directions")


def trailing_scores(store: ValueCounts, rules: SC.RuleSet, months: int = 12) -> DataFrame:
    """Score of every group over the ``months`` up to each month in which it has tests of both directions.

    The four metrics are percentiles of all tests of the period, not means of monthly ones.
    """
    counts = store.counts()
    periods = _months_in_both(counts, store.keys).select(
        *store.keys, F.add_months("month", 1 - months).alias("period_start"), F.add_months("month", 1).alias("period_end"))
    found = values_at_ranks(counts, store.keys, periods, {
        requirement: percentile_rank(METRICS[prefix], REPORT_LABEL) for requirement, prefix in S.REQUIREMENT_PREFIX.items()})
    return found.select(*PERIOD, *store.keys, F.col("n_download").alias("sample_count_down"),
                        F.col("n_upload").alias("sample_count_up"), *S.REQUIREMENTS, SC.score_column(rules).alias("score"))


def city_rolling_year_score(spark: SparkSession, folder: str) -> DataFrame:
    """Score of every city over the trailing twelve months, from stored counts that late tests are added to."""
    job = Job(spark, folder)
    return trailing_scores(_stored_counts(job, "city"), job.baseline())


def _bound_rank(metric: S.SummaryMetric, side: int) -> Callable[[Column], Column]:
    """Rank of the lower (-1) or upper (1) 95 % bound of the metric's reported percentile."""
    q = metric.raw_percentile(REPORT_LABEL)

    def rank(n: Column) -> Column:
        middle, width = F.lit(q) * n / 100, F.sqrt(n * F.lit(q / 100) * F.lit(1 - q / 100)) * NORMAL_95
        return F.greatest(F.floor(middle - width), F.lit(1)) if side < 0 else F.least(F.ceil(middle + width), n)
    return rank


def bounded_scores(counts: DataFrame, keys: list[str], rules: SC.RuleSet) -> DataFrame:
    """Monthly score of each group with the 95 % sampling bounds of its metrics and the scores that these lead to.

    The bounds are order statistics: the number of tests below a percentile is binomial, whatever the
    distribution of the values.
    """
    months = _months_in_both(counts, keys).select(*keys, F.col("month").alias("period_start"), F.add_months("month", 1).alias("period_end"))
    ranks = {p: percentile_rank(m, REPORT_LABEL) for p, m in METRICS.items()}
    for p, m in METRICS.items():
        ranks |= {f"{p}_low": (p, _bound_rank(m, -1)), f"{p}_high": (p, _bound_rank(m, 1))}
    found = values_at_ranks(counts, keys, months, ranks)

    def score(higher: str, lower: str) -> Column:
        return SC.score_column(rules, {r: p + (higher if METRICS[p].higher_is_better else lower)
                                       for r, p in S.REQUIREMENT_PREFIX.items()})
    return found.select(*PERIOD, *keys, *(f"{p}_{side}" for p in S.PERCENTILE_PREFIXES for side in ("low", "high")),
                        score("", "").alias("score"), score("_low", "_high").alias("score_low"), score("_high", "_low").alias("score_high"))


def score_error_bounds(spark: SparkSession, folder: str) -> DataFrame:
    """Sampling error of every country's monthly metrics and score, so that real changes are told from noise."""
    job = Job(spark, folder)
    store = _stored_counts(job, "country")
    return bounded_scores(store.counts(), store.keys, job.baseline())


def reach(measurements: DataFrame, direction: str, rules: SC.RuleSet) -> DataFrame:
    """Per country, month and use case: number of tests, and the share that meets all its thresholds for this direction."""
    columns = {r: METRICS[p].column for r, p in S.REQUIREMENT_PREFIX.items() if METRICS[p] in S.direction_metrics(direction)}
    shares = []
    for name, use_case in rules.use_cases.items():
        met = F.lit(True)
        for requirement, column in columns.items():
            if requirement in use_case["reqs"]:
                threshold = F.lit(use_case["reqs"][requirement]["threshold"])
                met = met & (SC.pass_column(requirement, F.col(column), threshold) == 1)
        shares.append((name, F.avg(met.cast("int"))))
    rows = with_calendar_month(complete_rows(measurements, "country", direction)).groupBy(*COUNTRY).agg(
        F.count(F.lit(1)).alias("tests"), F.array(*(F.struct(F.lit(name).alias("use_case"), share.alias("share"))
                                                    for name, share in shares)).alias("shares"))
    return rows.select(*COUNTRY, "tests", F.inline("shares"))


def use_case_reach(spark: SparkSession, folder: str) -> DataFrame:
    """Share of each country's tests that really meet a use case's thresholds, beside the use case's score."""
    job = Job(spark, folder)
    on = [*COUNTRY, "use_case"]
    down, up = (reach(job.src.measurements(d), d, job.baseline()) for d in ("download", "upload"))
    down = down.withColumnsRenamed({"tests": "sample_count_down", "share": "down_share"})
    up = up.withColumnsRenamed({"tests": "sample_count_up", "share": "up_share"})
    return use_case_score(spark, folder).join(down, on).join(up, on).select(
        *on, "sample_count_down", "sample_count_up", "down_share", "up_share", "use_case_score")
