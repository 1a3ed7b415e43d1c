"""Lookups of single places and networks in the monthly summaries of every granularity."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, Row, SparkSession
from pyspark.sql import functions as F

from linkgauge import schemas as S
from linkgauge.operators.summarize import summarize_granularities
from linkgauge.plans.context import Job

PERIOD = ["period_start", "period_end"]
ENTITY = ["country_code", "subdivision1_name", "city", "asn"]
"""What names an entity; region codes and network names are not part of a request."""


def entity_lookup_all_levels(spark: SparkSession, folder: str, percentile: int = 95) -> DataFrame:
    """Metric vector of every country, region, city and network in every month, at all six granularities.

    ``status`` is 'found' if exactly one summary row of each direction has these
    values, 'ambiguous' if a direction has several (a network number with two names, a region
    name with two codes), else 'missing'. Only found entities have metrics.
    """
    job = Job(spark, folder)
    return match_entities(*(summarize_granularities(job.src.measurements(d), d) for d in S.DIRECTIONS), percentile)


def match_entities(down: DataFrame, up: DataFrame, percentile: int = 95) -> DataFrame:
    """Entities of the summaries ``down`` and ``up`` (of several granularities) with their number of rows in each."""
    request, columns = [*PERIOD, "granularity", *ENTITY], {p: f"{p}_p{percentile}" for p in S.PERCENTILE_PREFIXES}

    def side(df: DataFrame, direction: str) -> DataFrame:
        own = [m.prefix for m in S.direction_metrics(direction)]
        return df.select(*request, *(F.lit(int(direction == d)).alias(f"is_{d}") for d in S.DIRECTIONS),
                         *((F.col(c) if p in own else F.lit(None).cast("double")).alias(p) for p, c in columns.items()))

    # Grouping treats null keys as equal, so granularities that lack a key need no join of their own.
    found = side(down, "download").union(side(up, "upload")).groupBy(*request).agg(
        F.sum("is_download").alias("match_down"), F.sum("is_upload").alias("match_up"), *(F.max(p).alias(p) for p in columns))
    status = (F.when(F.greatest("match_down", "match_up") > 1, "ambiguous")
              .when(F.least("match_down", "match_up") == 0, "missing").otherwise("found"))
    return found.withColumn("status", status).select(
        *request, "match_down", "match_up", "status",
        *(F.when(F.col("status") == "found", F.col(p)).alias(name) for name, p in S.REQUIREMENT_PREFIX.items()))


def lookup_entity(entities: DataFrame, granularity: str, period_start: dt.date, **entity: str | int) -> Row:
    """The row of one entity in the result of ``match_entities``, named by every key that its granularity has.

    An entity that is missing or ambiguous is a ``LookupError``.
    """
    needed = [k for k in ENTITY if k in S.check_granularity(granularity)]
    if sorted(entity) != sorted(needed):
        raise ValueError(f"{granularity} is looked up by {', '.join(needed)}")
    wanted = (F.col("granularity") == granularity) & (F.col("period_start") == F.lit(period_start))
    for key, value in entity.items():
        wanted &= F.col(key) == F.lit(value)
    row = entities.where(wanted).first()
    if row is None or row["status"] != "found":
        raise LookupError(f"{granularity} {entity} in {period_start}: {row['status'] if row else 'missing'}")
    return row
