"""Geographic jobs: name matching, gazetteer, outlines, roll-ups and drill-downs."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from linkgauge import schemas as S
from linkgauge.functions.names import normalized
from linkgauge.operators import geo as G
from linkgauge.operators import scoring as SC
from linkgauge.operators.outlines import match_by_position
from linkgauge.operators.sketches import merged_percentiles, monthly_sketches
from linkgauge.operators.summarize import merge_directions
from linkgauge.plans.context import Job
from linkgauge.runtime import materialize
from linkgauge.sources.tables import TableSource

PERIOD = ["period_start", "period_end"]
REPORT_MONTH = dt.date(2025, 3, 1)
CITY = list(S.GRANULARITY_KEYS["city"])


def normalize_place_names(spark: SparkSession, folder: str) -> DataFrame:
    """Matching form of every distinct region and city name in the tests and the gazetteer."""
    job = Job(spark, folder)
    names = None
    for direction in S.DIRECTIONS:
        raw = job.src.raw_tests(direction)
        for field in ("client.Geo.Subdivision1Name", "client.Geo.city"):
            part = raw.select(F.col(field).alias("raw"))
            names = part if names is None else names.unionByName(part)
    gaz = job.table("gazetteer")
    names = names.unionByName(gaz.select(F.col("admin_name").alias("raw"))).unionByName(
        gaz.select(F.col("city").alias("raw")))
    distinct = names.where(F.col("raw").isNotNull()).distinct()
    return distinct.select("raw", normalized("raw").alias("normalized"))


def gazetteer_load(spark: SparkSession, folder: str) -> DataFrame:
    """The city gazetteer cleaned to one coordinate per key (last duplicate wins)."""
    return G.gazetteer_load(Job(spark, folder).table("gazetteer"))


def boundary_feature_rows(spark: SparkSession, folder: str) -> DataFrame:
    """One row per region outline with resolved id and name."""
    return G.boundary_feature_rows(Job(spark, folder).table("boundary_features"))


def country_enrich(spark: SparkSession, folder: str) -> DataFrame:
    """Country download summaries with alpha-3 code and country name."""
    job = Job(spark, folder)
    enriched = G.country_enrich(job.summary("download", "country"), job.table("country_codes"))
    return enriched.select(*PERIOD, "country_code", "alpha_3", "country_name", "sample_count")


def subdivision_rollup(spark: SparkSession, folder: str) -> DataFrame:
    """Merged city summaries rolled up to regions per month."""
    return G.subdivision_rollup(Job(spark, folder).merged("city"))


def subdivision_rollup_unpaired(spark: SparkSession, folder: str) -> DataFrame:
    """Each direction's city summaries rolled up to regions separately, then paired."""
    job = Job(spark, folder)
    return G.subdivision_rollup_unpaired(job.summary("download", "city"), job.summary("upload", "city"))


def _month_cities(job: Job, start: dt.date) -> DataFrame:
    return job.merged_month("city", start).drop(*PERIOD)


def city_geocode(spark: SparkSession, folder: str, start: dt.date = REPORT_MONTH) -> DataFrame:
    """Coordinates for the cities of one month's download city summary."""
    job = Job(spark, folder)
    cities = job.month("download", "city", start).select(*CITY)
    return G.city_geocode(cities, G.gazetteer_load(job.table("gazetteer"))).select(*CITY, "lat", "lng")


def city_drilldown(spark: SparkSession, folder: str, country: str = "US", region_code: str | None = None,
                   start: dt.date = REPORT_MONTH) -> DataFrame:
    """Merged city metrics of one country (optionally one region) with display labels."""
    return G.city_drilldown(_month_cities(Job(spark, folder), start), country, region_code)


def city_drilldown_top_region(spark: SparkSession, folder: str, country: str = "US",
                              start: dt.date = REPORT_MONTH) -> DataFrame:
    """The drill-down restricted to the country's region with the most download tests."""
    job = Job(spark, folder)
    cities = _month_cities(job, start)
    top = (cities.where(F.col("country_code") == F.lit(country))
           .groupBy(G.bare_region_code(F.col("subdivision1_iso_code")).alias("code"))
           .agg(F.sum("sample_count_down").alias("n")).orderBy(F.desc("n"), "code").limit(1).collect())
    return G.city_drilldown(cities, country, top[0]["code"] if top else None)


def entity_directory(spark: SparkSession, folder: str, start: dt.date = REPORT_MONTH) -> DataFrame:
    """Countries, regions and cities with data in one month."""
    job = Job(spark, folder)
    return G.entity_directory(_month_cities(job, start), job.table("country_codes"))


def city_extent(spark: SparkSession, folder: str, start: dt.date = REPORT_MONTH) -> DataFrame:
    """Mean position and spread of each region's geocoded cities."""
    return G.city_extent(city_geocode(spark, folder, start))


def subdivision_scores(spark: SparkSession, folder: str) -> DataFrame:
    """Score, city count and test counts per region and month from the city roll-up."""
    job = Job(spark, folder)
    rolled = G.subdivision_rollup(job.merged("city"))
    score = SC.score_column(job.baseline(), {r: f"{p}_p95" for r, p in S.REQUIREMENT_PREFIX.items()})
    return rolled.select(*PERIOD, "country_code", "subdivision_code", "city_count", "sample_count_down",
                         "sample_count_up", score.alias("score"))


def city_scores(spark: SparkSession, folder: str, start: dt.date = REPORT_MONTH) -> DataFrame:
    """Score and download test count of every geocoded city in one month."""
    job = Job(spark, folder)
    cities = _month_cities(job, start)
    coords = G.city_geocode(cities.select(*CITY), G.gazetteer_load(job.table("gazetteer")))
    scored = cities.join(coords, CITY, "inner")
    score = SC.score_column(job.baseline(), {r: f"{p}_p95" for r, p in S.REQUIREMENT_PREFIX.items()})
    return scored.select(*CITY, "lat", "lng", "sample_count_down", score.alias("score"))


def boundary_match(spark: SparkSession, folder: str, start: dt.date = REPORT_MONTH) -> DataFrame:
    """Region outlines with the scored region summary each depicts, for one month.

    Unmatched outlines stay, with null region fields and score.
    """
    job = Job(spark, folder)
    rolled = G.subdivision_rollup(job.merged_month("city", start))
    score = SC.score_column(job.baseline(), {r: f"{p}_p95" for r, p in S.REQUIREMENT_PREFIX.items()})
    regions = rolled.select("country_code", "subdivision1_iso_code", "subdivision_code", "subdivision1_name",
                            "city_count", "sample_count_down", "sample_count_up", score.alias("score"))
    features = G.boundary_feature_rows(job.table("boundary_features"))
    return G.boundary_match(features, regions, job.table("country_codes"))


def region_percentiles_merged(spark: SparkSession, folder: str) -> DataFrame:
    """Percentiles of all tests of each region and month, merged from stored sketches of its cities.

    Where the roll-ups average the cities' percentiles, these are close to the region's true ones. The
    groups and test counts are those of ``subdivision_rollup_unpaired``.
    """
    src, region = TableSource(spark, folder), [*PERIOD, "country_code", "subdivision1_iso_code"]
    down, up = (merged_percentiles(
        materialize(monthly_sketches(src.measurements(d), d, "city"), "city-sketches").where("subdivision1_iso_code != ''"), d, region)
        for d in ("download", "upload"))
    code = G.subdivision_code(F.col("country_code"), F.col("subdivision1_iso_code"))
    return merge_directions(down, up, region[2:]).select(
        *region, code.alias("subdivision_code"), "sample_count_down", "sample_count_up", *S.percentile_columns())


def boundary_match_by_position(spark: SparkSession, folder: str) -> DataFrame:
    """Each region outline with the region whose cities lie inside it, for outlines that no code or name matches."""
    job = Job(spark, folder)
    matched = match_by_position(G.boundary_feature_rows(job.table("boundary_features")), G.gazetteer_load(job.table("gazetteer")))
    return matched.select("alpha_3", "feature_index", "feature_id", "city_count", "country", "region", "region_city_count")
