"""Geographic dimensions: countries, gazetteer, region outlines and roll-ups."""

from __future__ import annotations

from typing import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from linkgauge import schemas as S
from linkgauge.functions.names import with_normalized
from linkgauge.runtime import broadcast_if_small

PERIOD = ["period_start", "period_end"]


def country_enrich(df: DataFrame, country_codes: DataFrame, how: str = "inner") -> DataFrame:
    """Attach ``alpha_3`` and ``country_name`` by upper-cased alpha-2 code.

    With the default inner join, codes missing from the country table are
    dropped; a lower-case code matches like its upper-case form but stays its
    own row. The country table is broadcast after a size check.
    """
    countries = country_codes.select(F.col("alpha_2").alias("_a2"), "alpha_3", F.col("name").alias("country_name"))
    countries = broadcast_if_small(countries)
    return df.join(countries, F.upper(F.col("country_code")) == F.col("_a2"), how).drop("_a2")


def gazetteer_load(gazetteer: DataFrame) -> DataFrame:
    """One coordinate per (upper country, lower region, lower city) key; the last row wins.

    Rows lacking a city, country or coordinate are dropped; a null region
    becomes ''. ``last_ordinal`` is the winning row's ordinal,
    ``first_ordinal`` the key's smallest one.
    """
    clean = gazetteer.where(F.col("city").isNotNull() & F.col("iso2").isNotNull()
                            & F.col("lat").isNotNull() & F.col("lng").isNotNull())
    keyed = clean.select(F.upper("iso2").alias("country"), F.lower(F.coalesce("admin_name", F.lit(""))).alias("region"),
                         F.lower("city").alias("city"), "lat", "lng", "ordinal")
    return keyed.groupBy("country", "region", "city").agg(
        F.max_by(F.struct("lat", "lng"), "ordinal").alias("_pos"),
        F.min("ordinal").alias("first_ordinal"), F.max("ordinal").alias("last_ordinal"),
    ).select("country", "region", "city", "_pos.lat", "_pos.lng", "first_ordinal", "last_ordinal")


def boundary_feature_rows(boundaries: DataFrame) -> DataFrame:
    """One row per region outline with its resolved id and name, in list order."""
    rows = boundaries.select("alpha_3", F.posexplode("features").alias("feature_index", "f"))
    iso = F.col("f.properties.iso_3166_2")
    name = F.col("f.properties.name")
    present = lambda c: c.isNotNull() & (c != "")
    return rows.select(
        "alpha_3", F.col("feature_index").cast("int"),
        F.when(present(iso), iso).otherwise(F.concat(F.lit("feature_"), F.col("feature_index").cast("string")))
        .alias("feature_id"),
        F.when(present(name), name).otherwise(F.col("f.properties.NAME_1")).alias("feature_name"),
        iso.alias("iso_3166_2"), F.col("f.properties.region_cod").alias("region_cod"),
        F.col("f.geometry").alias("geometry"))


def subdivision_code(country: Column, iso: Column) -> Column:
    """``CC-XX`` form of a region code (unchanged when it already has a hyphen)."""
    return F.when(iso.contains("-"), iso).otherwise(F.concat(country, F.lit("-"), iso))


def bare_region_code(iso: Column) -> Column:
    """The part of a region code after its last hyphen."""
    return F.substring_index(iso, "-", -1)


def _weighted(prefixes: Sequence[str], weight: str) -> list[Column]:
    return [F.try_divide(F.sum(F.col(c) * F.col(weight)), F.sum(weight)).alias(c)
            for p in prefixes for c in (f"{p}_p{n}" for n in S.LABELS)]


def subdivision_rollup(merged_city: DataFrame) -> DataFrame:
    """Merged city summaries rolled up to regions (join first, then aggregate).

    Percentiles become test-weighted means over cities: upload by upload
    counts, the others by download counts. Rows with an empty region code are
    skipped. Percentiles do not compose, so this is a display approximation,
    not a regional percentile.
    """
    rows = merged_city.where(F.col("subdivision1_iso_code") != "")
    out = rows.groupBy(*PERIOD, "country_code", "subdivision1_iso_code").agg(
        F.min("subdivision1_name").alias("subdivision1_name"),
        F.count(F.lit(1)).alias("city_count"),
        F.sum("sample_count_down").alias("sample_count_down"), F.sum("sample_count_up").alias("sample_count_up"),
        *_weighted(["download"], "sample_count_down"), *_weighted(["upload"], "sample_count_up"),
        *_weighted(["latency", "loss"], "sample_count_down"))
    return out.select(*PERIOD, "country_code", "subdivision1_iso_code",
                      subdivision_code(F.col("country_code"), F.col("subdivision1_iso_code")).alias("subdivision_code"),
                      "subdivision1_name", "city_count", "sample_count_down", "sample_count_up",
                      *S.percentile_columns())


def subdivision_rollup_unpaired(down_city: DataFrame, up_city: DataFrame) -> DataFrame:
    """Roll each direction's city summaries up to regions, then pair them.

    Cities seen in only one direction still count on their side; a region
    whose test total is zero on either side is dropped.
    """
    keys = [*PERIOD, "country_code", "subdivision1_iso_code"]
    d = down_city.where(F.col("subdivision1_iso_code") != "").groupBy(*keys).agg(
        F.sum("sample_count").alias("sample_count_down"), *_weighted(["download", "latency", "loss"], "sample_count"))
    u = up_city.where(F.col("subdivision1_iso_code") != "").groupBy(*keys).agg(
        F.sum("sample_count").alias("sample_count_up"), *_weighted(["upload"], "sample_count"))
    joined = d.join(u, keys, "inner").where((F.col("sample_count_down") != 0) & (F.col("sample_count_up") != 0))
    return joined.select(*keys, subdivision_code(F.col("country_code"), F.col("subdivision1_iso_code"))
                         .alias("subdivision_code"), "sample_count_down", "sample_count_up", *S.percentile_columns())


def city_geocode(cities: DataFrame, gazetteer_clean: DataFrame) -> DataFrame:
    """Coordinates for city rows by country and normalised region and city names.

    Among gazetteer keys with the same normalised names the smallest
    ``first_ordinal`` wins; cities without a match are dropped (there is no
    country-only fallback). The gazetteer is reduced to one row per
    normalised key before a size-checked broadcast join.
    """
    gaz = with_normalized(with_normalized(gazetteer_clean, "region", "_nregion"), "city", "_ncity")
    gaz = gaz.groupBy("country", "_nregion", "_ncity").agg(
        F.min_by(F.struct("lat", "lng"), "first_ordinal").alias("_pos"))
    gaz = broadcast_if_small(gaz)
    c = with_normalized(with_normalized(cities, "subdivision1_name", "_nregion"), "city", "_ncity")
    c = c.withColumn("country", F.upper("country_code"))
    joined = c.join(gaz, ["country", "_nregion", "_ncity"], "inner")
    return joined.drop("country", "_nregion", "_ncity").withColumn("lat", F.col("_pos.lat")) \
        .withColumn("lng", F.col("_pos.lng")).drop("_pos")


def city_drilldown(merged_city: DataFrame, country: str, region_code: str | None = None,
                   percentile: int = 95) -> DataFrame:
    """Merged city metrics of one country, optionally one region, with a label.

    ``region_code`` may be qualified (``US-CA``) or bare (``CA``); it is
    compared by the part after the last hyphen. The label is ``City (CA)``,
    or the city alone when the code is empty.
    """
    rows = merged_city.where(F.col("country_code") == F.lit(country))
    bare = bare_region_code(F.col("subdivision1_iso_code"))
    if region_code is not None:
        rows = rows.where(bare == F.lit(region_code.rsplit("-", 1)[-1]))
    label = F.when(bare == "", F.col("city")).otherwise(F.concat(F.col("city"), F.lit(" ("), bare, F.lit(")")))
    from linkgauge.operators.scoring import slice_metrics
    return rows.select(*S.GRANULARITY_KEYS["city"], label.alias("label"), "sample_count_down", "sample_count_up",
                       *slice_metrics(merged_city, percentile))


def entity_directory(merged_city: DataFrame, country_codes: DataFrame) -> DataFrame:
    """Countries, regions and cities with data, for navigation lists."""
    countries = country_enrich(merged_city.select("country_code").distinct(), country_codes).select(
        F.lit("country").alias("level"), "country_code", F.lit(None).cast("string").alias("subdivision1_iso_code"),
        F.lit(None).cast("string").alias("city"), F.col("country_name").alias("name"))
    regions = merged_city.groupBy("country_code", "subdivision1_iso_code").agg(
        F.min("subdivision1_name").alias("name")).select(
        F.lit("subdivision").alias("level"), "country_code", "subdivision1_iso_code",
        F.lit(None).cast("string").alias("city"), "name")
    cities = merged_city.select("country_code", "subdivision1_iso_code", "city").distinct().select(
        F.lit("city").alias("level"), "country_code", "subdivision1_iso_code", "city", F.col("city").alias("name"))
    return countries.unionByName(regions).unionByName(cities)


def city_extent(geocoded: DataFrame) -> DataFrame:
    """Mean position and spread of each region's geocoded cities (spread 1 for one city)."""
    agg = geocoded.groupBy("country_code", "subdivision1_iso_code").agg(
        F.count(F.lit(1)).alias("city_count"), F.avg("lat").alias("mean_lat"), F.avg("lng").alias("mean_lng"),
        F.greatest(F.max("lat") - F.min("lat"), F.max("lng") - F.min("lng")).alias("_spread"))
    return agg.select("country_code", "subdivision1_iso_code", "city_count", "mean_lat", "mean_lng",
                      F.when(F.col("city_count") == 1, F.lit(1.0)).otherwise(F.col("_spread")).alias("spread"))


def boundary_match(features: DataFrame, regions: DataFrame, country_codes: DataFrame) -> DataFrame:
    """Attach each region outline to the region row it depicts.

    ``features`` comes from :func:`boundary_feature_rows`; ``regions`` has
    ``country_code, subdivision1_iso_code, subdivision_code,
    subdivision1_name`` and any payload columns. A feature matches by its
    ISO code (``CC-XX``), else its region code (``CC-XX`` or ``XX``) against
    the region's, else its trimmed lower-case name. Among regions that share
    a key, the one with the most download tests (if ``regions`` counts
    them) wins, then the greatest row. Three equi-joins replace one OR join,
    which would multiply rows; unmatched outlines stay with null payload.
    """
    a3 = broadcast_if_small(country_codes.select(F.col("alpha_2").alias("country_code"), "alpha_3"))
    reg = regions.join(a3, F.upper(regions["country_code"]) == a3["country_code"]).drop(a3["country_code"])
    payload = [c for c in regions.columns]
    tests = F.col("sample_count_down") if "sample_count_down" in payload else F.lit(0)
    reg = reg.withColumn("_region", F.struct(*payload)).withColumn("_rank", F.struct(tests, "_region"))

    by_iso = reg.select("alpha_3", F.col("subdivision_code").alias("_k"), "_region", "_rank")
    by_iso = by_iso.groupBy("alpha_3", "_k").agg(F.max_by("_region", "_rank").alias("_m_iso"))
    by_code = reg.select("alpha_3", bare_region_code(F.col("subdivision1_iso_code")).alias("_k"), "_region", "_rank")
    by_code = by_code.groupBy("alpha_3", "_k").agg(F.max_by("_region", "_rank").alias("_m_code"))
    by_name = reg.select("alpha_3", F.lower(F.trim("subdivision1_name")).alias("_k"), "_region", "_rank")
    by_name = by_name.groupBy("alpha_3", "_k").agg(F.max_by("_region", "_rank").alias("_m_name"))

    present = lambda c: F.when(c.isNotNull() & (c != ""), c)
    f = features.select("*", present(F.col("iso_3166_2")).alias("_ki"), bare_region_code(present(F.col("region_cod"))).alias("_kc"),
                        F.lower(F.trim("feature_name")).alias("_kn"))
    f = (f.join(by_iso.withColumnRenamed("_k", "_ki"), ["alpha_3", "_ki"], "left")
         .join(by_code.withColumnRenamed("_k", "_kc"), ["alpha_3", "_kc"], "left")
         .join(by_name.withColumnRenamed("_k", "_kn"), ["alpha_3", "_kn"], "left"))
    matched_by = (F.when(F.col("_m_iso").isNotNull(), F.lit("iso_3166_2"))
                  .when(F.col("_m_code").isNotNull(), F.lit("region_cod"))
                  .when(F.col("_m_name").isNotNull(), F.lit("name")))
    region = F.coalesce("_m_iso", "_m_code", "_m_name")
    out = f.select("alpha_3", "feature_index", "feature_id", "feature_name", matched_by.alias("matched_by"),
                   region.alias("_r"))
    return out.select("alpha_3", "feature_index", "feature_id", "feature_name", "matched_by",
                      *[F.col(f"_r.{c}").alias(c) for c in payload])
