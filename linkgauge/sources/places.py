"""Readers of place files: cities as CSV and region outlines as GeoJSON."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from linkgauge.operators.geo import boundary_feature_rows, gazetteer_load
from linkgauge.schemas import BOUNDARY_FEATURES_SCHEMA

CITY_COLUMNS = ("city", "iso2", "admin_name", "lat", "lng")
OUTLINE_FILES = "*_admin1.geojson"


def read_cities(spark: SparkSession, path: str) -> DataFrame:
    """Rows of a UTF-8 CSV file with the columns ``CITY_COLUMNS`` and a header, in the shape of the ``gazetteer`` table.

    Empty fields are null, and no text stands for null: ``NA`` is Namibia. Quoted text keeps its commas, doubled quotes, line breaks and outer
    blanks. ``ordinal`` rises with the lines. A text with line breaks keeps a file from being split, so one task reads it.
    """
    rows = spark.read.csv(path, schema=", ".join(f"{c} string" for c in CITY_COLUMNS), header=True, multiLine=True,
                          quote='"', escape='"', lineSep="\n", ignoreLeadingWhiteSpace=False, ignoreTrailingWhiteSpace=False)
    number = lambda c: F.col(c).try_cast("double").alias(c)
    return rows.select("city", "iso2", "admin_name", number("lat"), number("lng"), F.monotonically_increasing_id().alias("ordinal"))


def read_outlines(spark: SparkSession, folder: str) -> DataFrame:
    """The feature collections ``{alpha_3}_admin1.geojson`` of a folder, in the shape of the ``boundary_features`` table."""
    files = spark.read.text(folder, wholetext=True, pathGlobFilter=OUTLINE_FILES)
    features = BOUNDARY_FEATURES_SCHEMA["features"].dataType.simpleString()
    return files.select(F.regexp_extract("_metadata.file_name", "^(.*)_admin1", 1).alias("alpha_3"),
                        F.from_json("value", f"features {features}").alias("file")).select("alpha_3", "file.features")


def import_places(spark: SparkSession, cities_file: str, outlines_folder: str) -> DataFrame:
    """Cities (``kind`` city, the last line of a place winning) and region outlines (``kind`` region) in one table."""
    cities = gazetteer_load(read_cities(spark, cities_file)).select(
        F.lit("city").alias("kind"), "country", "region", F.col("city").alias("name"), "lat", "lng", F.lit(None).cast("string").alias("geometry"))
    outlines = boundary_feature_rows(read_outlines(spark, outlines_folder)).select(
        F.lit("region").alias("kind"), F.col("alpha_3").alias("country"), F.col("feature_id").alias("region"), F.col("feature_name").alias("name"),
        F.lit(None).cast("double").alias("lat"), F.lit(None).cast("double").alias("lng"), "geometry")
    return cities.unionByName(outlines)
