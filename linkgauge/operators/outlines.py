"""Cities inside region outlines, by position alone.

A ray from a city to the east crosses a closed ring an odd number of times if the city lies
inside. Outlines and cities first meet in the cells of a coarse grid; then
each city meets only the edges at its own latitude, so a coast of a million points costs
a city no more than a few of them. Both steps are plain equality joins.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

CELL = 1.0
"""Width of a grid cell in degrees."""
BAND = 0.125
"""Height of a latitude band of edges in degrees."""

_RING = "array<array<double>>"


def _step(value: Column, width: float) -> Column:
    """Number of the cell that holds ``value``; everything far outside the globe shares the outermost ones."""
    return F.floor(F.greatest(F.least(value, F.lit(400.0)), F.lit(-400.0)) / width).cast("int")


def outline_edges(outlines: DataFrame) -> DataFrame:
    """``outline, polygon, ring`` and the end points ``x1, y1, x2, y2`` of every edge of the GeoJSON in ``geometry``.

    Rings are closed whether or not their last position repeats the first. Text that is no Polygon or MultiPolygon has no edges.
    """
    kind, places = (F.get_json_object("geometry", path) for path in ("$.type", "$.coordinates"))
    polygons = F.when(kind == "Polygon", F.array(F.from_json(places, f"array<{_RING}>"))).when(
        kind == "MultiPolygon", F.from_json(places, f"array<array<{_RING}>>"))
    rings = outlines.select("outline", F.posexplode(polygons).alias("polygon", "_rings")).select(
        "outline", "polygon", F.posexplode("_rings").alias("ring", "_points"))
    edge = lambda p, i: F.struct(
        p[0].alias("x1"), p[1].alias("y1"), F.get(F.get("_points", (i + 1) % F.size("_points")), F.lit(0)).alias("x2"),
        F.get(F.get("_points", (i + 1) % F.size("_points")), F.lit(1)).alias("y2"))
    return rings.select("outline", "polygon", "ring", F.inline(F.transform("_points", edge))).dropna()


def places_inside(outlines: DataFrame, places: DataFrame) -> DataFrame:
    """``outline, place``: every place inside each outline, once.

    ``outlines`` holds ``outline`` (an id) and ``geometry``, ``places`` holds ``place`` (an id), ``lng`` and ``lat``. A place is
    inside if it lies in any polygon and in none of its holes; one on an edge is inside.
    """
    edges = outline_edges(outlines)
    boxes = edges.groupBy("outline", "polygon").agg(
        F.min(F.least("x1", "x2")).alias("west"), F.max(F.greatest("x1", "x2")).alias("east"),
        F.min(F.least("y1", "y2")).alias("south"), F.max(F.greatest("y1", "y2")).alias("north"))
    cells = boxes.withColumn("column", F.explode(F.sequence(_step(F.col("west"), CELL), _step(F.col("east"), CELL)))).withColumn(
        "row", F.explode(F.sequence(_step(F.col("south"), CELL), _step(F.col("north"), CELL))))
    near = places.select("place", "lng", "lat", _step(F.col("lng"), CELL).alias("column"), _step(F.col("lat"), CELL).alias("row")).join(
        cells, ["column", "row"]).where("lng between west and east and lat between south and north").select(
        "outline", "polygon", "place", "lng", "lat", _step(F.col("lat"), BAND).alias("band"))
    banded = edges.withColumn("band", F.explode(F.sequence(
        _step(F.least("y1", "y2"), BAND), _step(F.greatest("y1", "y2"), BAND))))

    side = F.expr("(x2 - x1) * (lat - y1) - (lng - x1) * (y2 - y1)")  # 0 on the edge's line, above 0 left of it
    touches = (side == 0) & F.expr("lng between least(x1, x2) and greatest(x1, x2) and lat between least(y1, y2) and greatest(y1, y2)")
    crosses = F.expr("(y1 <= lat) <> (y2 <= lat)") & ((side > 0) == F.expr("y2 > y1"))
    rings = near.join(banded, ["outline", "polygon", "band"]).groupBy("outline", "polygon", "place", "ring").agg(
        F.bool_or(touches).alias("on_edge"), (F.count_if(crosses) % 2 == 1).alias("within"))
    in_border = (F.col("ring") == 0) & (F.col("within") | F.col("on_edge"))
    in_hole = (F.col("ring") > 0) & F.col("within") & ~F.col("on_edge")
    return rings.groupBy("outline", "polygon", "place").agg(F.bool_or(in_border).alias("_in"), F.bool_or(in_hole).alias("_out")).where(
        "_in and not _out").select("outline", "place").distinct()


def match_by_position(features: DataFrame, cities: DataFrame) -> DataFrame:
    """Each outline of ``features`` with the ``country`` and ``region`` that most ``cities`` inside it share.

    Adds ``city_count``, ``country``, ``region`` and ``region_city_count``. Ties go to the smallest country, then region.
    Outlines without a city, or without a readable polygon, keep zero counts.
    """
    features = features.withColumn("outline", F.sha2("geometry", 256))
    outlines = features.where("geometry is not null").groupBy("outline").agg(F.first("geometry").alias("geometry"))
    places = cities.select(F.struct("country", "region", "city").alias("place"), "lng", "lat")
    shares = places_inside(outlines, places).groupBy("outline", "place.country", "place.region").agg(
        F.count(F.lit(1)).alias("region_city_count"))
    order = Window.partitionBy("outline").orderBy(F.desc("region_city_count"), "country", "region")
    best = (shares.withColumn("_place", F.row_number().over(order))
            .withColumn("city_count", F.sum("region_city_count").over(Window.partitionBy("outline"))).where("_place = 1").drop("_place"))
    return features.join(best, "outline", "left").drop("outline").fillna(0, ["city_count", "region_city_count"])
