"""Cities inside outlines, against a scan of all edges, and place files with difficult texts."""

from __future__ import annotations

import json
import random

from linkgauge.operators.outlines import match_by_position, places_inside
from linkgauge.sources.places import import_places


def inside(polygons, x, y) -> bool:
    """Brute force: even-odd rule over all edges of every ring; edges belong to the polygon."""
    def ring_state(ring):
        odd = False
        for (x1, y1), (x2, y2) in zip(ring, ring[1:] + ring[:1]):
            side = (x2 - x1) * (y - y1) - (x - x1) * (y2 - y1)
            if side == 0 and min(x1, x2) <= x <= max(x1, x2) and min(y1, y2) <= y <= max(y1, y2):
                return "edge"
            if (y1 <= y) != (y2 <= y) and x < x1 + (y - y1) * (x2 - x1) / (y2 - y1):
                odd = not odd
        return odd
    for border, *holes in polygons:
        if ring_state(border) and not any(ring_state(h) is True for h in holes):
            return True
    return False


def test_points_in_any_polygon(spark):
    draw = random.Random(2)
    star = [[draw.choice([0.5, 3, 6]) * dx + 10, draw.choice([0.5, 3, 6]) * dy - 20] for dx, dy in
            ((1, 0), (1, 1), (0, 1), (-1, 1), (-1, 0), (-1, -1), (0, -1), (1, -1))]
    square = lambda a, b: [[a, a], [b, a], [b, b], [a, b], [a, a]]
    shapes = {"star": [[star]], "turned": [[star[3:][::-1] + star[:3][::-1]]], "holed": [[square(0, 8), square(2, 4), square(5, 6)]],
              "two": [[square(0, 3)], [square(2, 5), square(3, 4)]], "far": [[square(-5_000, 5_000)]]}
    outlines = [(k, json.dumps({"type": "Polygon", "coordinates": v[0]} if len(v) == 1 else {"type": "MultiPolygon", "coordinates": v}))
                for k, v in shapes.items()]
    odd = [("null", None), ("text", "none"), ("point", '{"type": "Point", "coordinates": [1, 2]}'), ("empty", '{"type": "Polygon", "coordinates": []}')]
    points = [(float(x) / 2, float(y) / 2) for x in range(-2, 20) for y in range(-2, 20)]
    points += [(draw.uniform(2, 18), draw.uniform(-28, -12)) for _ in range(300)]
    places = spark.createDataFrame([(k, *p) for k, p in enumerate(points)], "place long, lng double, lat double")
    got = places_inside(spark.createDataFrame(outlines + odd, "outline string, geometry string"), places).collect()
    assert {tuple(r) for r in got} == {(k, n) for k, v in shapes.items() for n, p in enumerate(points) if inside(v, *p)}
    assert len(got) == len(set(got))


def test_most_cities_decide_and_ties_go_to_the_first_name(spark):
    box = '{"type": "Polygon", "coordinates": [[[0, 0], [4, 0], [4, 4], [0, 4]]]}'
    features = spark.createDataFrame([(1, box), (2, box), (3, None)], "n int, geometry string")
    cities = [("B", "r", "c1", 1.0, 1.0), ("A", "s", "c1", 2.0, 2.0), ("A", "r", "c2", 4.0, 4.0), ("A", "r", "c3", 5.0, 1.0)]
    schema = "country string, region string, city string, lat double, lng double"
    row = lambda df: {r.n: (r.city_count, r.country, r.region, r.region_city_count) for r in df.collect()}
    assert row(match_by_position(features, spark.createDataFrame(cities, schema))) == {
        1: (3, "A", "r", 1), 2: (3, "A", "r", 1), 3: (0, None, None, 0)}
    more = spark.createDataFrame(cities + [("B", "r", "c9", 3.0, 1.0)], schema)
    assert row(match_by_position(features, more))[1] == (4, "B", "r", 2)


def test_texts_of_place_files_survive(spark, tmp_path):
    """City and region names made up to be hard to read: separators, quotes, line breaks, blanks and NA."""
    (tmp_path / "cities.csv").write_bytes(
        'city,iso2,admin_name,lat,lng\nwindhoek,NA,khomas,-22.5,17.1\n" a, ""b""\nc ",NA,,1,2\n,NA,x,1,2\nwindhoek,na,Khomas,-22.6,17.0\n'
        'älv,SE,"",3,x\n'.encode())
    outline = {"type": "Polygon", "coordinates": [[[0, 0], [1, 0.5], [1, 1]]]}
    features = [{"type": "Feature", "properties": {"iso_3166_2": "NA-KH", "name": 'Kho"mas,\n'}, "geometry": outline},
                {"type": "Feature", "properties": {"NAME_1": "Ñ"}, "geometry": None}]
    (tmp_path / "NAM_admin1.geojson").write_text(json.dumps({"type": "FeatureCollection", "features": features}), encoding="utf-8")
    rows = import_places(spark, str(tmp_path / "cities.csv"), str(tmp_path)).collect()
    assert {tuple(r[1:6]) for r in rows if r.kind == "city"} == {("NA", "khomas", "windhoek", -22.6, 17.0), ("NA", "", ' a, "b"\nc ', 1.0, 2.0)}
    regions = {r.region: (r.country, r.name, r.geometry and json.loads(r.geometry)) for r in rows if r.kind == "region"}
    assert regions == {"NA-KH": ("NAM", 'Kho"mas,\n', outline), "feature_1": ("NAM", "Ñ", None)}
