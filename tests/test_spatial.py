"""Spatial jobs against a brute-force even-odd test written with numpy."""

import json
import os

import numpy as np
import pandas as pd
import pytest

from blotter.plans import prepared, spatial_reports
from blotter.sources.geojson import parse_area_shapes
from blotter.operators.spatial import flag_points_in_areas
from tests.conftest import spark_frame
from tests.lake import crime, make_lake


def _in_ring(ring, x, y):
    ring = np.asarray(ring, dtype=float)
    inside = np.zeros(len(x), dtype=bool)
    for (xi, yi), (xj, yj) in zip(ring[:-1], ring[1:]):
        straddles = (yi > y) != (yj > y)
        with np.errstate(divide="ignore", invalid="ignore"):
            cross = x < (xj - xi) * (y - yi) / (yj - yi) + xi
        inside ^= straddles & cross
    return inside


def brute_force_flags(points: pd.DataFrame, shapes: pd.DataFrame) -> np.ndarray:
    x, y = points.longitude.to_numpy(float), points.latitude.to_numpy(float)
    hit = np.zeros(len(points), dtype=bool)
    for s in shapes.itertuples():
        if s.coordinates_json is None or s.geometry_type not in ("Polygon", "MultiPolygon"):
            continue
        coords = json.loads(s.coordinates_json)
        for poly in ([coords] if s.geometry_type == "Polygon" else coords):
            inside = _in_ring(poly[0], x, y)
            for hole in poly[1:]:
                inside &= ~_in_ring(hole, x, y)
            hit |= inside
    return hit


@pytest.mark.parametrize("folder", ["sf001", "odd"])
def test_area_flags_match_brute_force(spark, request, folder):
    base = request.getfixturevalue(folder)
    crimes = spark_frame(prepared.crimes(spark, base).select("id", "district", "longitude", "latitude"))
    shapes = pd.read_parquet(os.path.join(base, "area_shapes.parquet"))
    expected = dict(zip(crimes.id, brute_force_flags(crimes, shapes)))
    joined = spark_frame(spatial_reports.disadvantaged_area_join(spark, base))
    assert len(joined) == prepared.enriched(spark, base).count()
    assert joined.groupby(["id", "cb_no"]).size().max() == 1
    assert all(bool(f) == expected[i] for i, f in zip(joined.id, joined.in_disadvantaged_area))
    per_district = spark_frame(spatial_reports.disadvantaged_vs_other_areas(spark, base))
    crimes["inside"] = crimes.id.map(expected)
    want = crimes.groupby("district").inside.agg(["sum", "count"])
    for r in per_district.itertuples():
        assert r.inside_count == want.loc[r.district, "sum"]
        assert r.inside_count + r.outside_count == want.loc[r.district, "count"]


def test_points_inside_outside_hole_and_overlap(spark):
    square = [[0, 0], [4, 0], [4, 4], [0, 4], [0, 0]]
    hole = [[1, 1], [2, 1], [2, 2], [1, 2], [1, 1]]
    other = [[[3, 3], [6, 3], [6, 6], [3, 6], [3, 3]]]
    shapes = [(1, '{"tract":"a"}', "Polygon", json.dumps([square, hole])),
              (2, '{"tract":"b"}', "MultiPolygon", json.dumps([other])),
              (3, '{"tract":"c"}', None, None)]
    rows = [crime(1, longitude=0.5, latitude=0.5), crime(2, longitude=9.0, latitude=9.0),
            crime(3, longitude=1.5, latitude=1.5), crime(4, longitude=3.5, latitude=3.5),
            crime(5, longitude=None, latitude=None)]
    base = make_lake(spark, crime_reports=rows, area_shapes=shapes)
    areas = parse_area_shapes(spark.read.parquet(f"{base}/area_shapes.parquet"))
    points = spark.read.parquet(f"{base}/crime_reports.parquet")
    got = {r["id"]: r["in_area"] for r in flag_points_in_areas(points, areas, ["id"], size=1.0).collect()}
    assert got == {1: True, 2: False, 3: False, 4: True, 5: False}
