"""Point-in-polygon tests as native higher-order array expressions.

Polygons are ``array<array<array<double>>>`` (rings of [longitude, latitude]
points, first ring outer, later rings holes); features are arrays of polygons.
The even-odd rule counts ring edges crossed by a ray from the point towards +x.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F


def _crosses(ring: Column, i: Column, x: Column, y: Column) -> Column:
    """Whether edge i of the ring crosses the horizontal ray to the right of (x, y)."""
    xi, yi = ring[i][0], ring[i][1]
    xj, yj = ring[i + 1][0], ring[i + 1][1]
    straddles = (yi > y) != (yj > y)
    return straddles & (x < (xj - xi) * (y - yi) / (yj - yi) + xi)


def point_in_ring(ring: Column, x: Column, y: Column) -> Column:
    """Even-odd test of a closed ring (first point repeated at the end)."""
    edges = F.sequence(F.lit(0), F.size(ring) - 2)
    crossings = F.filter(edges, lambda i: _crosses(ring, i, x, y))
    return F.when(F.size(ring) >= 4, F.size(crossings) % 2 == 1).otherwise(F.lit(False))


def point_in_polygon(polygon: Column, x: Column, y: Column) -> Column:
    """Inside the outer ring and inside none of the holes."""
    holes = F.slice(polygon, 2, F.greatest(F.size(polygon) - 1, F.lit(0)))
    return point_in_ring(polygon[0], x, y) & ~F.exists(holes, lambda r: point_in_ring(r, x, y))


def point_in_polygons(polygons: Column, x: Column, y: Column) -> Column:
    """Inside at least one polygon of a (multi-)polygon feature; NULL geometry is outside."""
    return F.coalesce(F.exists(polygons, lambda p: point_in_polygon(p, x, y)), F.lit(False))


def bounding_box(polygons: Column) -> dict[str, Column]:
    """Min/max longitude and latitude over the outer rings of a feature."""
    points = F.flatten(F.transform(polygons, lambda p: p[0]))
    xs = F.transform(points, lambda pt: pt[0])
    ys = F.transform(points, lambda pt: pt[1])
    return {"min_x": F.array_min(xs), "max_x": F.array_max(xs), "min_y": F.array_min(ys), "max_y": F.array_max(ys)}
