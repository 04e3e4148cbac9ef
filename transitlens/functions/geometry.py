"""Planar polygon helpers over nested arrays.

A geometry is ``array<array<array<array<double>>>>``: parts, rings,
vertices, ``[longitude, latitude]``.  Ring 0 of a part is its outer ring,
the others are holes.  Everything is built from array higher-order
functions, so it runs in the JVM without Python.
"""

from pyspark.sql import Column
from pyspark.sql import functions as F

MULTI = "array<array<array<array<double>>>>"
SINGLE = "array<array<array<double>>>"


def parse_geojson_coordinates(geometry_type: Column, coordinates: Column) -> Column:
    """Parse GeoJSON coordinate text; a Polygon is lifted to a one-part MultiPolygon."""
    return (
        F.when(
            geometry_type == "Polygon",
            # An empty coordinate array is an empty geometry (no parts), not one empty part.
            F.when(F.size(F.from_json(coordinates, SINGLE)) == 0, F.array().cast(MULTI)).otherwise(
                F.array(F.from_json(coordinates, SINGLE))
            ),
        )
        .when(geometry_type == "MultiPolygon", F.from_json(coordinates, MULTI))
        .otherwise(F.lit(None).cast(MULTI))
    )


def lift_polygon(geometry_type: Column, polygon: Column, multipolygon: Column) -> Column:
    """Pick the nested array by type; Polygon becomes a one-part MultiPolygon."""
    return (
        F.when(geometry_type == "Polygon", F.when(polygon.isNotNull(), F.array(polygon)))
        .when(geometry_type == "MultiPolygon", multipolygon)
        .otherwise(F.lit(None).cast(MULTI))
    )


def signed_area(ring: Column) -> Column:
    """Shoelace area of a ring (lon as x, lat as y); positive when counter-clockwise."""
    n = F.size(ring)
    terms = F.transform(
        F.sequence(F.lit(0), F.greatest(n - 1, F.lit(0))),
        lambda i: F.get(ring, i)[0] * F.get(ring, F.pmod(i + 1, n))[1]
        - F.get(ring, F.pmod(i + 1, n))[0] * F.get(ring, i)[1],
    )
    area = F.aggregate(terms, F.lit(0.0), lambda acc, t: acc + F.coalesce(t, F.lit(0.0)))
    return F.when(n > 0, area / 2.0).otherwise(F.lit(0.0))


def orient_rings(geometry: Column) -> Column:
    """Outer rings counter-clockwise, holes clockwise; a ring already right is unchanged."""
    return F.transform(
        geometry,
        lambda part: F.transform(
            part,
            lambda ring, i: F.when(
                ((i == 0) & (signed_area(ring) < 0)) | ((i > 0) & (signed_area(ring) > 0)), F.reverse(ring)
            ).otherwise(ring),
        ),
    )


def is_empty(geometry: Column) -> Column:
    """True when a geometry has no vertex at all."""
    vertices = F.aggregate(
        F.transform(geometry, lambda part: F.aggregate(part, F.lit(0), lambda a, r: a + F.size(r))),
        F.lit(0),
        lambda a, n: a + n,
    )
    return F.coalesce(vertices == 0, F.lit(True))


def _ring_wkt(ring: Column) -> Column:
    pts = F.transform(ring, lambda v: F.concat_ws(" ", v[0].cast("string"), v[1].cast("string")))
    return F.concat(F.lit("("), F.array_join(pts, ", "), F.lit(")"))


def _part_wkt(part: Column) -> Column:
    return F.concat(F.lit("("), F.array_join(F.transform(part, _ring_wkt), ", "), F.lit(")"))


def to_wkt(geometry_type: Column, geometry: Column) -> Column:
    """WKT text: POLYGON for a Polygon, MULTIPOLYGON otherwise."""
    poly = F.concat(F.lit("POLYGON "), _part_wkt(F.get(geometry, 0)))
    multi = F.concat(F.lit("MULTIPOLYGON ("), F.array_join(F.transform(geometry, _part_wkt), ", "), F.lit(")"))
    return F.when(geometry_type == "Polygon", poly).otherwise(multi)
