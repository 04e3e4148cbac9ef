"""Stop dimension: locate stops in council-area polygons.

Spark has no spatial join, and a bare point-in-polygon predicate would
become a nested loop over every (stop, zone) pair.  The join is instead
expressed as two equi-joins:

1. Candidate zones: every zone's bounding box is cut into grid cells of
   ``cell_deg`` degrees; a point joins the cells it falls in and keeps the
   zones whose box strictly contains it.  Only zone ids go into cells,
   never geometry.
2. Even-odd test: every ring edge is filed under the latitude bands
   (``band_deg`` high) it spans.  A candidate joins the edges of its zone
   in its own band, counts edges crossed by a ray to +x, and notes any edge
   it lies on.  Within one part an odd count means inside the outer ring
   and outside every hole; a point on any edge is outside.

Containment is computed once per distinct coordinate pair, then joined
back to the stop rows, so repeated stops cost nothing extra and one
heavily repeated location cannot skew the geometric work.
"""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

OTHER_ZONE = "Other"


def _zone_keys(zones: DataFrame) -> DataFrame:
    """Identical features collapse to one key with a copy count."""
    keyed = zones.withColumn("zone_key", F.xxhash64("lga_name", F.to_json("polygon_geom")))
    return keyed.groupBy("zone_key", "lga_name", "polygon_geom").agg(F.count(F.lit(1)).alias("copies"))


def _zone_edges(zones: DataFrame, band_deg: float) -> DataFrame:
    parts = zones.select("zone_key", F.posexplode("polygon_geom").alias("part", "rings"))
    rings = parts.select("zone_key", "part", F.explode("rings").alias("ring"))
    edges = rings.select(
        "zone_key",
        "part",
        F.explode(
            F.transform(
                F.sequence(F.lit(0), F.size("ring") - 1),
                lambda i: F.struct(
                    F.get(F.col("ring"), i)[0].alias("x1"),
                    F.get(F.col("ring"), i)[1].alias("y1"),
                    F.get(F.col("ring"), F.pmod(i + 1, F.size("ring")))[0].alias("x2"),
                    F.get(F.col("ring"), F.pmod(i + 1, F.size("ring")))[1].alias("y2"),
                ),
            )
        ).alias("e"),
    ).select("zone_key", "part", "e.*")
    edges = edges.where(F.col("x1").isNotNull() & F.col("y1").isNotNull() & F.col("x2").isNotNull() & F.col("y2").isNotNull())
    return edges.withColumn(
        "band",
        F.explode(
            F.sequence(
                F.floor(F.least("y1", "y2") / band_deg).cast("bigint"),
                F.floor(F.greatest("y1", "y2") / band_deg).cast("bigint"),
            )
        ),
    )


def _zone_cells(zones: DataFrame, cell_deg: float) -> DataFrame:
    verts = zones.select(
        "zone_key",
        F.flatten(F.flatten("polygon_geom")).alias("v"),
    )
    boxes = verts.select(
        "zone_key",
        F.array_min(F.transform("v", lambda p: p[0])).alias("xmin"),
        F.array_max(F.transform("v", lambda p: p[0])).alias("xmax"),
        F.array_min(F.transform("v", lambda p: p[1])).alias("ymin"),
        F.array_max(F.transform("v", lambda p: p[1])).alias("ymax"),
    ).where(F.col("xmin").isNotNull() & F.col("ymin").isNotNull())
    return (
        boxes.withColumn(
            "cx",
            F.explode(F.sequence(F.floor(F.col("xmin") / cell_deg).cast("bigint"), F.floor(F.col("xmax") / cell_deg).cast("bigint"))),
        ).withColumn(
            "cy",
            F.explode(F.sequence(F.floor(F.col("ymin") / cell_deg).cast("bigint"), F.floor(F.col("ymax") / cell_deg).cast("bigint"))),
        )
    )


def locate_points(points: DataFrame, zones: DataFrame, cell_deg: float = 0.05, band_deg: float = 0.01) -> DataFrame:
    """(x, y) points -> (x, y, lga_name) for every containing zone feature (copies repeated)."""
    keyed = _zone_keys(zones)
    pts = points.select("x", "y").distinct()
    cand = (
        pts.withColumn("cx", F.floor(F.col("x") / cell_deg).cast("bigint"))
        .withColumn("cy", F.floor(F.col("y") / cell_deg).cast("bigint"))
        .join(_zone_cells(keyed, cell_deg), ["cx", "cy"])
        .where((F.col("x") > F.col("xmin")) & (F.col("x") < F.col("xmax")) & (F.col("y") > F.col("ymin")) & (F.col("y") < F.col("ymax")))
        .select("x", "y", "zone_key")
        .withColumn("band", F.floor(F.col("y") / band_deg).cast("bigint"))
    )
    tested = cand.join(_zone_edges(keyed, band_deg), ["zone_key", "band"])
    x, y = F.col("x"), F.col("y")
    x1, y1, x2, y2 = F.col("x1"), F.col("y1"), F.col("x2"), F.col("y2")
    straddles = (y1 > y) != (y2 > y)
    crosses = straddles & (x < x1 + (y - y1) * (x2 - x1) / (y2 - y1))
    on_edge = (
        ((x2 - x1) * (y - y1) - (y2 - y1) * (x - x1) == 0)
        & x.between(F.least(x1, x2), F.greatest(x1, x2))
        & y.between(F.least(y1, y2), F.greatest(y1, y2))
    )
    # An edge spanning several bands is filed once per band, but a point sits
    # in exactly one band, so every edge is tested at most once per point.
    per_part = tested.groupBy("x", "y", "zone_key", "part").agg(
        F.sum(F.when(crosses, 1).otherwise(0)).alias("crossings"),
        F.max(on_edge.cast("int")).alias("touches"),
    )
    inside = per_part.where((F.col("crossings") % 2 == 1) & (F.col("touches") == 0)).select("x", "y", "zone_key").distinct()
    named = inside.join(keyed.select("zone_key", "lga_name", "copies"), "zone_key")
    return named.select("x", "y", "lga_name", F.explode(F.sequence(F.lit(1), F.col("copies"))).alias("_copy")).drop("_copy")


def stop_dim(staged_stops: DataFrame, zones: DataFrame, cell_deg: float = 0.05, band_deg: float = 0.01) -> DataFrame:
    """Located stops with a point and each containing zone, or ``Other``."""
    located = staged_stops.where(F.col("stop_lat").isNotNull() & F.col("stop_lon").isNotNull())
    hits = locate_points(
        located.select(F.col("stop_lon").alias("x"), F.col("stop_lat").alias("y")), zones, cell_deg, band_deg
    )
    joined = located.join(
        hits,
        (located["stop_lon"] == hits["x"]) & (located["stop_lat"] == hits["y"]),
        "left",
    )
    return joined.select(
        "stop_id",
        "stop_name",
        "stop_lat",
        "stop_lon",
        F.struct(F.col("stop_lon").alias("lon"), F.col("stop_lat").alias("lat")).alias("stop_geom"),
        F.coalesce(F.col("lga_name"), F.lit(OTHER_ZONE)).alias("lga_name"),
    )
