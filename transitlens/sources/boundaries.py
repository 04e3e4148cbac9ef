"""Council-area boundaries from a zipped GeoJSON FeatureCollection."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from transitlens.functions.geometry import parse_geojson_coordinates
from transitlens.sources.feed_archive import read_archives, unpack_members

# Coordinates are read as raw JSON text and parsed by geometry type, since
# a Polygon and a MultiPolygon nest to different depths.
FEATURES_JSON = (
    "struct<features: array<struct<properties: struct<abbname: string, lga: string>, "
    "geometry: struct<type: string, coordinates: string>>>>"
)


def scan_boundaries(spark: SparkSession, path: str, member: str, pattern: str = "*.zip") -> DataFrame:
    """One row per feature: abbname, lga, geometry_type and the geometry (Polygon lifted).

    A file is one JSON document, so it is read whole in one task.
    """
    blocks = unpack_members(read_archives(spark, path, pattern), [member]).groupBy("archive_path").agg(
        F.array_sort(F.collect_list(F.struct("block", "content"))).alias("blocks"))
    # Blocks end with a line, never within a character.
    text = F.array_join(F.transform("blocks", lambda b: F.decode(b["content"], "UTF-8")), "")
    doc = blocks.select(F.from_json(text, FEATURES_JSON).alias("doc"))
    feats = doc.select(F.explode("doc.features").alias("f"))
    return feats.select(
        F.col("f.properties.abbname").alias("abbname"),
        F.col("f.properties.lga").alias("lga"),
        F.col("f.geometry.type").alias("geometry_type"),
        parse_geojson_coordinates(F.col("f.geometry.type"), F.col("f.geometry.coordinates")).alias("geometry"),
    )
