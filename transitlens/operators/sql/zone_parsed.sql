SELECT abbname, lga, geometry_type,
       CASE geometry_type WHEN 'Polygon' THEN [CAST(CAST(coordinates AS JSON) AS DOUBLE[][][])]
                          WHEN 'MultiPolygon' THEN CAST(CAST(coordinates AS JSON) AS DOUBLE[][][][]) END AS geom
FROM zone_features
