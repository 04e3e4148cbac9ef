SELECT abbname, lga,
       CASE WHEN geometry_type = 'Polygon' THEN 'POLYGON ' || '(' || array_to_string(list_transform(geom[1], lambda ring: '(' || array_to_string(list_transform(ring, lambda v: CAST(v[1] AS VARCHAR) || ' ' || CAST(v[2] AS VARCHAR)), ', ') || ')'), ', ') || ')'
            ELSE 'MULTIPOLYGON (' || array_to_string(list_transform(geom, lambda part: '(' || array_to_string(list_transform(part, lambda ring: '(' || array_to_string(list_transform(ring, lambda v: CAST(v[1] AS VARCHAR) || ' ' || CAST(v[2] AS VARCHAR)), ', ') || ')'), ', ') || ')'), ', ') || ')' END AS geometry_wkt
FROM zone_oriented
