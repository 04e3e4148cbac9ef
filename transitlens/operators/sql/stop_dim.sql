WITH pts AS (SELECT * FROM stage_stops WHERE stop_lat IS NOT NULL AND stop_lon IS NOT NULL),
     xy AS (SELECT DISTINCT stop_lon AS x, stop_lat AS y FROM pts),
     zk AS (SELECT row_number() OVER () AS zk, lga_name, polygon_geom FROM zone_dim),
     parts AS (SELECT zk, lga_name, polygon_geom, unnest(range(1, len(polygon_geom) + 1)) AS pi FROM zk),
     rings AS (SELECT zk, lga_name, pi, unnest(polygon_geom[pi]) AS ring FROM parts),
     verts AS (SELECT zk, lga_name, pi, ring, unnest(range(1, len(ring) + 1)) AS k FROM rings),
     edges AS (SELECT zk, lga_name, pi, ring[k][1] AS x1, ring[k][2] AS y1,
                      ring[(k % len(ring)) + 1][1] AS x2, ring[(k % len(ring)) + 1][2] AS y2 FROM verts),
     tested AS (
       SELECT x, y, zk, lga_name, pi,
              sum(CASE WHEN ((y1 > y) <> (y2 > y)) AND x < x1 + (y - y1) * (x2 - x1) / (y2 - y1) THEN 1 ELSE 0 END) AS crossings,
              max(CASE WHEN (x2 - x1) * (y - y1) - (y2 - y1) * (x - x1) = 0
                        AND x BETWEEN least(x1, x2) AND greatest(x1, x2)
                        AND y BETWEEN least(y1, y2) AND greatest(y1, y2) THEN 1 ELSE 0 END) AS touches
       FROM xy CROSS JOIN edges GROUP BY x, y, zk, lga_name, pi),
     inside AS (SELECT DISTINCT x, y, zk, lga_name FROM tested WHERE crossings % 2 = 1 AND touches = 0)
SELECT p.stop_id, p.stop_name, p.stop_lat, p.stop_lon, {'lon': p.stop_lon, 'lat': p.stop_lat} AS stop_geom,
       coalesce(i.lga_name, 'Other') AS lga_name
FROM pts p LEFT JOIN inside i ON p.stop_lon = i.x AND p.stop_lat = i.y
