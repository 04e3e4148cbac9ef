SELECT abbname, lga, geometry_type,
       list_transform(geom, lambda part: list_transform(part, lambda ring, j:
           CASE WHEN (j = 1 AND list_sum(list_transform(range(1, len(ring) + 1), lambda k: ring[k][1] * ring[(k % len(ring)) + 1][2] - ring[(k % len(ring)) + 1][1] * ring[k][2])) < 0) OR (j > 1 AND list_sum(list_transform(range(1, len(ring) + 1), lambda k: ring[k][1] * ring[(k % len(ring)) + 1][2] - ring[(k % len(ring)) + 1][1] * ring[k][2])) > 0)
                THEN list_reverse(ring) ELSE ring END)) AS geom
FROM zone_parsed
WHERE geom IS NOT NULL
  AND coalesce(list_sum(list_transform(geom, lambda part: coalesce(list_sum(list_transform(part, lambda ring: len(ring))), 0))), 0) > 0
