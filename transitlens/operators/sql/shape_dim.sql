SELECT shape_id, max(shape_dist_traveled) AS max_shape_dist_traveled
FROM stage_shapes
WHERE shape_id IS NOT NULL AND shape_pt_lat IS NOT NULL AND shape_pt_lon IS NOT NULL
GROUP BY shape_id HAVING count(*) >= 2
