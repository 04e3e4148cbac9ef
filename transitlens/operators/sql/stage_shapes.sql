SELECT shape_id, CAST(shape_pt_lat AS DOUBLE) AS shape_pt_lat, CAST(shape_pt_lon AS DOUBLE) AS shape_pt_lon,
       shape_pt_sequence, CAST(shape_dist_traveled AS DOUBLE) AS shape_dist_traveled
FROM gtfs_shapes
