SELECT array_to_string(list_transform(range(1, length(abbname) + 1), lambda k:
           CASE WHEN k = 1 OR NOT regexp_full_match(substr(lower(abbname), k - 1, 1), '\p{L}')
                THEN upper(substr(lower(abbname), k, 1)) ELSE substr(lower(abbname), k, 1) END), '') AS lga_name, geom AS polygon_geom
FROM zone_oriented WHERE abbname IS NOT NULL
