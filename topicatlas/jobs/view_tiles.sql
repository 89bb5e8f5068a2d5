-- Per saved view and zoom level, the occupied tiles its viewport overlaps:
-- tile indices of the bounds placed and clamped as points are; every tile
-- for a view without a viewport.
SELECT v.req_id, t.z, t.tx, t.ty, t.documents
FROM view_requests v
JOIN map_tile_pyramid t
  ON (v.x_min IS NULL AND v.x_max IS NULL AND v.y_min IS NULL AND v.y_max IS NULL)
  OR (v.x_min IS NOT NULL AND v.x_max IS NOT NULL AND v.y_min IS NOT NULL AND v.y_max IS NOT NULL
      AND t.tx BETWEEN floor(least(greatest((v.x_min + 128) / (256 / pow(2, t.z)), 0), pow(2, t.z) - 1))
                   AND floor(least(greatest((v.x_max + 128) / (256 / pow(2, t.z)), 0), pow(2, t.z) - 1))
      AND t.ty BETWEEN floor(least(greatest((v.y_min + 128) / (256 / pow(2, t.z)), 0), pow(2, t.z) - 1))
                   AND floor(least(greatest((v.y_max + 128) / (256 / pow(2, t.z)), 0), pow(2, t.z) - 1)))
