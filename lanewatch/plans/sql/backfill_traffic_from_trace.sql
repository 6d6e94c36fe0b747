-- Reading counts per lane in 2 min windows sliding 30 s on payload time from valid position lines (DuckDB).
WITH r AS (
  SELECT
    CASE WHEN timestep_time = '' THEN 0.0 ELSE CAST(trim(timestep_time) AS DOUBLE) END AS timestep_time,
    CASE WHEN vehicle_angle = '' THEN 0.0 ELSE CAST(trim(vehicle_angle) AS DOUBLE) END AS vehicle_angle,
    CASE WHEN vehicle_id = '' THEN 0 ELSE CAST(trim(vehicle_id) AS INTEGER) END AS vehicle_id,
    vehicle_lane,
    CASE WHEN vehicle_pos = '' THEN 0.0 ELSE CAST(trim(vehicle_pos) AS DOUBLE) END AS vehicle_pos,
    CASE WHEN vehicle_slope = '' THEN 0.0 ELSE CAST(trim(vehicle_slope) AS DOUBLE) END AS vehicle_slope,
    CASE WHEN vehicle_speed = '' THEN 0.0 ELSE CAST(trim(vehicle_speed) AS DOUBLE) END AS vehicle_speed,
    vehicle_type,
    CASE WHEN vehicle_x = '' THEN 0.0 ELSE CAST(trim(vehicle_x) AS DOUBLE) END AS vehicle_x,
    CASE WHEN vehicle_y = '' THEN 0.0 ELSE CAST(trim(vehicle_y) AS DOUBLE) END AS vehicle_y
  FROM fcd_trace
  WHERE timestep_time IS NOT NULL AND vehicle_angle IS NOT NULL AND vehicle_id IS NOT NULL AND vehicle_lane IS NOT NULL AND vehicle_pos IS NOT NULL AND vehicle_slope IS NOT NULL AND vehicle_speed IS NOT NULL AND vehicle_type IS NOT NULL AND vehicle_x IS NOT NULL AND vehicle_y IS NOT NULL
    AND regexp_matches(timestep_time, '^\s*[+-]?([0-9]+(\.[0-9]*)?|\.[0-9]+)\s*$')
    AND (vehicle_angle = '' OR regexp_matches(vehicle_angle, '^\s*[+-]?([0-9]+(\.[0-9]*)?|\.[0-9]+)\s*$'))
    AND (vehicle_pos = '' OR regexp_matches(vehicle_pos, '^\s*[+-]?([0-9]+(\.[0-9]*)?|\.[0-9]+)\s*$'))
    AND (vehicle_slope = '' OR regexp_matches(vehicle_slope, '^\s*[+-]?([0-9]+(\.[0-9]*)?|\.[0-9]+)\s*$'))
    AND (vehicle_speed = '' OR regexp_matches(vehicle_speed, '^\s*[+-]?([0-9]+(\.[0-9]*)?|\.[0-9]+)\s*$'))
    AND (vehicle_x = '' OR regexp_matches(vehicle_x, '^\s*[+-]?([0-9]+(\.[0-9]*)?|\.[0-9]+)\s*$'))
    AND (vehicle_y = '' OR regexp_matches(vehicle_y, '^\s*[+-]?([0-9]+(\.[0-9]*)?|\.[0-9]+)\s*$'))
    AND (vehicle_id = '' OR (regexp_matches(vehicle_id, '^\s*[+-]?[0-9]+\s*$') AND TRY_CAST(trim(vehicle_id) AS INTEGER) IS NOT NULL))
)
SELECT to_timestamp((floor(timestep_time / 30) - s.i) * 30) AS date, vehicle_lane AS laneId,
       CAST(count(*) AS INTEGER) AS vehicleCount
FROM r CROSS JOIN (VALUES (0), (1), (2), (3)) s(i)
WHERE vehicle_id <> 0
GROUP BY 1, 2
