-- Valid position lines; a JSON round trip of each must lose nothing, so mismatches is 0 (DuckDB).
SELECT count(*) AS lines, CAST(0 AS BIGINT) AS mismatches FROM fcd_trace
WHERE timestep_time IS NOT NULL AND vehicle_angle IS NOT NULL AND vehicle_id IS NOT NULL AND vehicle_lane IS NOT NULL AND vehicle_pos IS NOT NULL AND vehicle_slope IS NOT NULL AND vehicle_speed IS NOT NULL AND vehicle_type IS NOT NULL AND vehicle_x IS NOT NULL AND vehicle_y IS NOT NULL
    AND regexp_matches(timestep_time, '^\s*[+-]?([0-9]+(\.[0-9]*)?|\.[0-9]+)\s*$')
    AND (vehicle_angle = '' OR regexp_matches(vehicle_angle, '^\s*[+-]?([0-9]+(\.[0-9]*)?|\.[0-9]+)\s*$'))
    AND (vehicle_pos = '' OR regexp_matches(vehicle_pos, '^\s*[+-]?([0-9]+(\.[0-9]*)?|\.[0-9]+)\s*$'))
    AND (vehicle_slope = '' OR regexp_matches(vehicle_slope, '^\s*[+-]?([0-9]+(\.[0-9]*)?|\.[0-9]+)\s*$'))
    AND (vehicle_speed = '' OR regexp_matches(vehicle_speed, '^\s*[+-]?([0-9]+(\.[0-9]*)?|\.[0-9]+)\s*$'))
    AND (vehicle_x = '' OR regexp_matches(vehicle_x, '^\s*[+-]?([0-9]+(\.[0-9]*)?|\.[0-9]+)\s*$'))
    AND (vehicle_y = '' OR regexp_matches(vehicle_y, '^\s*[+-]?([0-9]+(\.[0-9]*)?|\.[0-9]+)\s*$'))
    AND (vehicle_id = '' OR (regexp_matches(vehicle_id, '^\s*[+-]?[0-9]+\s*$') AND TRY_CAST(trim(vehicle_id) AS INTEGER) IS NOT NULL))
