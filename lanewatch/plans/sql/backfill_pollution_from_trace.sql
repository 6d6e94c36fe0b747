-- Mean pollution per lane and 60 s payload-time window from valid emission export lines (DuckDB).
WITH r AS (
  SELECT
    CASE WHEN timestep_time = '' THEN 0.0 ELSE CAST(trim(timestep_time) AS DOUBLE) END AS timestep_time,
    CASE WHEN vehicle_CO = '' THEN 0.0 ELSE CAST(trim(vehicle_CO) AS DOUBLE) END AS vehicle_CO,
    CASE WHEN vehicle_CO2 = '' THEN 0.0 ELSE CAST(trim(vehicle_CO2) AS DOUBLE) END AS vehicle_CO2,
    CASE WHEN vehicle_HC = '' THEN 0.0 ELSE CAST(trim(vehicle_HC) AS DOUBLE) END AS vehicle_HC,
    CASE WHEN vehicle_NOx = '' THEN 0.0 ELSE CAST(trim(vehicle_NOx) AS DOUBLE) END AS vehicle_NOx,
    CASE WHEN vehicle_PMx = '' THEN 0.0 ELSE CAST(trim(vehicle_PMx) AS DOUBLE) END AS vehicle_PMx,
    CASE WHEN vehicle_angle = '' THEN 0.0 ELSE CAST(trim(vehicle_angle) AS DOUBLE) END AS vehicle_angle,
    vehicle_eclass,
    CASE WHEN vehicle_electricity = '' THEN 0.0 ELSE CAST(trim(vehicle_electricity) AS DOUBLE) END AS vehicle_electricity,
    CASE WHEN vehicle_id = '' THEN 0 ELSE CAST(trim(vehicle_id) AS INTEGER) END AS vehicle_id,
    vehicle_lane,
    CASE WHEN vehicle_fuel = '' THEN 0.0 ELSE CAST(trim(vehicle_fuel) AS DOUBLE) END AS vehicle_fuel,
    CASE WHEN vehicle_noise = '' THEN 0.0 ELSE CAST(trim(vehicle_noise) AS DOUBLE) END AS vehicle_noise,
    CASE WHEN vehicle_pos = '' THEN 0.0 ELSE CAST(trim(vehicle_pos) AS DOUBLE) END AS vehicle_pos,
    vehicle_route,
    CASE WHEN vehicle_speed = '' THEN 0.0 ELSE CAST(trim(vehicle_speed) AS DOUBLE) END AS vehicle_speed,
    vehicle_type,
    CASE WHEN vehicle_waiting = '' THEN 0.0 ELSE CAST(trim(vehicle_waiting) AS DOUBLE) END AS vehicle_waiting,
    CASE WHEN vehicle_x = '' THEN 0.0 ELSE CAST(trim(vehicle_x) AS DOUBLE) END AS vehicle_x,
    CASE WHEN vehicle_y = '' THEN 0.0 ELSE CAST(trim(vehicle_y) AS DOUBLE) END AS vehicle_y
  FROM emission_trace
  WHERE timestep_time IS NOT NULL AND vehicle_CO IS NOT NULL AND vehicle_CO2 IS NOT NULL AND vehicle_HC IS NOT NULL AND vehicle_NOx IS NOT NULL AND vehicle_PMx IS NOT NULL AND vehicle_angle IS NOT NULL AND vehicle_eclass IS NOT NULL AND vehicle_electricity IS NOT NULL AND vehicle_id IS NOT NULL AND vehicle_lane IS NOT NULL AND vehicle_fuel IS NOT NULL AND vehicle_noise IS NOT NULL AND vehicle_pos IS NOT NULL AND vehicle_route IS NOT NULL AND vehicle_speed IS NOT NULL AND vehicle_type IS NOT NULL AND vehicle_waiting IS NOT NULL AND vehicle_x IS NOT NULL AND vehicle_y IS NOT NULL
    AND regexp_matches(timestep_time, '^\s*[+-]?([0-9]+(\.[0-9]*)?|\.[0-9]+)\s*$')
    AND (vehicle_CO = '' OR regexp_matches(vehicle_CO, '^\s*[+-]?([0-9]+(\.[0-9]*)?|\.[0-9]+)\s*$'))
    AND (vehicle_CO2 = '' OR regexp_matches(vehicle_CO2, '^\s*[+-]?([0-9]+(\.[0-9]*)?|\.[0-9]+)\s*$'))
    AND (vehicle_HC = '' OR regexp_matches(vehicle_HC, '^\s*[+-]?([0-9]+(\.[0-9]*)?|\.[0-9]+)\s*$'))
    AND (vehicle_NOx = '' OR regexp_matches(vehicle_NOx, '^\s*[+-]?([0-9]+(\.[0-9]*)?|\.[0-9]+)\s*$'))
    AND (vehicle_PMx = '' OR regexp_matches(vehicle_PMx, '^\s*[+-]?([0-9]+(\.[0-9]*)?|\.[0-9]+)\s*$'))
    AND (vehicle_angle = '' OR regexp_matches(vehicle_angle, '^\s*[+-]?([0-9]+(\.[0-9]*)?|\.[0-9]+)\s*$'))
    AND (vehicle_electricity = '' OR regexp_matches(vehicle_electricity, '^\s*[+-]?([0-9]+(\.[0-9]*)?|\.[0-9]+)\s*$'))
    AND (vehicle_fuel = '' OR regexp_matches(vehicle_fuel, '^\s*[+-]?([0-9]+(\.[0-9]*)?|\.[0-9]+)\s*$'))
    AND (vehicle_noise = '' OR regexp_matches(vehicle_noise, '^\s*[+-]?([0-9]+(\.[0-9]*)?|\.[0-9]+)\s*$'))
    AND (vehicle_pos = '' OR regexp_matches(vehicle_pos, '^\s*[+-]?([0-9]+(\.[0-9]*)?|\.[0-9]+)\s*$'))
    AND (vehicle_speed = '' OR regexp_matches(vehicle_speed, '^\s*[+-]?([0-9]+(\.[0-9]*)?|\.[0-9]+)\s*$'))
    AND (vehicle_waiting = '' OR regexp_matches(vehicle_waiting, '^\s*[+-]?([0-9]+(\.[0-9]*)?|\.[0-9]+)\s*$'))
    AND (vehicle_x = '' OR regexp_matches(vehicle_x, '^\s*[+-]?([0-9]+(\.[0-9]*)?|\.[0-9]+)\s*$'))
    AND (vehicle_y = '' OR regexp_matches(vehicle_y, '^\s*[+-]?([0-9]+(\.[0-9]*)?|\.[0-9]+)\s*$'))
    AND (vehicle_id = '' OR (regexp_matches(vehicle_id, '^\s*[+-]?[0-9]+\s*$') AND TRY_CAST(trim(vehicle_id) AS INTEGER) IS NOT NULL))
)
SELECT to_timestamp(floor(timestep_time / 60) * 60) AS date, vehicle_lane AS laneId,
       avg(vehicle_CO) AS laneCO, avg(vehicle_CO2) AS laneCO2, avg(vehicle_HC) AS laneHC,
       avg(vehicle_NOx) AS laneNOx, avg(vehicle_PMx) AS lanePMx, avg(vehicle_noise) AS laneNoise
FROM r GROUP BY 1, 2
