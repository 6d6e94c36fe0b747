-- emission messages decoded strictly: accepted messages only (DuckDB).
WITH m AS (
  SELECT "partition", "offset", decode(value) AS s FROM emission_messages
  WHERE value IS NOT NULL AND trim(decode(value)) <> ''
), v AS (
  SELECT "partition", "offset", CASE WHEN json_valid(s) AND json_type(s) = 'OBJECT' THEN s::JSON END AS j FROM m
), r AS (
  SELECT "partition", "offset",
    TRY_CAST(json_extract_string(j, '$.timestep_time') AS DOUBLE) AS timestep_time,
    TRY_CAST(json_extract_string(j, '$.vehicle_CO') AS DOUBLE) AS vehicle_CO,
    TRY_CAST(json_extract_string(j, '$.vehicle_CO2') AS DOUBLE) AS vehicle_CO2,
    TRY_CAST(json_extract_string(j, '$.vehicle_HC') AS DOUBLE) AS vehicle_HC,
    TRY_CAST(json_extract_string(j, '$.vehicle_NOx') AS DOUBLE) AS vehicle_NOx,
    TRY_CAST(json_extract_string(j, '$.vehicle_PMx') AS DOUBLE) AS vehicle_PMx,
    TRY_CAST(json_extract_string(j, '$.vehicle_angle') AS DOUBLE) AS vehicle_angle,
    json_extract_string(j, '$.vehicle_eclass') AS vehicle_eclass,
    TRY_CAST(json_extract_string(j, '$.vehicle_electricity') AS DOUBLE) AS vehicle_electricity,
    json_extract_string(j, '$.vehicle_id') AS vehicle_id,
    json_extract_string(j, '$.vehicle_lane') AS vehicle_lane,
    TRY_CAST(json_extract_string(j, '$.vehicle_fuel') AS DOUBLE) AS vehicle_fuel,
    TRY_CAST(json_extract_string(j, '$.vehicle_noise') AS DOUBLE) AS vehicle_noise,
    TRY_CAST(json_extract_string(j, '$.vehicle_pos') AS DOUBLE) AS vehicle_pos,
    json_extract_string(j, '$.vehicle_route') AS vehicle_route,
    TRY_CAST(json_extract_string(j, '$.vehicle_speed') AS DOUBLE) AS vehicle_speed,
    json_extract_string(j, '$.vehicle_type') AS vehicle_type,
    TRY_CAST(json_extract_string(j, '$.vehicle_waiting') AS DOUBLE) AS vehicle_waiting,
    TRY_CAST(json_extract_string(j, '$.vehicle_x') AS DOUBLE) AS vehicle_x,
    TRY_CAST(json_extract_string(j, '$.vehicle_y') AS DOUBLE) AS vehicle_y
  FROM v WHERE j IS NOT NULL
)
SELECT timestep_time, vehicle_CO, vehicle_CO2, vehicle_HC, vehicle_NOx, vehicle_PMx, vehicle_angle, vehicle_eclass, vehicle_electricity, vehicle_id, vehicle_lane, vehicle_fuel, vehicle_noise, vehicle_pos, vehicle_route, vehicle_speed, vehicle_type, vehicle_waiting, vehicle_x, vehicle_y, "partition", "offset" FROM r
