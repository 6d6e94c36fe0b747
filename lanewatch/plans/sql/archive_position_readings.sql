-- Position readings decoded strictly, one per different payload, with their earliest send time (DuckDB).
SELECT timestep_time, vehicle_angle, vehicle_id, vehicle_lane, vehicle_pos, vehicle_slope, vehicle_speed, vehicle_type, vehicle_x, vehicle_y, min(timestamp) AS sent_at
FROM (
WITH m AS (
  SELECT "partition", "offset", decode(value) AS s FROM fcd_messages
  WHERE value IS NOT NULL AND trim(decode(value)) <> ''
), v AS (
  SELECT "partition", "offset", CASE WHEN json_valid(s) AND json_type(s) = 'OBJECT' THEN s::JSON END AS j FROM m
), r AS (
  SELECT "partition", "offset",
    TRY_CAST(json_extract_string(j, '$.timestep_time') AS DOUBLE) AS timestep_time,
    TRY_CAST(json_extract_string(j, '$.vehicle_angle') AS DOUBLE) AS vehicle_angle,
    CASE WHEN json_extract_string(j, '$.vehicle_id') IS NULL THEN 0 ELSE CAST(TRY_CAST(json_extract_string(j, '$.vehicle_id') AS DOUBLE) AS INTEGER) END AS vehicle_id,
    json_extract_string(j, '$.vehicle_lane') AS vehicle_lane,
    TRY_CAST(json_extract_string(j, '$.vehicle_pos') AS DOUBLE) AS vehicle_pos,
    TRY_CAST(json_extract_string(j, '$.vehicle_slope') AS DOUBLE) AS vehicle_slope,
    TRY_CAST(json_extract_string(j, '$.vehicle_speed') AS DOUBLE) AS vehicle_speed,
    json_extract_string(j, '$.vehicle_type') AS vehicle_type,
    TRY_CAST(json_extract_string(j, '$.vehicle_x') AS DOUBLE) AS vehicle_x,
    TRY_CAST(json_extract_string(j, '$.vehicle_y') AS DOUBLE) AS vehicle_y
  FROM v WHERE j IS NOT NULL
    AND (json_extract_string(j, '$.vehicle_id') IS NULL
         OR (TRY_CAST(json_extract_string(j, '$.vehicle_id') AS DOUBLE) IS NOT NULL
             AND TRY_CAST(json_extract_string(j, '$.vehicle_id') AS DOUBLE) = floor(TRY_CAST(json_extract_string(j, '$.vehicle_id') AS DOUBLE))
             AND abs(TRY_CAST(json_extract_string(j, '$.vehicle_id') AS DOUBLE)) <= 2147483647))
)
SELECT timestep_time, vehicle_angle, vehicle_id, vehicle_lane, vehicle_pos, vehicle_slope, vehicle_speed, vehicle_type, vehicle_x, vehicle_y, "partition", "offset" FROM r
) JOIN fcd_messages USING ("partition", "offset")
GROUP BY value, timestep_time, vehicle_angle, vehicle_id, vehicle_lane, vehicle_pos, vehicle_slope, vehicle_speed, vehicle_type, vehicle_x, vehicle_y
