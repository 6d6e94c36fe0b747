-- fcd messages decoded permissively: typed fields, partition, offset, timestamp (DuckDB).
WITH m AS (
  SELECT "partition", "offset", timestamp,
         CASE WHEN value IS NOT NULL AND json_valid(decode(value)) AND json_type(decode(value)) = 'OBJECT'
              THEN decode(value)::JSON END AS j
  FROM fcd_messages
), r AS (
  SELECT "partition", "offset", timestamp,
    CASE WHEN json_type(j, '$.timestep_time') IN ('DOUBLE', 'UBIGINT', 'BIGINT') THEN json_extract(j, '$.timestep_time')::DOUBLE END AS timestep_time,
    CASE WHEN json_type(j, '$.vehicle_angle') IN ('DOUBLE', 'UBIGINT', 'BIGINT') THEN json_extract(j, '$.vehicle_angle')::DOUBLE END AS vehicle_angle,
    CASE WHEN json_type(j, '$.vehicle_id') IN ('UBIGINT', 'BIGINT') AND json_extract(j, '$.vehicle_id')::HUGEINT BETWEEN -2147483648 AND 2147483647 THEN json_extract(j, '$.vehicle_id')::INTEGER END AS vehicle_id,
    CASE WHEN json_type(j, '$.vehicle_lane') = 'VARCHAR' THEN json_extract_string(j, '$.vehicle_lane') END AS vehicle_lane,
    CASE WHEN json_type(j, '$.vehicle_pos') IN ('DOUBLE', 'UBIGINT', 'BIGINT') THEN json_extract(j, '$.vehicle_pos')::DOUBLE END AS vehicle_pos,
    CASE WHEN json_type(j, '$.vehicle_slope') IN ('DOUBLE', 'UBIGINT', 'BIGINT') THEN json_extract(j, '$.vehicle_slope')::DOUBLE END AS vehicle_slope,
    CASE WHEN json_type(j, '$.vehicle_speed') IN ('DOUBLE', 'UBIGINT', 'BIGINT') THEN json_extract(j, '$.vehicle_speed')::DOUBLE END AS vehicle_speed,
    CASE WHEN json_type(j, '$.vehicle_type') = 'VARCHAR' THEN json_extract_string(j, '$.vehicle_type') END AS vehicle_type,
    CASE WHEN json_type(j, '$.vehicle_x') IN ('DOUBLE', 'UBIGINT', 'BIGINT') THEN json_extract(j, '$.vehicle_x')::DOUBLE END AS vehicle_x,
    CASE WHEN json_type(j, '$.vehicle_y') IN ('DOUBLE', 'UBIGINT', 'BIGINT') THEN json_extract(j, '$.vehicle_y')::DOUBLE END AS vehicle_y
  FROM m
)
SELECT timestep_time, vehicle_angle, vehicle_id, vehicle_lane, vehicle_pos, vehicle_slope, vehicle_speed, vehicle_type, vehicle_x, vehicle_y, "partition", "offset", timestamp FROM r
