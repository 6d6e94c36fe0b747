-- emission messages decoded permissively: typed fields, partition, offset, timestamp (DuckDB).
WITH m AS (
  SELECT "partition", "offset", timestamp,
         CASE WHEN value IS NOT NULL AND json_valid(decode(value)) AND json_type(decode(value)) = 'OBJECT'
              THEN decode(value)::JSON END AS j
  FROM emission_messages
), r AS (
  SELECT "partition", "offset", timestamp,
    CASE WHEN json_type(j, '$.timestep_time') IN ('DOUBLE', 'UBIGINT', 'BIGINT') THEN json_extract(j, '$.timestep_time')::DOUBLE END AS timestep_time,
    CASE WHEN json_type(j, '$.vehicle_CO') IN ('DOUBLE', 'UBIGINT', 'BIGINT') THEN json_extract(j, '$.vehicle_CO')::DOUBLE END AS vehicle_CO,
    CASE WHEN json_type(j, '$.vehicle_CO2') IN ('DOUBLE', 'UBIGINT', 'BIGINT') THEN json_extract(j, '$.vehicle_CO2')::DOUBLE END AS vehicle_CO2,
    CASE WHEN json_type(j, '$.vehicle_HC') IN ('DOUBLE', 'UBIGINT', 'BIGINT') THEN json_extract(j, '$.vehicle_HC')::DOUBLE END AS vehicle_HC,
    CASE WHEN json_type(j, '$.vehicle_NOx') IN ('DOUBLE', 'UBIGINT', 'BIGINT') THEN json_extract(j, '$.vehicle_NOx')::DOUBLE END AS vehicle_NOx,
    CASE WHEN json_type(j, '$.vehicle_PMx') IN ('DOUBLE', 'UBIGINT', 'BIGINT') THEN json_extract(j, '$.vehicle_PMx')::DOUBLE END AS vehicle_PMx,
    CASE WHEN json_type(j, '$.vehicle_angle') IN ('DOUBLE', 'UBIGINT', 'BIGINT') THEN json_extract(j, '$.vehicle_angle')::DOUBLE END AS vehicle_angle,
    CASE WHEN json_type(j, '$.vehicle_eclass') = 'VARCHAR' THEN json_extract_string(j, '$.vehicle_eclass') END AS vehicle_eclass,
    CASE WHEN json_type(j, '$.vehicle_electricity') IN ('DOUBLE', 'UBIGINT', 'BIGINT') THEN json_extract(j, '$.vehicle_electricity')::DOUBLE END AS vehicle_electricity,
    CASE WHEN json_type(j, '$.vehicle_id') IN ('UBIGINT', 'BIGINT') AND json_extract(j, '$.vehicle_id')::HUGEINT BETWEEN -2147483648 AND 2147483647 THEN json_extract(j, '$.vehicle_id')::INTEGER END AS vehicle_id,
    CASE WHEN json_type(j, '$.vehicle_lane') = 'VARCHAR' THEN json_extract_string(j, '$.vehicle_lane') END AS vehicle_lane,
    CASE WHEN json_type(j, '$.vehicle_fuel') IN ('DOUBLE', 'UBIGINT', 'BIGINT') THEN json_extract(j, '$.vehicle_fuel')::DOUBLE END AS vehicle_fuel,
    CASE WHEN json_type(j, '$.vehicle_noise') IN ('DOUBLE', 'UBIGINT', 'BIGINT') THEN json_extract(j, '$.vehicle_noise')::DOUBLE END AS vehicle_noise,
    CASE WHEN json_type(j, '$.vehicle_pos') IN ('DOUBLE', 'UBIGINT', 'BIGINT') THEN json_extract(j, '$.vehicle_pos')::DOUBLE END AS vehicle_pos,
    CASE WHEN json_type(j, '$.vehicle_route') = 'VARCHAR' THEN json_extract_string(j, '$.vehicle_route') END AS vehicle_route,
    CASE WHEN json_type(j, '$.vehicle_speed') IN ('DOUBLE', 'UBIGINT', 'BIGINT') THEN json_extract(j, '$.vehicle_speed')::DOUBLE END AS vehicle_speed,
    CASE WHEN json_type(j, '$.vehicle_type') = 'VARCHAR' THEN json_extract_string(j, '$.vehicle_type') END AS vehicle_type,
    CASE WHEN json_type(j, '$.vehicle_waiting') IN ('DOUBLE', 'UBIGINT', 'BIGINT') THEN json_extract(j, '$.vehicle_waiting')::DOUBLE END AS vehicle_waiting,
    CASE WHEN json_type(j, '$.vehicle_x') IN ('DOUBLE', 'UBIGINT', 'BIGINT') THEN json_extract(j, '$.vehicle_x')::DOUBLE END AS vehicle_x,
    CASE WHEN json_type(j, '$.vehicle_y') IN ('DOUBLE', 'UBIGINT', 'BIGINT') THEN json_extract(j, '$.vehicle_y')::DOUBLE END AS vehicle_y
  FROM m
)
SELECT timestep_time, vehicle_CO, vehicle_CO2, vehicle_HC, vehicle_NOx, vehicle_PMx, vehicle_angle, vehicle_eclass, vehicle_electricity, vehicle_id, vehicle_lane, vehicle_fuel, vehicle_noise, vehicle_pos, vehicle_route, vehicle_speed, vehicle_type, vehicle_waiting, vehicle_x, vehicle_y, "partition", "offset", timestamp FROM r
