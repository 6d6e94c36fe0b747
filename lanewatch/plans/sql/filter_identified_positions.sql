-- Position readings with a non-null lane and a vehicle id other than 0 or null (DuckDB).
WITH m AS (
  SELECT "partition", "offset", timestamp,
         CASE WHEN value IS NOT NULL AND json_valid(decode(value)) AND json_type(decode(value)) = 'OBJECT'
              THEN decode(value)::JSON END AS j
  FROM fcd_messages
), r AS (
  SELECT "partition", "offset", timestamp,
    CASE WHEN json_type(j, '$.timestep_time') IN ('DOUBLE', 'UBIGINT', 'BIGINT') THEN json_extract(j, '$.timestep_time')::DOUBLE END AS timestep_time,
    CASE WHEN json_type(j, '$.vehicle_id') IN ('UBIGINT', 'BIGINT') AND json_extract(j, '$.vehicle_id')::HUGEINT BETWEEN -2147483648 AND 2147483647 THEN json_extract(j, '$.vehicle_id')::INTEGER END AS vehicle_id,
    CASE WHEN json_type(j, '$.vehicle_lane') = 'VARCHAR' THEN json_extract_string(j, '$.vehicle_lane') END AS vehicle_lane
  FROM m
)
SELECT "partition", "offset", vehicle_lane, vehicle_id, timestep_time FROM r
WHERE vehicle_lane IS NOT NULL AND vehicle_id IS NOT NULL AND vehicle_id <> 0
