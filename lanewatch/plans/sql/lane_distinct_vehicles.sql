-- Exact distinct vehicle ids per lane and 60 s tumbling payload-time window (DuckDB).
WITH m AS (
  SELECT CASE WHEN value IS NOT NULL AND json_valid(decode(value)) AND json_type(decode(value)) = 'OBJECT'
              THEN decode(value)::JSON END AS j
  FROM fcd_messages
), r AS (
  SELECT
    CASE WHEN json_type(j, '$.timestep_time') IN ('DOUBLE', 'UBIGINT', 'BIGINT') THEN json_extract(j, '$.timestep_time')::DOUBLE END AS t,
    CASE WHEN json_type(j, '$.vehicle_lane') = 'VARCHAR' THEN json_extract_string(j, '$.vehicle_lane') END AS lane,
    CASE WHEN json_type(j, '$.vehicle_id') IN ('UBIGINT', 'BIGINT')
          AND json_extract(j, '$.vehicle_id')::HUGEINT BETWEEN -2147483648 AND 2147483647
         THEN json_extract(j, '$.vehicle_id')::INTEGER END AS vid
  FROM m
)
SELECT to_timestamp(floor(t / 60) * 60) AS date, lane AS laneId, CAST(count(DISTINCT vid) AS INTEGER) AS vehicleCount
FROM r WHERE t IS NOT NULL
GROUP BY 1, 2
