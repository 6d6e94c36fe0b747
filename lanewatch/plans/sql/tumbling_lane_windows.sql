-- Each position message with a payload time in its 60 s tumbling window and lane (DuckDB).
WITH m AS (
  SELECT "partition", "offset",
         CASE WHEN value IS NOT NULL AND json_valid(decode(value)) AND json_type(decode(value)) = 'OBJECT'
              THEN decode(value)::JSON END AS j
  FROM fcd_messages
), r AS (
  SELECT "partition", "offset",
    CASE WHEN json_type(j, '$.timestep_time') IN ('DOUBLE', 'UBIGINT', 'BIGINT') THEN json_extract(j, '$.timestep_time')::DOUBLE END AS t,
    CASE WHEN json_type(j, '$.vehicle_lane') = 'VARCHAR' THEN json_extract_string(j, '$.vehicle_lane') END AS lane
  FROM m
)
SELECT "partition", "offset", lane AS laneId,
       to_timestamp(floor(t / 60) * 60) AS window_start, to_timestamp(floor(t / 60) * 60 + 60) AS window_end
FROM r WHERE t IS NOT NULL
