-- Each position message in its four 2 min windows sliding 30 s on send time (DuckDB).
WITH m AS (
  SELECT "partition", "offset", timestamp,
         CASE WHEN value IS NOT NULL AND json_valid(decode(value)) AND json_type(decode(value)) = 'OBJECT'
              THEN decode(value)::JSON END AS j
  FROM fcd_messages
), r AS (
  SELECT "partition", "offset", timestamp,
    CASE WHEN json_type(j, '$.vehicle_lane') = 'VARCHAR' THEN json_extract_string(j, '$.vehicle_lane') END AS lane
  FROM m
)
SELECT "partition", "offset", lane AS laneId,
       to_timestamp((floor(epoch_us(timestamp) / 30000000) - s.i) * 30) AS window_start,
       to_timestamp((floor(epoch_us(timestamp) / 30000000) - s.i) * 30 + 120) AS window_end
FROM r CROSS JOIN (VALUES (0), (1), (2), (3)) s(i)
