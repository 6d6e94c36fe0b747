-- Position readings behind a 20 s watermark over arrival order (timestamp, partition, offset) (DuckDB).
WITH m AS (
  SELECT "partition", "offset", timestamp,
         CASE WHEN value IS NOT NULL AND json_valid(decode(value)) AND json_type(decode(value)) = 'OBJECT'
              THEN decode(value)::JSON END AS j
  FROM fcd_messages
), r AS (
  SELECT "partition", "offset", timestamp,
    CASE WHEN json_type(j, '$.timestep_time') IN ('DOUBLE', 'UBIGINT', 'BIGINT') THEN json_extract(j, '$.timestep_time')::DOUBLE END AS t,
    CASE WHEN json_type(j, '$.vehicle_lane') = 'VARCHAR' THEN json_extract_string(j, '$.vehicle_lane') END AS lane
  FROM m
), k AS (
  SELECT * FROM r WHERE t IS NOT NULL AND lane IS NOT NULL
), w AS (
  SELECT *, max(t) OVER (ORDER BY timestamp, "partition", "offset"
                         ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING) - 20 AS wm
  FROM k
)
SELECT "partition", "offset", lane AS laneId, to_timestamp(t) AS event_time, to_timestamp(wm) AS watermark,
       wm - t AS lateness_s,
       CAST(CAST(floor(t / 30) * 30 + 120 <= wm AS INTEGER) + CAST(floor(t / 30) * 30 + 90 <= wm AS INTEGER)
            + CAST(floor(t / 30) * 30 + 60 <= wm AS INTEGER) + CAST(floor(t / 30) * 30 + 30 <= wm AS INTEGER) AS INTEGER) AS closed_windows
FROM w WHERE wm IS NOT NULL AND t < wm
