-- Sliding reading counts over the position messages group lane-traffic-sliding has not consumed (DuckDB).
WITH c AS (
  SELECT *, row_number() OVER (PARTITION BY group_id, topic, "partition"
                               ORDER BY committed_at DESC, committed_offset DESC) AS rn
  FROM offset_commits WHERE group_id = 'lane-traffic-sliding'
), p AS (
  SELECT topic, "partition", committed_offset FROM c WHERE rn = 1
), m AS (
  SELECT f.timestamp, decode(f.value) AS s
  FROM fcd_messages f LEFT JOIN p ON p.topic = f.topic AND p."partition" = f."partition"
  WHERE f.value IS NOT NULL AND trim(decode(f.value)) <> ''
    AND (p.committed_offset IS NULL OR f."offset" >= p.committed_offset)
), j AS (
  SELECT timestamp, CASE WHEN json_valid(s) AND json_type(s) = 'OBJECT' THEN s::JSON END AS j FROM m
), r AS (
  SELECT timestamp,
    json_extract_string(j, '$.vehicle_lane') AS lane,
    json_extract_string(j, '$.vehicle_id') AS rid,
    TRY_CAST(json_extract_string(j, '$.vehicle_id') AS DOUBLE) AS nid
  FROM j WHERE j IS NOT NULL
), k AS (
  SELECT timestamp, lane, CASE WHEN rid IS NULL THEN 0 ELSE CAST(nid AS INTEGER) END AS vid
  FROM r
  WHERE rid IS NULL OR (nid IS NOT NULL AND nid = floor(nid) AND abs(nid) <= 2147483647)
)
SELECT to_timestamp((floor(epoch_us(timestamp) / 30000000) - s.i) * 30) AS date, lane AS laneId,
       CAST(count(*) AS INTEGER) AS vehicleCount
FROM k CROSS JOIN (VALUES (0), (1), (2), (3)) s(i)
WHERE lane IS NOT NULL AND vid <> 0
GROUP BY 1, 2
