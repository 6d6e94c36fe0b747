-- Sliding reading counts on send time: the windows that every partition has passed by 20 s at the end of input (DuckDB).
WITH m AS (
  SELECT "partition", timestamp, decode(value) AS s FROM fcd_messages
  WHERE value IS NOT NULL AND trim(decode(value)) <> ''
), j AS (
  SELECT "partition", timestamp, CASE WHEN json_valid(s) AND json_type(s) = 'OBJECT' THEN s::JSON END AS j FROM m
), r AS (
  SELECT "partition", timestamp,
    json_extract_string(j, '$.vehicle_lane') AS lane,
    json_extract_string(j, '$.vehicle_id') AS rid,
    TRY_CAST(json_extract_string(j, '$.vehicle_id') AS DOUBLE) AS nid
  FROM j WHERE j IS NOT NULL
), k AS (
  SELECT "partition", timestamp, lane, CASE WHEN rid IS NULL THEN 0 ELSE CAST(nid AS INTEGER) END AS vid
  FROM r
  WHERE rid IS NULL OR (nid IS NOT NULL AND nid = floor(nid) AND abs(nid) <= 2147483647)
)
SELECT * FROM (
SELECT to_timestamp((floor(epoch_us(timestamp) / 30000000) - s.i) * 30) AS date, lane AS laneId,
       CAST(count(*) AS INTEGER) AS vehicleCount
FROM k CROSS JOIN (VALUES (0), (1), (2), (3)) s(i)
WHERE lane IS NOT NULL AND vid <> 0
GROUP BY 1, 2
) WHERE date + INTERVAL 120 SECOND <= (
  SELECT min(latest) - INTERVAL 20 SECOND FROM (SELECT max(timestamp) AS latest FROM k GROUP BY "partition"))
