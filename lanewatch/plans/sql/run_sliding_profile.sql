-- Both sliding result tables stacked: closed pollution-total and reading-count windows (DuckDB).
WITH e AS (
  SELECT timestamp, decode(value) AS s FROM emission_messages
  WHERE value IS NOT NULL AND trim(decode(value)) <> ''
), ej AS (
  SELECT timestamp, CASE WHEN json_valid(s) AND json_type(s) = 'OBJECT' THEN s::JSON END AS j FROM e
), er AS (
  SELECT timestamp, json_extract_string(j, '$.vehicle_lane') AS lane,
    TRY_CAST(json_extract_string(j, '$.vehicle_CO') AS DOUBLE) AS co,
    TRY_CAST(json_extract_string(j, '$.vehicle_CO2') AS DOUBLE) AS co2,
    TRY_CAST(json_extract_string(j, '$.vehicle_HC') AS DOUBLE) AS hc,
    TRY_CAST(json_extract_string(j, '$.vehicle_NOx') AS DOUBLE) AS nox,
    TRY_CAST(json_extract_string(j, '$.vehicle_PMx') AS DOUBLE) AS pmx,
    TRY_CAST(json_extract_string(j, '$.vehicle_noise') AS DOUBLE) AS noise
  FROM ej WHERE j IS NOT NULL
), ekept AS (SELECT * FROM er WHERE lane IS NOT NULL),
f AS (
  SELECT timestamp, decode(value) AS s FROM fcd_messages
  WHERE value IS NOT NULL AND trim(decode(value)) <> ''
), fj AS (
  SELECT timestamp, CASE WHEN json_valid(s) AND json_type(s) = 'OBJECT' THEN s::JSON END AS j FROM f
), fr AS (
  SELECT timestamp, json_extract_string(j, '$.vehicle_lane') AS lane,
    json_extract_string(j, '$.vehicle_id') AS rid,
    TRY_CAST(json_extract_string(j, '$.vehicle_id') AS DOUBLE) AS nid
  FROM fj WHERE j IS NOT NULL
), fk AS (
  SELECT timestamp, lane, CASE WHEN rid IS NULL THEN 0 ELSE CAST(nid AS INTEGER) END AS vid
  FROM fr WHERE rid IS NULL OR (nid IS NOT NULL AND nid = floor(nid) AND abs(nid) <= 2147483647)
), fkept AS (SELECT * FROM fk WHERE lane IS NOT NULL AND vid <> 0),
p AS (
  SELECT to_timestamp((floor(epoch_us(timestamp) / 30000000) - s.i) * 30) AS date, lane AS laneId,
         sum(co) AS laneCO, sum(co2) AS laneCO2, sum(hc) AS laneHC,
         sum(nox) AS laneNOx, sum(pmx) AS lanePMx, sum(noise) AS laneNoise
  FROM ekept CROSS JOIN (VALUES (0), (1), (2), (3)) s(i)
  GROUP BY 1, 2
), t AS (
  SELECT to_timestamp((floor(epoch_us(timestamp) / 30000000) - s.i) * 30) AS date, lane AS laneId,
         CAST(count(*) AS INTEGER) AS vehicleCount
  FROM fkept CROSS JOIN (VALUES (0), (1), (2), (3)) s(i)
  GROUP BY 1, 2
)
SELECT 'pollution' AS table_name, date, laneId, CAST(NULL AS INTEGER) AS vehicleCount,
       laneCO, laneCO2, laneHC, laneNOx, lanePMx, laneNoise
FROM p WHERE date + INTERVAL 120 SECOND <= (SELECT max(timestamp) - INTERVAL 20 SECOND FROM ekept)
UNION ALL
SELECT 'traffic' AS table_name, date, laneId, vehicleCount,
       CAST(NULL AS DOUBLE), CAST(NULL AS DOUBLE), CAST(NULL AS DOUBLE), CAST(NULL AS DOUBLE), CAST(NULL AS DOUBLE), CAST(NULL AS DOUBLE)
FROM t WHERE date + INTERVAL 120 SECOND <= (SELECT max(timestamp) - INTERVAL 20 SECOND FROM fkept)
