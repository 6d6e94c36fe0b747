-- Sliding pollution totals on send time, only windows closed by a 20 s watermark at the end of input,
-- strict decoding: quoted numbers accepted, payloads that are not JSON objects rejected (DuckDB).
WITH m AS (
  SELECT timestamp, decode(value) AS s FROM emission_messages
  WHERE value IS NOT NULL AND trim(decode(value)) <> ''
), j AS (
  SELECT timestamp, CASE WHEN json_valid(s) AND json_type(s) = 'OBJECT' THEN s::JSON END AS j FROM m
), r AS (
  SELECT timestamp,
    json_extract_string(j, '$.vehicle_lane') AS lane,
    TRY_CAST(json_extract_string(j, '$.vehicle_CO') AS DOUBLE) AS co,
    TRY_CAST(json_extract_string(j, '$.vehicle_CO2') AS DOUBLE) AS co2,
    TRY_CAST(json_extract_string(j, '$.vehicle_HC') AS DOUBLE) AS hc,
    TRY_CAST(json_extract_string(j, '$.vehicle_NOx') AS DOUBLE) AS nox,
    TRY_CAST(json_extract_string(j, '$.vehicle_PMx') AS DOUBLE) AS pmx,
    TRY_CAST(json_extract_string(j, '$.vehicle_noise') AS DOUBLE) AS noise
  FROM j WHERE j IS NOT NULL
)
, kept AS (SELECT * FROM r WHERE lane IS NOT NULL)
SELECT * FROM (
  SELECT to_timestamp((floor(epoch_us(timestamp) / 30000000) - s.i) * 30) AS date, lane AS laneId,
         sum(co) AS laneCO, sum(co2) AS laneCO2, sum(hc) AS laneHC,
         sum(nox) AS laneNOx, sum(pmx) AS lanePMx, sum(noise) AS laneNoise
  FROM kept CROSS JOIN (VALUES (0), (1), (2), (3)) s(i)
  GROUP BY 1, 2
) WHERE date + INTERVAL 120 SECOND <= (SELECT max(timestamp) - INTERVAL 20 SECOND FROM kept)
