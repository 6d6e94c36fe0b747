-- Sliding pollution totals on payload time; late readings (20 s watermark over arrival order) miss closed windows (DuckDB).
WITH m AS (
  SELECT "partition", "offset", timestamp,
         CASE WHEN value IS NOT NULL AND json_valid(decode(value)) AND json_type(decode(value)) = 'OBJECT'
              THEN decode(value)::JSON END AS j
  FROM emission_messages
), r AS (
  SELECT "partition", "offset", timestamp,
    CASE WHEN json_type(j, '$.timestep_time') IN ('DOUBLE', 'UBIGINT', 'BIGINT') THEN json_extract(j, '$.timestep_time')::DOUBLE END AS t,
    CASE WHEN json_type(j, '$.vehicle_lane') = 'VARCHAR' THEN json_extract_string(j, '$.vehicle_lane') END AS lane,
    CASE WHEN json_type(j, '$.vehicle_CO') IN ('DOUBLE', 'UBIGINT', 'BIGINT') THEN json_extract(j, '$.vehicle_CO')::DOUBLE END AS co,
    CASE WHEN json_type(j, '$.vehicle_CO2') IN ('DOUBLE', 'UBIGINT', 'BIGINT') THEN json_extract(j, '$.vehicle_CO2')::DOUBLE END AS co2,
    CASE WHEN json_type(j, '$.vehicle_HC') IN ('DOUBLE', 'UBIGINT', 'BIGINT') THEN json_extract(j, '$.vehicle_HC')::DOUBLE END AS hc,
    CASE WHEN json_type(j, '$.vehicle_NOx') IN ('DOUBLE', 'UBIGINT', 'BIGINT') THEN json_extract(j, '$.vehicle_NOx')::DOUBLE END AS nox,
    CASE WHEN json_type(j, '$.vehicle_PMx') IN ('DOUBLE', 'UBIGINT', 'BIGINT') THEN json_extract(j, '$.vehicle_PMx')::DOUBLE END AS pmx,
    CASE WHEN json_type(j, '$.vehicle_noise') IN ('DOUBLE', 'UBIGINT', 'BIGINT') THEN json_extract(j, '$.vehicle_noise')::DOUBLE END AS noise
  FROM m
), k AS (
  SELECT * FROM r WHERE t IS NOT NULL AND lane IS NOT NULL
), w AS (
  SELECT *, max(t) OVER (ORDER BY timestamp, "partition", "offset"
                         ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING) - 20 AS wm
  FROM k
)
, pairs AS (
  SELECT lane, floor(t / 30) * 30 - 30 * s.i AS start, co, co2, hc, nox, pmx, noise
  FROM w CROSS JOIN (VALUES (0), (1), (2), (3)) s(i)
  WHERE NOT (wm IS NOT NULL AND t < wm AND floor(t / 30) * 30 - 30 * s.i + 120 <= wm)
)
SELECT to_timestamp(start) AS date, lane AS laneId,
       sum(co) AS laneCO, sum(co2) AS laneCO2, sum(hc) AS laneHC,
       sum(nox) AS laneNOx, sum(pmx) AS lanePMx, sum(noise) AS laneNoise
FROM pairs
GROUP BY start, lane
HAVING start + 120 <= (SELECT max(t) - 20 FROM k)
