-- Mean of the six measures per lane over 2 min windows sliding 30 s on payload time (DuckDB).
WITH m AS (
  SELECT CASE WHEN value IS NOT NULL AND json_valid(decode(value)) AND json_type(decode(value)) = 'OBJECT'
              THEN decode(value)::JSON END AS j
  FROM emission_messages
), r AS (
  SELECT
    CASE WHEN json_type(j, '$.timestep_time') IN ('DOUBLE', 'UBIGINT', 'BIGINT') THEN json_extract(j, '$.timestep_time')::DOUBLE END AS t,
    CASE WHEN json_type(j, '$.vehicle_lane') = 'VARCHAR' THEN json_extract_string(j, '$.vehicle_lane') END AS lane,
    CASE WHEN json_type(j, '$.vehicle_CO') IN ('DOUBLE', 'UBIGINT', 'BIGINT') THEN json_extract(j, '$.vehicle_CO')::DOUBLE END AS co,
    CASE WHEN json_type(j, '$.vehicle_CO2') IN ('DOUBLE', 'UBIGINT', 'BIGINT') THEN json_extract(j, '$.vehicle_CO2')::DOUBLE END AS co2,
    CASE WHEN json_type(j, '$.vehicle_HC') IN ('DOUBLE', 'UBIGINT', 'BIGINT') THEN json_extract(j, '$.vehicle_HC')::DOUBLE END AS hc,
    CASE WHEN json_type(j, '$.vehicle_NOx') IN ('DOUBLE', 'UBIGINT', 'BIGINT') THEN json_extract(j, '$.vehicle_NOx')::DOUBLE END AS nox,
    CASE WHEN json_type(j, '$.vehicle_PMx') IN ('DOUBLE', 'UBIGINT', 'BIGINT') THEN json_extract(j, '$.vehicle_PMx')::DOUBLE END AS pmx,
    CASE WHEN json_type(j, '$.vehicle_noise') IN ('DOUBLE', 'UBIGINT', 'BIGINT') THEN json_extract(j, '$.vehicle_noise')::DOUBLE END AS noise
  FROM m
)
SELECT to_timestamp((floor(t / 30) - s.i) * 30) AS date, lane AS laneId,
       avg(co) AS laneCO, avg(co2) AS laneCO2, avg(hc) AS laneHC,
       avg(nox) AS laneNOx, avg(pmx) AS lanePMx, avg(noise) AS laneNoise
FROM r CROSS JOIN (VALUES (0), (1), (2), (3)) s(i) WHERE t IS NOT NULL
GROUP BY 1, 2
