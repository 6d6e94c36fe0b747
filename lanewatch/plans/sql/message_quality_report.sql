-- Per topic and partition: messages, payload defects and redelivered copies (DuckDB).
WITH m AS (
  SELECT topic, "partition", "offset", value,
         CASE WHEN value IS NOT NULL THEN decode(value) END AS s,
         value IS NULL OR octet_length(value) = 0 AS empty
  FROM (SELECT * FROM fcd_messages UNION ALL SELECT * FROM emission_messages)
), v AS (
  SELECT *, CASE WHEN NOT empty AND json_valid(s) THEN json_type(s) = 'OBJECT' ELSE false END AS valid,
         row_number() OVER (PARTITION BY topic, "partition", value ORDER BY "offset") AS copy_no
  FROM m
), g AS (
  SELECT *, CASE WHEN valid THEN s END AS js FROM v
), f AS (
  SELECT topic, "partition", empty, valid, value IS NOT NULL AND copy_no > 1 AS redelivered,
         CASE WHEN valid THEN json_type(js, '$.timestep_time') END AS t_type,
         CASE WHEN valid THEN json_type(js, '$.vehicle_id') END AS id_type,
         CASE WHEN valid AND json_type(js, '$.vehicle_id') IN ('UBIGINT', 'BIGINT')
              THEN json_extract(js, '$.vehicle_id')::HUGEINT END AS id_value,
         CASE WHEN valid THEN json_type(js, '$.vehicle_lane') END AS lane_type,
         CASE WHEN valid AND json_type(js, '$.vehicle_lane') = 'VARCHAR'
              THEN json_extract_string(js, '$.vehicle_lane') END AS lane
  FROM g
)
SELECT topic, "partition",
       count(*) AS messages,
       count(*) FILTER (WHERE empty) AS null_payload,
       count(*) FILTER (WHERE NOT empty AND NOT valid) AS bad_json,
       count(*) FILTER (WHERE valid AND coalesce(t_type NOT IN ('DOUBLE', 'UBIGINT', 'BIGINT'), true)) AS missing_time,
       count(*) FILTER (WHERE valid AND NOT coalesce(id_value BETWEEN -2147483648 AND 2147483647, false)) AS bad_id,
       count(*) FILTER (WHERE valid AND lane = '') AS blank_lane,
       count(*) FILTER (WHERE valid AND coalesce(lane_type <> 'VARCHAR', true)) AS no_lane,
       count(*) FILTER (WHERE redelivered) AS redelivered
FROM f
GROUP BY topic, "partition"
