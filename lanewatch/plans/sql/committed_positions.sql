-- Current committed position per consumer group and partition, with the messages at or past it (DuckDB).
WITH c AS (
  SELECT *, row_number() OVER (PARTITION BY group_id, topic, "partition"
                               ORDER BY committed_at DESC, committed_offset DESC) AS rn
  FROM offset_commits
), p AS (
  SELECT group_id, topic, "partition", committed_offset, committed_at FROM c WHERE rn = 1
), m AS (
  SELECT topic, "partition", "offset" FROM fcd_messages
  UNION ALL SELECT topic, "partition", "offset" FROM emission_messages
)
SELECT p.group_id, p.topic, p."partition", p.committed_offset, p.committed_at,
       CAST(count(m."offset") AS BIGINT) AS backlog
FROM p LEFT JOIN m ON m.topic = p.topic AND m."partition" = p."partition" AND m."offset" >= p.committed_offset
GROUP BY ALL
