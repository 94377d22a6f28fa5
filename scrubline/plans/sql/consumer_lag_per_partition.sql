-- Per topic partition: offset range, effective commit, lag and pending distinct offsets.
WITH eff AS (
  SELECT topic, "partition", arg_max("offset", (committed_at, "offset")) AS committed_offset
  FROM committed_offsets GROUP BY topic, "partition"
), pos AS (
  SELECT DISTINCT topic, "partition", "offset" FROM raw_messages
)
SELECT p.topic, p."partition",
       min(p."offset") AS first_offset,
       max(p."offset") + 1 AS end_offset,
       any_value(e.committed_offset) AS committed_offset,
       max(p."offset") + 1 - coalesce(any_value(e.committed_offset), min(p."offset")) AS lag,
       count(*) FILTER (WHERE e.committed_offset IS NULL OR p."offset" >= e.committed_offset) AS pending_records
FROM pos p LEFT JOIN eff e ON p.topic = e.topic AND p."partition" = e."partition"
GROUP BY p.topic, p."partition"
