-- Per partition, in offset order over distinct positions: records stamped before an earlier offset's maximum.
WITH pos AS (
  SELECT topic, "partition", "offset", any_value("timestamp") AS ts
  FROM raw_messages GROUP BY topic, "partition", "offset"
), prev AS (
  SELECT *, max(ts) OVER (PARTITION BY topic, "partition" ORDER BY "offset"
                          ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING) AS before_max
  FROM pos
)
SELECT topic, "partition",
       count(*) AS records,
       count(*) FILTER (WHERE ts < before_max) AS late_records,
       coalesce(max(CASE WHEN ts < before_max THEN (epoch_us(before_max) - epoch_us(ts)) / 1e6 END), 0.0)::DOUBLE
         AS max_lateness_seconds
FROM prev
GROUP BY topic, "partition"
