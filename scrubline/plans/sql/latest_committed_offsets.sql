-- Per (topic, partition): the commit with the latest committed_at, ties to the larger offset.
SELECT topic, "partition",
       arg_max("offset", (committed_at, "offset")) AS "offset",
       max(committed_at) AS committed_at
FROM committed_offsets
GROUP BY topic, "partition"
