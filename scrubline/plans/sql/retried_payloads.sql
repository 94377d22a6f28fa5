-- Equal (partition, key, value) bytes at two or more distinct offsets.
SELECT "partition", "key", "value",
       count(DISTINCT "offset") AS copies,
       min("offset") AS first_offset,
       max("offset") AS last_offset
FROM raw_messages
GROUP BY "partition", "key", "value"
HAVING count(DISTINCT "offset") >= 2
