-- Identical key and value bytes delivered at several offsets of one partition.
SELECT "partition" AS src_partition, min("offset") AS first_offset, max("offset") AS last_offset, count(DISTINCT "offset") AS copies
FROM purchase_log WHERE value IS NOT NULL GROUP BY "partition", key, value HAVING count(DISTINCT "offset") >= 2
