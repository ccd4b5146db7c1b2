-- Every record of the purchases topic with key and value as text.
SELECT "partition" AS src_partition, "offset" AS src_offset, "timestamp", decode(key) AS key_text, decode(value) AS value_text,
       CAST(coalesce(len(headers), 0) AS INTEGER) AS header_count
FROM purchase_log QUALIFY row_number() OVER (PARTITION BY "partition", "offset") = 1
