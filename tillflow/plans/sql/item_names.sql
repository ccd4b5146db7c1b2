-- Record key and item name of each archived purchase.
WITH a AS (SELECT * FROM purchase_archive QUALIFY row_number() OVER (PARTITION BY src_partition, src_offset) = 1)
SELECT src_partition, src_offset, key, item FROM a
