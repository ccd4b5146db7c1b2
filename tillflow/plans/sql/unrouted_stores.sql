-- Purchases per exact store code that neither region takes.
WITH a AS (SELECT * FROM purchase_archive QUALIFY row_number() OVER (PARTITION BY src_partition, src_offset) = 1)
SELECT store, count(*) AS purchases FROM a WHERE (CASE WHEN upper(store) IN ('SYD', 'BNE') THEN 'north' WHEN upper(store) IN ('MLB', 'ADE', 'PTH') THEN 'south' END) IS NULL GROUP BY store
