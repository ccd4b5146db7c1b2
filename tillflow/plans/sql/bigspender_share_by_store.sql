-- Share of purchases above 5.00 per upper-cased store.
WITH a AS (SELECT * FROM purchase_archive QUALIFY row_number() OVER (PARTITION BY src_partition, src_offset) = 1)
SELECT upper(store) AS store, count(*) AS purchases, CAST(sum(CASE WHEN price > 5.0 THEN 1 ELSE 0 END) AS BIGINT) AS big_spenders,
       sum(CASE WHEN price > 5.0 THEN 1 ELSE 0 END) / count(*) AS share
FROM a WHERE price IS NOT NULL AND NOT isnan(price) GROUP BY 1
