-- Customer ids that differ only in letter case.
WITH a AS (SELECT * FROM purchase_archive QUALIFY row_number() OVER (PARTITION BY src_partition, src_offset) = 1)
SELECT upper(customerId) AS customer_upper, count(DISTINCT customerId) AS spellings, count(*) AS purchases
FROM a WHERE customerId IS NOT NULL GROUP BY 1 HAVING count(DISTINCT customerId) >= 2
