-- Bigspenders topic keys shared by several records.
WITH a AS (SELECT * FROM purchase_archive QUALIFY row_number() OVER (PARTITION BY src_partition, src_offset) = 1)
SELECT epoch_us(purchaseKey.transactionDate) // 1000 AS key, count(*) AS records
FROM a WHERE price > 5.0 AND NOT isnan(price) AND purchaseKey IS NOT NULL AND purchaseKey.transactionDate IS NOT NULL
GROUP BY 1 HAVING count(*) >= 2
