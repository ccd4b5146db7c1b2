-- Milliseconds since the customer's previous purchase in arrival order.
WITH a AS (SELECT * FROM purchase_archive QUALIFY row_number() OVER (PARTITION BY src_partition, src_offset) = 1)
SELECT src_partition, src_offset, customerId,
       epoch_us(transactionDate) // 1000 - lag(epoch_us(transactionDate) // 1000) OVER (PARTITION BY customerId ORDER BY src_partition, src_offset) AS gap_ms
FROM a WHERE customerId IS NOT NULL AND transactionDate IS NOT NULL
