-- Purchases under a watch-listed key with a unit price above 5.00.
WITH a AS (SELECT * FROM purchase_archive QUALIFY row_number() OVER (PARTITION BY src_partition, src_offset) = 1)
SELECT src_partition, src_offset, key.customerId AS key_customer, customerId, item, price, transactionDate
FROM a WHERE (upper(key.customerId) = 'JOE') AND price > 5.0 AND NOT isnan(price)
