-- Archived purchases keyed by the customer id of the value.
WITH a AS (SELECT * FROM purchase_archive QUALIFY row_number() OVER (PARTITION BY src_partition, src_offset) = 1)
SELECT customerId AS key, src_partition, src_offset, customerId, item, quantity, price, creditCardNumber, store, transactionDate, purchaseKey FROM a
