-- Purchases whose record key, nested key and value disagree on customer or date.
WITH a AS (SELECT * FROM purchase_archive QUALIFY row_number() OVER (PARTITION BY src_partition, src_offset) = 1)
SELECT * FROM (
  SELECT src_partition, src_offset,
    NOT ((key.customerId IS NOT DISTINCT FROM purchaseKey.customerId) AND (purchaseKey.customerId IS NOT DISTINCT FROM customerId)) AS customer_differs,
    NOT ((key.transactionDate IS NOT DISTINCT FROM purchaseKey.transactionDate) AND (purchaseKey.transactionDate IS NOT DISTINCT FROM transactionDate)) AS date_differs
  FROM a) WHERE customer_differs OR date_differs
