-- Masked archived purchases with a unit price strictly above 5.00.
WITH a AS (SELECT * FROM purchase_archive QUALIFY row_number() OVER (PARTITION BY src_partition, src_offset) = 1)
SELECT src_partition, src_offset, customerId, item, quantity, price, CASE WHEN creditCardNumber IS NULL THEN NULL WHEN regexp_replace(creditCardNumber, '-+$', '') = '' OR len(string_split(regexp_replace(creditCardNumber, '-+$', ''), '-')) < 4 THEN 'xxxx' ELSE 'xxxx-xxxx-xxxx-' || string_split(regexp_replace(creditCardNumber, '-+$', ''), '-')[4] END AS creditCardNumber, store, transactionDate, purchaseKey, key FROM a WHERE price > 5.0 AND NOT isnan(price)
