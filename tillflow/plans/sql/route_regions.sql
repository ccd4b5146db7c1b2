-- Masked archived purchases of the north and south regions, first match wins.
WITH a AS (SELECT * FROM purchase_archive QUALIFY row_number() OVER (PARTITION BY src_partition, src_offset) = 1)
SELECT * FROM (SELECT CASE WHEN upper(store) IN ('SYD', 'BNE') THEN 'north' WHEN upper(store) IN ('MLB', 'ADE', 'PTH') THEN 'south' END AS region, src_partition, src_offset, customerId, item, quantity, price, CASE WHEN creditCardNumber IS NULL THEN NULL WHEN regexp_replace(creditCardNumber, '-+$', '') = '' OR len(string_split(regexp_replace(creditCardNumber, '-+$', ''), '-')) < 4 THEN 'xxxx' ELSE 'xxxx-xxxx-xxxx-' || string_split(regexp_replace(creditCardNumber, '-+$', ''), '-')[4] END AS creditCardNumber, store, transactionDate, purchaseKey, key FROM a) WHERE region IS NOT NULL
