-- Purchases whose card has fewer than four dash groups.
WITH a AS (SELECT * FROM purchase_archive QUALIFY row_number() OVER (PARTITION BY src_partition, src_offset) = 1)
SELECT * FROM (
  SELECT src_partition, src_offset, customerId,
    CAST(CASE WHEN regexp_replace(creditCardNumber, '-+$', '') = '' THEN 0 ELSE len(string_split(regexp_replace(creditCardNumber, '-+$', ''), '-')) END AS INTEGER) AS parts
  FROM a WHERE creditCardNumber IS NOT NULL) WHERE parts < 4
