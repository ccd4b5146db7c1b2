-- Invalid records per rejection reason.
WITH raw AS (
  SELECT "partition" AS src_partition, "offset" AS src_offset, "timestamp", key, value,
         CASE WHEN key IS NOT NULL THEN decode(key) END AS ks, CASE WHEN value IS NOT NULL THEN decode(value) END AS vs
  FROM purchase_log QUALIFY row_number() OVER (PARTITION BY "partition", "offset") = 1),
parsed AS (
  SELECT *, CASE WHEN json_valid(ks) THEN ks END AS kj, CASE WHEN json_valid(vs) THEN vs END AS vj FROM raw),
kinds AS (
  SELECT *, coalesce(json_type(kj) = 'OBJECT', false) AS k_obj, coalesce(json_type(vj) = 'OBJECT', false) AS v_obj,
    json_type(kj, '$.customerId') AS kc_t, json_type(kj, '$.transactionDate') AS kd_t,
    json_type(vj, '$.customerId') AS c_t, json_type(vj, '$.item') AS i_t, json_type(vj, '$.quantity') AS q_t,
    json_type(vj, '$.price') AS p_t, json_type(vj, '$.creditCardNumber') AS card_t, json_type(vj, '$.store') AS st_t,
    json_type(vj, '$.transactionDate') AS d_t, json_type(vj, '$.purchaseKey') AS pk_t,
    json_type(vj, '$.purchaseKey.customerId') AS pkc_t, json_type(vj, '$.purchaseKey.transactionDate') AS pkd_t
  FROM parsed),
typed AS (
  SELECT *,
    CASE WHEN kc_t = 'VARCHAR' THEN json_extract_string(kj, '$.customerId') END AS kc,
    date_trunc('millisecond', CASE WHEN kd_t = 'VARCHAR' AND regexp_matches(json_extract_string(kj, '$.transactionDate'), '^[0-9]{4}-[0-9]{2}-[0-9]{2}T[0-9]{2}:[0-9]{2}:[0-9]{2}(\.[0-9]{1,9})?(Z|[+-][0-9]{2}:[0-9]{2})$') THEN TRY_CAST(json_extract_string(kj, '$.transactionDate') AS TIMESTAMPTZ) WHEN kd_t IN ('UBIGINT', 'BIGINT') AND TRY_CAST(json_extract(kj, '$.transactionDate') AS BIGINT) BETWEEN -62135596800000 AND 253402300799999 THEN timezone('UTC', epoch_ms(TRY_CAST(json_extract(kj, '$.transactionDate') AS BIGINT))) END) AS kd,
    CASE WHEN c_t = 'VARCHAR' THEN json_extract_string(vj, '$.customerId') END AS customerId,
    CASE WHEN i_t = 'VARCHAR' THEN json_extract_string(vj, '$.item') END AS item,
    CASE WHEN q_t IN ('UBIGINT', 'BIGINT') THEN TRY_CAST(json_extract(vj, '$.quantity') AS INTEGER) END AS quantity,
    CASE WHEN p_t IN ('UBIGINT', 'BIGINT', 'HUGEINT', 'DOUBLE') THEN TRY_CAST(json_extract(vj, '$.price') AS DOUBLE) END AS price,
    CASE WHEN card_t = 'VARCHAR' THEN json_extract_string(vj, '$.creditCardNumber') END AS creditCardNumber,
    CASE WHEN st_t = 'VARCHAR' THEN json_extract_string(vj, '$.store') END AS store,
    date_trunc('millisecond', CASE WHEN d_t = 'VARCHAR' AND regexp_matches(json_extract_string(vj, '$.transactionDate'), '^[0-9]{4}-[0-9]{2}-[0-9]{2}T[0-9]{2}:[0-9]{2}:[0-9]{2}(\.[0-9]{1,9})?(Z|[+-][0-9]{2}:[0-9]{2})$') THEN TRY_CAST(json_extract_string(vj, '$.transactionDate') AS TIMESTAMPTZ) WHEN d_t IN ('UBIGINT', 'BIGINT') AND TRY_CAST(json_extract(vj, '$.transactionDate') AS BIGINT) BETWEEN -62135596800000 AND 253402300799999 THEN timezone('UTC', epoch_ms(TRY_CAST(json_extract(vj, '$.transactionDate') AS BIGINT))) END) AS transactionDate,
    CASE WHEN pkc_t = 'VARCHAR' THEN json_extract_string(vj, '$.purchaseKey.customerId') END AS pkc,
    date_trunc('millisecond', CASE WHEN pkd_t = 'VARCHAR' AND regexp_matches(json_extract_string(vj, '$.purchaseKey.transactionDate'), '^[0-9]{4}-[0-9]{2}-[0-9]{2}T[0-9]{2}:[0-9]{2}:[0-9]{2}(\.[0-9]{1,9})?(Z|[+-][0-9]{2}:[0-9]{2})$') THEN TRY_CAST(json_extract_string(vj, '$.purchaseKey.transactionDate') AS TIMESTAMPTZ) WHEN pkd_t IN ('UBIGINT', 'BIGINT') AND TRY_CAST(json_extract(vj, '$.purchaseKey.transactionDate') AS BIGINT) BETWEEN -62135596800000 AND 253402300799999 THEN timezone('UTC', epoch_ms(TRY_CAST(json_extract(vj, '$.purchaseKey.transactionDate') AS BIGINT))) END) AS pkd
  FROM kinds),
judged AS (
  SELECT *, CASE
    WHEN key IS NULL THEN 'null_key'
    WHEN value IS NULL THEN 'null_value'
    WHEN NOT k_obj THEN 'malformed_key'
    WHEN NOT v_obj THEN 'malformed_value'
    WHEN (kc_t IS NULL OR kc_t = 'NULL') OR (kd_t IS NULL OR kd_t = 'NULL') OR (c_t IS NULL OR c_t = 'NULL') OR (q_t IS NULL OR q_t = 'NULL') OR (p_t IS NULL OR p_t = 'NULL') OR (card_t IS NULL OR card_t = 'NULL')
      OR (st_t IS NULL OR st_t = 'NULL') OR (d_t IS NULL OR d_t = 'NULL') OR (pk_t IS NULL OR pk_t = 'NULL')
      OR (pk_t = 'OBJECT' AND ((pkc_t IS NULL OR pkc_t = 'NULL') OR (pkd_t IS NULL OR pkd_t = 'NULL'))) THEN 'missing_field'
    WHEN kc IS NULL OR kd IS NULL OR customerId IS NULL OR creditCardNumber IS NULL OR store IS NULL OR quantity IS NULL
      OR price IS NULL OR transactionDate IS NULL OR pk_t <> 'OBJECT' OR pkc IS NULL OR pkd IS NULL
      OR NOT (i_t IS NULL OR i_t IN ('NULL', 'VARCHAR')) THEN 'bad_type'
    WHEN isnan(price) OR isinf(price) THEN 'non_finite_price' END AS reason
  FROM typed),
decoded AS (
  SELECT src_partition, src_offset, customerId, item, quantity, price, creditCardNumber, store, transactionDate,
         {'customerId': pkc, 'transactionDate': pkd} AS purchaseKey, {'customerId': kc, 'transactionDate': kd} AS key,
         "timestamp", key AS key_bytes, value AS value_bytes
  FROM judged WHERE reason IS NULL)
SELECT reason, count(*) AS records FROM judged WHERE reason IS NOT NULL GROUP BY reason
