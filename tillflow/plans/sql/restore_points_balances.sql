-- Latest balance per partition and key of the points change log, deletions removed.
SELECT "partition", decode(key) AS customerId,
       CAST(CASE WHEN v >= 2147483648 THEN v - 4294967296 ELSE v END AS BIGINT) AS totalPoints
FROM (SELECT "partition", key, value, CAST(('0x' || hex(value)) AS BIGINT) AS v
      FROM points_changelog QUALIFY row_number() OVER (PARTITION BY "partition", key ORDER BY "offset" DESC) = 1)
WHERE value IS NOT NULL
