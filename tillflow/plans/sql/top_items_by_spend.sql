-- The ten items with the highest total spend, ties at the boundary kept.
WITH a AS (SELECT * FROM purchase_archive QUALIFY row_number() OVER (PARTITION BY src_partition, src_offset) = 1), scored AS (
  SELECT *, CAST(round(spend) AS BIGINT) * 10 AS points FROM (
    SELECT *, sign(x) * (n + CASE WHEN ((ax * 64 - (n + 0.5)) + ax * 32) + ax * 4 >= 0 THEN 1 ELSE 0 END) / 100.0 AS spend
    FROM (SELECT *, abs(x) AS ax, floor(abs(x) * 100) AS n
          FROM (SELECT *, price * quantity AS x FROM a
                WHERE customerId IS NOT NULL AND quantity IS NOT NULL AND price IS NOT NULL AND NOT isnan(price)))))
SELECT * FROM (
  SELECT CAST(rank() OVER (ORDER BY spend DESC) AS INTEGER) AS rank, item, spend, purchases
  FROM (SELECT item, sum(CAST(round(spend * 100) AS BIGINT)) / 100.0 AS spend, count(*) AS purchases FROM scored WHERE item IS NOT NULL GROUP BY item))
WHERE rank <= 10
