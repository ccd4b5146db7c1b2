-- Shop requests received more than once.
SELECT request_id, count(*) AS copies FROM buy_requests GROUP BY request_id HAVING count(*) > 1
