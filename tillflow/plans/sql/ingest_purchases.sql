-- Keyed purchases from shop requests with all required fields.
SELECT request_id, customerId, item, quantity, price, creditCardNumber, store, t AS transactionDate,
       {'customerId': customerId, 'transactionDate': t} AS purchaseKey, {'customerId': customerId, 'transactionDate': t} AS key
FROM (SELECT *, date_trunc('millisecond', requested_at) AS t FROM buy_requests
      WHERE customerId IS NOT NULL AND creditCardNumber IS NOT NULL AND store IS NOT NULL AND quantity IS NOT NULL AND price IS NOT NULL
      QUALIFY row_number() OVER (PARTITION BY request_id) = 1)
