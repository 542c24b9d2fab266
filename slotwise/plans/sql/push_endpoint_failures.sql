-- Deliveries, failures and failure share per push endpoint, most failing first.
SELECT r.endpoint, count(*) AS deliveries, count(*) FILTER (WHERE http_code NOT BETWEEN 200 AND 299) AS failures,
       count(*) FILTER (WHERE http_code NOT BETWEEN 200 AND 299) / count(*) AS failure_share,
       EXISTS (SELECT 1 FROM push_subscriptions s WHERE s.endpoint = r.endpoint AND s.active = 1) AS active
FROM delivery_results r GROUP BY r.endpoint ORDER BY failure_share DESC, r.endpoint
