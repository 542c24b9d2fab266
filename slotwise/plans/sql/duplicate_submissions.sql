-- Requests repeating the endpoint and body of an earlier request received at most 60 seconds before.
SELECT r.request_id, r.endpoint, r.received_at
FROM booking_requests r
WHERE EXISTS (
  SELECT 1 FROM booking_requests p
  WHERE p.endpoint = r.endpoint AND p.body = r.body
    AND (p.received_at < r.received_at OR (p.received_at = r.received_at AND p.request_id < r.request_id))
    AND r.received_at - p.received_at <= INTERVAL 60 SECOND)
