-- Consecutive ids above the stored maximum, in (received_at, request_id) order.
SELECT request_id,
       (SELECT coalesce(max(id), 0) FROM appointments)
         + row_number() OVER (ORDER BY received_at, request_id) AS id
FROM booking_requests
