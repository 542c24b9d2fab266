-- One row per phone (digits): latest name and car, booking record, last and next live appointment.
WITH a AS (SELECT *, regexp_replace(client_phone, '[^0-9]', '', 'g') AS phone FROM appointments),
latest AS (SELECT *, row_number() OVER (PARTITION BY phone ORDER BY created_at DESC, id DESC) AS rn FROM a)
SELECT phone, max(client_name) FILTER (WHERE rn = 1), max(car_brand) FILTER (WHERE rn = 1),
       max(car_model) FILTER (WHERE rn = 1), count(*), count(*) FILTER (WHERE status = 'cancelled'),
       max(appointment_date) FILTER (WHERE status <> 'cancelled' AND appointment_date < TIMESTAMP '2025-03-25 12:00:00'),
       min(appointment_date) FILTER (WHERE status <> 'cancelled' AND appointment_date >= TIMESTAMP '2025-03-25 12:00:00')
FROM latest WHERE phone <> '' GROUP BY phone
