-- The five highest ids with the table-check columns.
SELECT id, client_name, client_phone, service, appointment_date, status
FROM appointments ORDER BY id DESC LIMIT 5
