-- The bookings table under its fixed columns.
SELECT id, client_name, client_phone, car_brand, car_model, service, appointment_date, additional_info,
       status, created_at, updated_at
FROM appointments
