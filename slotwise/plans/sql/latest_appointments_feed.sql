-- The ten bookings with the latest booked times, ties by id.
SELECT * FROM appointments ORDER BY appointment_date DESC, id DESC LIMIT 10
