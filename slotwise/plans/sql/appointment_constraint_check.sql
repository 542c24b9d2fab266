-- First storage constraint each booking row breaks, in column order.
SELECT id, CASE
    WHEN id IS NULL THEN 'null:id'
    WHEN client_name IS NULL THEN 'null:client_name'
    WHEN length(client_name) > 100 THEN 'too_long:client_name'
    WHEN client_phone IS NULL THEN 'null:client_phone'
    WHEN length(client_phone) > 20 THEN 'too_long:client_phone'
    WHEN car_brand IS NULL THEN 'null:car_brand'
    WHEN length(car_brand) > 50 THEN 'too_long:car_brand'
    WHEN car_model IS NULL THEN 'null:car_model'
    WHEN length(car_model) > 50 THEN 'too_long:car_model'
    WHEN service IS NULL THEN 'null:service'
    WHEN length(service) > 100 THEN 'too_long:service'
    WHEN appointment_date IS NULL THEN 'null:appointment_date'
    WHEN octet_length(encode(additional_info)) > 65535 THEN 'too_long:additional_info'
    WHEN status IS NOT NULL AND status NOT IN ('pending', 'confirmed', 'completed', 'cancelled')
      THEN 'bad_status' END AS violation
FROM appointments
