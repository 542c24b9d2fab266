-- Months in which the customers new in each month booked, by a self-join.
WITH months AS (
    SELECT DISTINCT regexp_replace(client_phone, '[^0-9]', '', 'g') AS phone,
           CAST(date_trunc('month', created_at) AS DATE) AS month
    FROM appointments
    WHERE regexp_matches(client_phone, '[0-9]') AND created_at IS NOT NULL
), first_months AS (
    SELECT phone, min(month) AS first_month FROM months GROUP BY phone
), sizes AS (
    SELECT first_month, count(*) AS new_customers FROM first_months GROUP BY first_month
)
SELECT f.first_month, CAST(date_diff('month', f.first_month, m.month) AS INTEGER) AS months_later,
       count(*) AS customers, count(*) / any_value(s.new_customers) AS share
FROM first_months f JOIN months m USING (phone) JOIN sizes s ON s.first_month = f.first_month
GROUP BY f.first_month, m.month
