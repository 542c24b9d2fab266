-- Blocked days from 2025-03-25 on.
SELECT date FROM busy_dates WHERE date >= DATE '2025-03-25'
