-- First storage constraint each stored visit breaks.
SELECT id, CASE
    WHEN id IS NULL THEN 'null:id'
    WHEN length(ip_address) > 45 THEN 'too_long:ip_address'
    WHEN octet_length(encode(user_agent)) > 65535 THEN 'too_long:user_agent'
    WHEN length(page_visited) > 500 THEN 'too_long:page_visited' END AS violation
FROM site_visits
