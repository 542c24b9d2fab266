-- Hits stored once per hit_id with defaults, constraint breakers left out, new ids in arrival order.
WITH once AS (SELECT DISTINCT ON (hit_id) * FROM visit_hits),
filled AS (
  SELECT hit_id, received_at, coalesce(remote_addr, 'unknown') AS ip_address,
         coalesce(user_agent, 'Unknown') AS user_agent, coalesce(referer, 'Direct') AS page_visited,
         date_trunc('second', received_at) AS t
  FROM once),
ok AS (
  SELECT * FROM filled
  WHERE length(ip_address) <= 45 AND octet_length(encode(user_agent)) <= 65535
    AND length(page_visited) <= 500)
SELECT (SELECT coalesce(max(id), 0) FROM site_visits) + row_number() OVER (ORDER BY received_at, hit_id) AS id,
       ip_address, user_agent, page_visited, t AS visit_time, t AS created_at
FROM ok
