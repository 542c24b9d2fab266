-- Raw hits with address, agent and referer defaults, times cut to whole seconds.
SELECT hit_id, coalesce(remote_addr, 'unknown') AS ip_address, coalesce(user_agent, 'Unknown') AS user_agent,
       coalesce(referer, 'Direct') AS page_visited,
       date_trunc('second', received_at) AS visit_time, date_trunc('second', received_at) AS created_at
FROM visit_hits
