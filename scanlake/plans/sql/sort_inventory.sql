-- Inventory rows numbered in (env, hostname, sid) order.
WITH b AS (SELECT COALESCE(env, '') AS env, COALESCE(hostname, '') AS hostname, COALESCE(sid, '') AS sid FROM inventory)
SELECT row_number() OVER (ORDER BY env, hostname, sid) AS position, env, hostname, sid FROM b
