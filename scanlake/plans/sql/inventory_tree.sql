-- Inventory nested as environment, hosts and databases.
WITH b AS (SELECT COALESCE(env, '') AS env, COALESCE(hostname, '') AS hostname, COALESCE(sid, '') AS sid FROM inventory),
h AS (SELECT env, hostname, list(sid ORDER BY sid) AS databases FROM b GROUP BY env, hostname)
SELECT env, list({'hostname': hostname, 'databases': databases} ORDER BY hostname) AS hosts FROM h GROUP BY env
