-- Sorted inventory with flags on rows starting an environment or a host.
WITH b AS (SELECT COALESCE(env, '') AS env, COALESCE(hostname, '') AS hostname, COALESCE(sid, '') AS sid FROM inventory),
n AS (SELECT row_number() OVER (ORDER BY env, hostname, sid) AS row_no, env, hostname, sid FROM b)
SELECT row_no, env, hostname, sid, row_no = min(row_no) OVER (PARTITION BY env) AS starts_env,
       row_no = min(row_no) OVER (PARTITION BY env, hostname) AS starts_host FROM n
