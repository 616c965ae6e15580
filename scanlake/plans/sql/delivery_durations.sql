-- Stages of each load attempt between the earliest events of its points.
WITH p AS (SELECT load_id, attempt, min(logged_at) FILTER (load_status IN ('LS', 'RS')) AS a, min(logged_at) FILTER (load_status IN ('LE', 'RE')) AS b,
                  min(logged_at) FILTER (load_status = 'AE') AS c, min(logged_at) FILTER (load_status = 'FL') AS d FROM load_events GROUP BY ALL),
s AS (SELECT load_id, attempt, 'load' AS stage, a AS started_at, b AS ended_at FROM p
      UNION ALL SELECT load_id, attempt, 'archive', b, c FROM p UNION ALL SELECT load_id, attempt, 'masters', c, d FROM p)
SELECT load_id, attempt, stage, started_at, ended_at, date_diff('microsecond', started_at, ended_at) / 1e6 AS seconds FROM s WHERE started_at IS NOT NULL
