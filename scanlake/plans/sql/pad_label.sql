-- Each sid right-aligned to width 30, never truncated.
SELECT env, hostname, sid,
       CASE WHEN length(COALESCE(sid, '')) >= 30 THEN COALESCE(sid, '') ELSE lpad(COALESCE(sid, ''), 30, ' ') END AS label
FROM inventory
