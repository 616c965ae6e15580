-- Files that landed over 24 hours after their scan date, and how many later scans overtook them.
WITH d AS (SELECT *, (epoch(arrived_at) - epoch(scan_date)) / 3600.0 AS lag_hours FROM scan_files WHERE scan_date IS NOT NULL)
SELECT d.delivery_id, d.file_name, d.lag_hours,
       (SELECT count(*) FROM scan_files e WHERE e.scan_date > d.scan_date AND e.arrived_at < d.arrived_at) AS overtaken
FROM d WHERE d.lag_hours > 24
