-- The ledger's HHMMSS elapsed digits as seconds and clock text.
SELECT load_id, status, ((time_taken // 10000) * 3600 + ((time_taken // 100) % 100) * 60 + time_taken % 100) AS seconds,
       printf('%02d:%02d:%02d', time_taken // 10000, (time_taken // 100) % 100, time_taken % 100) AS elapsed,
       ((prev_time_taken // 10000) * 3600 + ((prev_time_taken // 100) % 100) * 60 + prev_time_taken % 100) AS prev_seconds
FROM load_ledger
