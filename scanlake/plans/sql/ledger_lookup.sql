-- Ledger rows of each delivered file, looked up by name.
SELECT s.delivery_id, l.load_id, l.status, l.load_status, l.run_date, l.time_taken, l.prev_status
FROM scan_files s JOIN load_ledger l ON l.file_name = s.file_name
