-- File names registered more than once.
SELECT file_name, count(*) AS entries, list_sort(list(load_id)) AS load_ids
FROM load_ledger GROUP BY file_name HAVING count(*) > 1
