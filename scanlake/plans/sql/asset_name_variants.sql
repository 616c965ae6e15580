-- Hosts reported under two or more DNS names.
WITH p AS (SELECT DISTINCT trim(ip) AS ip, dns FROM qid_findings WHERE trim(ip) <> '' AND dns IS NOT NULL),
g AS (SELECT ip, list_sort(list(dns)) AS names FROM p GROUP BY ip)
SELECT ip, names, CAST(len(names) AS INTEGER) AS n_names, len(list_distinct(list_transform(names, lambda x: lower(x)))) = 1 AS case_only
FROM g WHERE len(names) >= 2
