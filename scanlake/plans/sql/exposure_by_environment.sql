-- Open exposure per inventory environment of hosts matched by name.
WITH d AS (SELECT DISTINCT * FROM qid_findings),
ih AS (SELECT DISTINCT lower(trim(hostname)) AS hostname, lower(trim(env)) AS env
       FROM inventory WHERE hostname IS NOT NULL AND trim(hostname) <> ''),
fr AS (SELECT lower(trim(split_part(dns, '.', 1))) AS hn, trim(ip) AS ip, vulnstatus <> 'Fixed' AS o,
              trim(severity) IN ('4', '5') AS hi FROM d WHERE dns IS NOT NULL)
SELECT env, count(DISTINCT ip) AS hosts, sum(CASE WHEN o THEN 1 ELSE 0 END) AS open_findings,
       sum(CASE WHEN o AND hi THEN 1 ELSE 0 END) AS high_open
FROM fr JOIN ih ON fr.hn = ih.hostname WHERE fr.hn <> '' GROUP BY env
