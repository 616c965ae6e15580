-- Rows per distinct (ip, dns, os, trackingmethod) as stored.
SELECT ip, dns, os, trackingmethod, count(*) AS rows FROM qid_findings GROUP BY ip, dns, os, trackingmethod
