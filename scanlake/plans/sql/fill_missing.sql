-- Findings with null cells written as empty text.
SELECT delivery_id, line_no, COALESCE(ip, '') AS ip, COALESCE(dns, '') AS dns, COALESCE(os, '') AS os,
       COALESCE(trackingmethod, '') AS trackingmethod, COALESCE(qid, '') AS qid, COALESCE(title, '') AS title,
       COALESCE(severity, '') AS severity, COALESCE(datelastfixed, '') AS datelastfixed
FROM qid_findings
