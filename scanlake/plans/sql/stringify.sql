-- Lookup keys and values as text, null written 'nan'.
SELECT delivery_id, line_no, CAST(delivery_id AS VARCHAR) AS delivery_text, COALESCE(qid, 'nan') AS qid_text,
       COALESCE(dns, 'nan') AS dns_text FROM qid_findings
