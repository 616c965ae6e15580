-- All findings of one address.
SELECT delivery_id, line_no, qid, title FROM qid_findings WHERE trim(ip) = '172.16.0.10'
