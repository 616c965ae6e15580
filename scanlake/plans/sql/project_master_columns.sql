-- Asset master columns of every finding with status New.
SELECT ip, dns, os, trackingmethod, delivery_id AS load_id, 'New' AS status FROM qid_findings
