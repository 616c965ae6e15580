-- Per delivery and address, the DNS name on the address's first line.
WITH r AS (SELECT delivery_id, trim(ip) AS ip, dns,
                  row_number() OVER (PARTITION BY delivery_id, trim(ip) ORDER BY line_no) AS rn
           FROM qid_findings WHERE trim(ip) <> '')
SELECT delivery_id, ip, dns AS hostname FROM r WHERE rn = 1
