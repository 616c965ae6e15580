-- Versions of each host's name, OS and tracking method across loads.
WITH lo AS (SELECT delivery_id, scan_date, arrived_at, folder, row_number() OVER (ORDER BY arrived_at, delivery_id) AS o FROM scan_files WHERE dialect = 'qid'),
o AS (SELECT trim(f.ip) AS ip, f.delivery_id, lo.o, f.dns, f.os, f.trackingmethod,
             row_number() OVER (PARTITION BY trim(f.ip), f.delivery_id ORDER BY f.line_no) AS rn
      FROM qid_findings f JOIN lo ON f.delivery_id = lo.delivery_id WHERE trim(f.ip) <> ''),
ob AS (SELECT * FROM o WHERE rn = 1),
ch AS (SELECT *, lag(dns) OVER w AS pd, lag(os) OVER w AS po, lag(trackingmethod) OVER w AS pt, lag(o) OVER w AS prev_o
       FROM ob WINDOW w AS (PARTITION BY ip ORDER BY o)),
st AS (SELECT * FROM ch WHERE prev_o IS NULL OR dns IS DISTINCT FROM pd OR os IS DISTINCT FROM po
       OR trackingmethod IS DISTINCT FROM pt)
SELECT ip, dns, os, trackingmethod, delivery_id AS valid_from_load,
       lead(delivery_id) OVER (PARTITION BY ip ORDER BY o) AS valid_to_load,
       lead(delivery_id) OVER (PARTITION BY ip ORDER BY o) IS NULL AS is_current
FROM st
