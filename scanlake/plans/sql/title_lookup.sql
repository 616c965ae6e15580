-- Per delivery and numeric id, the title on the id's first line.
WITH r AS (SELECT delivery_id, CASE WHEN regexp_full_match(trim(qid), '[0-9]+') THEN TRY_CAST(trim(qid) AS BIGINT) END AS qid, title, line_no FROM qid_findings),
n AS (SELECT *, row_number() OVER (PARTITION BY delivery_id, qid ORDER BY line_no) AS rn FROM r WHERE qid IS NOT NULL)
SELECT delivery_id, qid, title FROM n WHERE rn = 1
