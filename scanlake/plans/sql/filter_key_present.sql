-- Findings carrying a numeric vulnerability id.
SELECT delivery_id, line_no, CASE WHEN regexp_full_match(trim(qid), '[0-9]+') THEN TRY_CAST(trim(qid) AS BIGINT) END AS qid FROM qid_findings WHERE CASE WHEN regexp_full_match(trim(qid), '[0-9]+') THEN TRY_CAST(trim(qid) AS BIGINT) END IS NOT NULL
