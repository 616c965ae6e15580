-- Piece paths of every QID delivery at 10000 rows per piece.
WITH c AS (SELECT delivery_id, count(*) AS n FROM qid_findings GROUP BY delivery_id),
d AS (SELECT s.delivery_id, s.folder, GREATEST(1, CAST(ceil(COALESCE(c.n, 0) / 10000.0) AS BIGINT)) AS np
      FROM scan_files s LEFT JOIN c ON s.delivery_id = c.delivery_id WHERE s.dialect = 'qid'),
p AS (SELECT delivery_id, folder, unnest(range(1, np + 1)) AS piece FROM d)
SELECT delivery_id, CAST(piece AS INTEGER) AS piece,
       regexp_replace(folder, '/+$', '') || '/output_' || CAST(piece AS VARCHAR) || '.csv' AS path FROM p
