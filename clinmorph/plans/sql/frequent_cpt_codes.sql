-- Procedure codes making up at least half a percent of procedure rows, with their counts.
WITH ${research_keys},
p AS (SELECT * FROM proc_facility UNION ALL SELECT * FROM proc_professional),
c AS (SELECT px, COUNT(*) AS rows_est FROM p GROUP BY px)
SELECT px, rows_est FROM c
WHERE px IS NOT NULL AND rows_est >= 0.005 * (SELECT COUNT(*) FROM p)
