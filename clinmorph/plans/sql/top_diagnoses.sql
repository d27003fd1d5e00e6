-- The 100 diagnosis codes held by the most distinct patients.
WITH ${research_keys},
d AS (
  SELECT h.patid, NULLIF(x.icd9_code, '') AS dx FROM visit_dx x JOIN hub h ON h.pat_enc_csn_id = x.pat_enc_csn_id
),
per AS (SELECT dx, COUNT(DISTINCT patid) AS patients, COUNT(*) AS rows FROM d WHERE dx IS NOT NULL GROUP BY dx)
SELECT CAST(row_number() OVER (ORDER BY patients DESC, dx) AS INTEGER) AS rank, dx, patients, rows
FROM per ORDER BY patients DESC, dx LIMIT 100
