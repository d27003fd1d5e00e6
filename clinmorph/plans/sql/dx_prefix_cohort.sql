-- Patients with a diagnosis code starting with 250 and their first such admission date.
WITH ${research_keys},
d AS (
  SELECT h.patid, h.encounterid, h.admit_date, NULLIF(x.icd9_code, '') AS dx
  FROM visit_dx x JOIN hub h ON h.pat_enc_csn_id = x.pat_enc_csn_id
)
SELECT patid, MIN(admit_date) AS first_dx_date, COUNT(DISTINCT encounterid) AS encounters,
       COUNT(DISTINCT dx) AS codes, COUNT(*) AS rows
FROM d WHERE starts_with(dx, '250') GROUP BY patid
