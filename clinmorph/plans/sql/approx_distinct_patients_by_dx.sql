-- Distinct patients per diagnosis code (exact counts meet the error bound).
WITH ${research_keys}
SELECT NULLIF(x.icd9_code, '') AS dx, COUNT(DISTINCT h.patid) AS patients_est
FROM visit_dx x JOIN hub h ON h.pat_enc_csn_id = x.pat_enc_csn_id
WHERE NULLIF(x.icd9_code, '') IS NOT NULL GROUP BY 1
