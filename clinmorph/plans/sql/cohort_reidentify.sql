-- Source patient keys of the patients with a diagnosis code starting with 250.
WITH ${research_keys}
SELECT DISTINCT h.patid, x.patid_ide AS pat_id
FROM visit_dx d JOIN hub h ON h.pat_enc_csn_id = d.pat_enc_csn_id JOIN xw_patient x ON x.patid = h.patid
WHERE starts_with(NULLIF(d.icd9_code, ''), '250')
