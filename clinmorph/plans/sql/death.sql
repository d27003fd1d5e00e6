-- Patients with a recorded death date, shifted by their offset.
WITH ${research_keys}
SELECT x.patid, CAST(p.death_date AS DATE) + x.date_shift AS death_date, 'N' AS death_date_impute,
       'L' AS death_source, 'E' AS death_match_confidence
FROM patient p JOIN xw_patient x ON x.patid_ide = NULLIF(p.pat_id, '')
WHERE p.death_date IS NOT NULL
