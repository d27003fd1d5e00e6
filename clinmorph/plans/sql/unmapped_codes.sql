-- Source codes without a code map row of their domain, with their row counts.
SELECT 'sex' AS domain, code, COUNT(*) AS rows
FROM (SELECT CAST(sex_c AS VARCHAR) AS code FROM patient WHERE sex_c IS NOT NULL) s
WHERE NOT EXISTS (SELECT 1 FROM code_map m WHERE m.domain = 'sex' AND NULLIF(m.code, '') IS NOT DISTINCT FROM s.code)
GROUP BY code
UNION ALL
SELECT 'ethnic_group' AS domain, code, COUNT(*) AS rows
FROM (SELECT CAST(ethnic_group_c AS VARCHAR) AS code FROM patient WHERE ethnic_group_c IS NOT NULL) s
WHERE NOT EXISTS (SELECT 1 FROM code_map m WHERE m.domain = 'ethnic_group' AND NULLIF(m.code, '') IS NOT DISTINCT FROM s.code)
GROUP BY code
UNION ALL
SELECT 'race' AS domain, code, COUNT(*) AS rows
FROM (SELECT CAST(patient_race_c AS VARCHAR) AS code FROM patient_race WHERE patient_race_c IS NOT NULL) s
WHERE NOT EXISTS (SELECT 1 FROM code_map m WHERE m.domain = 'race' AND NULLIF(m.code, '') IS NOT DISTINCT FROM s.code)
GROUP BY code
UNION ALL
SELECT 'tobacco_user' AS domain, code, COUNT(*) AS rows
FROM (SELECT CAST(tobacco_user_c AS VARCHAR) AS code FROM social_history WHERE tobacco_user_c IS NOT NULL) s
WHERE NOT EXISTS (SELECT 1 FROM code_map m WHERE m.domain = 'tobacco_user' AND NULLIF(m.code, '') IS NOT DISTINCT FROM s.code)
GROUP BY code
UNION ALL
SELECT 'enc_type' AS domain, code, COUNT(*) AS rows
FROM (SELECT CAST(enc_type_c AS VARCHAR) AS code FROM visit ) s
WHERE NOT EXISTS (SELECT 1 FROM code_map m WHERE m.domain = 'enc_type' AND NULLIF(m.code, '') IS NOT DISTINCT FROM s.code)
GROUP BY code
UNION ALL
SELECT 'frequency' AS domain, code, COUNT(*) AS rows
FROM (SELECT CAST(hv_discr_freq_id AS VARCHAR) AS code FROM med_order WHERE hv_discr_freq_id IS NOT NULL) s
WHERE NOT EXISTS (SELECT 1 FROM code_map m WHERE m.domain = 'frequency' AND NULLIF(m.code, '') IS NOT DISTINCT FROM s.code)
GROUP BY code
UNION ALL
SELECT 'lab_test' AS domain, code, COUNT(*) AS rows
FROM (SELECT CAST(component_id AS VARCHAR) AS code FROM lab_component WHERE component_id IS NOT NULL) s
WHERE NOT EXISTS (SELECT 1 FROM code_map m WHERE m.domain = 'lab_test' AND NULLIF(m.code, '') IS NOT DISTINCT FROM s.code)
GROUP BY code
UNION ALL
SELECT 'medication' AS domain, code, COUNT(*) AS rows
FROM (SELECT CAST(medication_id AS VARCHAR) AS code FROM med_order WHERE medication_id IS NOT NULL) s
WHERE NOT EXISTS (SELECT 1 FROM code_map m WHERE m.domain = 'medication' AND NULLIF(m.code, '') IS NOT DISTINCT FROM s.code)
GROUP BY code
