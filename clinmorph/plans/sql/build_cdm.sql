-- Rows written by the whole load: the three crosswalks and the ten research tables.
WITH ${research_keys},
dx AS (SELECT 1 FROM visit_dx x JOIN hub h ON h.pat_enc_csn_id = x.pat_enc_csn_id),
enr AS (SELECT patid FROM encounter GROUP BY patid HAVING date_diff('day', MIN(admit_date), MAX(discharge_date)) > 30),
demo AS (
  SELECT 1 FROM patient p
  JOIN patient_race pr ON NULLIF(pr.pat_id, '') = NULLIF(p.pat_id, '')
  JOIN cm s ON s.domain = 'sex' AND s.code = CAST(p.sex_c AS VARCHAR)
  JOIN cm e ON e.domain = 'ethnic_group' AND e.code = CAST(p.ethnic_group_c AS VARCHAR)
  JOIN cm r ON r.domain = 'race' AND r.code = CAST(pr.patient_race_c AS VARCHAR)
  JOIN xw_patient x ON x.patid_ide = NULLIF(p.pat_id, '')
),
cond AS (
  SELECT 1 FROM problem pb JOIN xw_patient x ON x.patid_ide = NULLIF(pb.pat_id, '')
  JOIN xw_encounter e ON e.encounterid_ide = pb.problem_ept_csn
  WHERE pb.problem_status_c IS NOT NULL AND pb.problem_status_c <> 3
)
SELECT 'patient_crosswalk' AS table_name, (SELECT COUNT(*) FROM xw_patient) AS row_count
UNION ALL SELECT 'encounter_crosswalk', (SELECT COUNT(*) FROM xw_encounter)
UNION ALL SELECT 'provider_crosswalk', (SELECT COUNT(*) FROM xw_provider)
UNION ALL SELECT 'demographic', (SELECT COUNT(*) FROM demo)
UNION ALL SELECT 'encounter', (SELECT COUNT(*) FROM encounter)
UNION ALL SELECT 'enrollment', (SELECT COUNT(*) FROM enr)
UNION ALL SELECT 'diagnosis', (SELECT COUNT(*) FROM dx)
UNION ALL SELECT 'vital', (SELECT COUNT(*) FROM vital_body)
UNION ALL SELECT 'death', (SELECT COUNT(*) FROM patient p JOIN xw_patient x ON x.patid_ide = NULLIF(p.pat_id, '')
                           WHERE p.death_date IS NOT NULL)
UNION ALL SELECT 'procedures', (SELECT COUNT(*) FROM proc_facility) + (SELECT COUNT(*) FROM proc_professional)
UNION ALL SELECT 'prescribing', (SELECT COUNT(*) FROM rx_body)
UNION ALL SELECT 'lab_result', (SELECT COUNT(*) FROM lab_body)
UNION ALL SELECT 'condition', (SELECT COUNT(*) FROM cond)
