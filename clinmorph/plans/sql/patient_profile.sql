-- One row per patient with encounters: admission range and row counts in every research table.
WITH ${research_keys},
dx AS (SELECT h.patid FROM visit_dx x JOIN hub h ON h.pat_enc_csn_id = x.pat_enc_csn_id),
px AS (SELECT patid FROM proc_facility UNION ALL SELECT patid FROM proc_professional),
cond AS (
  SELECT x.patid FROM problem pb JOIN xw_patient x ON x.patid_ide = NULLIF(pb.pat_id, '')
  JOIN xw_encounter e ON e.encounterid_ide = pb.problem_ept_csn
  WHERE pb.problem_status_c IS NOT NULL AND pb.problem_status_c <> 3
),
dead AS (SELECT DISTINCT x.patid FROM patient p JOIN xw_patient x ON x.patid_ide = NULLIF(p.pat_id, '')
         WHERE p.death_date IS NOT NULL),
b AS (SELECT patid, MIN(admit_date) AS first_admit_date, MAX(admit_date) AS last_admit_date, COUNT(*) AS encounters
      FROM encounter GROUP BY patid)
SELECT b.patid, b.first_admit_date, b.last_admit_date, b.encounters,
       COALESCE((SELECT COUNT(*) FROM dx WHERE dx.patid = b.patid), 0) AS diagnoses,
       COALESCE((SELECT COUNT(*) FROM px WHERE px.patid = b.patid), 0) AS procedures,
       COALESCE((SELECT COUNT(*) FROM rx_body r WHERE r.patid = b.patid), 0) AS prescriptions,
       COALESCE((SELECT COUNT(*) FROM lab_body l WHERE l.patid = b.patid), 0) AS lab_results,
       COALESCE((SELECT COUNT(*) FROM vital_body v WHERE v.patid = b.patid), 0) AS vitals,
       COALESCE((SELECT COUNT(*) FROM cond c WHERE c.patid = b.patid), 0) AS conditions,
       EXISTS (SELECT 1 FROM dead WHERE dead.patid = b.patid) AS deceased
FROM b
