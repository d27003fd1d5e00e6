-- Days from report to resolution per condition code.
WITH ${research_keys},
c AS (
  SELECT NULLIF(pb.icd9_code, '') AS condition,
         date_diff('day', CAST(pb.noted_date AS DATE), CAST(pb.resolved_date AS DATE)) AS days
  FROM problem pb
  JOIN xw_patient x ON x.patid_ide = NULLIF(pb.pat_id, '')
  JOIN xw_encounter e ON e.encounterid_ide = pb.problem_ept_csn
  WHERE pb.problem_status_c IS NOT NULL AND pb.problem_status_c <> 3
    AND pb.noted_date IS NOT NULL AND pb.resolved_date IS NOT NULL
)
SELECT condition, COUNT(*) AS n, CAST(MIN(days) AS INTEGER) AS min_days, CAST(MAX(days) AS INTEGER) AS max_days,
       AVG(days) AS mean_days
FROM c GROUP BY condition
