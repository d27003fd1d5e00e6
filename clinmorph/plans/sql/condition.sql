-- Live problem-list entries of known patients and visits, numbered by keyed digest of the row.
WITH ${research_keys},
body AS (
  SELECT x.patid, e.encounterid,
         CAST(pb.noted_date AS DATE) + x.date_shift AS report_date,
         CAST(pb.resolved_date AS DATE) + x.date_shift AS resolve_date,
         NULL::DATE AS onset_date,
         CASE pb.problem_status_c WHEN 1 THEN 'AC' WHEN 2 THEN 'RS' ELSE 'NI' END AS condition_status,
         NULLIF(pb.icd9_code, '') AS condition, '09' AS condition_type, 'HC' AS condition_source
  FROM problem pb
  JOIN xw_patient x ON x.patid_ide = NULLIF(pb.pat_id, '')
  JOIN xw_encounter e ON e.encounterid_ide = pb.problem_ept_csn
  WHERE pb.problem_status_c IS NOT NULL AND pb.problem_status_c <> 3
)
SELECT 10000 + row_number() OVER (ORDER BY sha256('${secret}:conditionid:' || concat_ws('␟',
         COALESCE('v' || CAST(patid AS VARCHAR), '␀'), COALESCE('v' || CAST(encounterid AS VARCHAR), '␀'),
         COALESCE('v' || CAST(report_date AS VARCHAR), '␀'), COALESCE('v' || CAST(resolve_date AS VARCHAR), '␀'),
         COALESCE('v' || CAST(onset_date AS VARCHAR), '␀'), COALESCE('v' || condition_status, '␀'),
         COALESCE('v' || condition, '␀'), COALESCE('v' || condition_type, '␀'),
         COALESCE('v' || condition_source, '␀'))),
       patid, encounterid, report_date NULLS FIRST, resolve_date NULLS FIRST, condition_status,
       condition NULLS FIRST) - 1 AS conditionid,
       *
FROM body
