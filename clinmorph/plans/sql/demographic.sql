-- One row per patient and race line with dictionary-mapped sex, ethnicity and race.
WITH ${research_keys}
SELECT x.patid, CAST(p.birth_date AS DATE) + x.date_shift AS birth_date, strftime(p.birth_date, '%H:%M') AS birth_time,
  CASE s.name WHEN 'Female' THEN 'F' WHEN 'Male' THEN 'M' ELSE 'UN' END AS sex,
  CASE e.name WHEN 'Hispanic or Latino' THEN 'Y' WHEN 'I choose not to provide this information' THEN 'R'
              WHEN 'Unknown/Other' THEN 'UN' WHEN 'Unknown' THEN 'UN' ELSE 'N' END AS hispanic,
  CASE r.name WHEN 'American Indian or Alaska Native' THEN '01' WHEN 'Asian' THEN '02'
              WHEN 'Black or African-American' THEN '03' WHEN 'Native Hawaiian and Other Pacific Islander' THEN '04'
              WHEN 'White or Caucasian' THEN '05' WHEN 'More Than One Race' THEN '06' WHEN 'Patient Refused' THEN '07'
              WHEN 'I choose not to provide this information' THEN '07' WHEN 'Unknown' THEN 'UN'
              WHEN 'Unknown/Other' THEN 'UN' WHEN 'Other' THEN 'OT' ELSE 'NI' END AS race,
  'N' AS biobank_flag, NULL::VARCHAR AS raw_sex, NULL::VARCHAR AS raw_hispanic, NULL::VARCHAR AS raw_race
FROM patient p
JOIN patient_race pr ON NULLIF(pr.pat_id, '') = NULLIF(p.pat_id, '')
JOIN cm s ON s.domain = 'sex' AND s.code = CAST(p.sex_c AS VARCHAR)
JOIN cm e ON e.domain = 'ethnic_group' AND e.code = CAST(p.ethnic_group_c AS VARCHAR)
JOIN cm r ON r.domain = 'race' AND r.code = CAST(pr.patient_race_c AS VARCHAR)
JOIN xw_patient x ON x.patid_ide = NULLIF(p.pat_id, '')
