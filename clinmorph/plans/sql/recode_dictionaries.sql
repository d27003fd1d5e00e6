-- Research value of every sex, ethnicity, race and tobacco dictionary label.
WITH m AS (
  SELECT domain, NULLIF(code, '') AS code, NULLIF(name, '') AS name FROM code_map
  WHERE domain IN ('sex', 'ethnic_group', 'race', 'tobacco_user')
)
SELECT domain, code, name,
  CASE domain
    WHEN 'sex' THEN CASE name WHEN 'Female' THEN 'F' WHEN 'Male' THEN 'M' ELSE 'UN' END
    WHEN 'ethnic_group' THEN CASE name WHEN 'Hispanic or Latino' THEN 'Y'
                                       WHEN 'I choose not to provide this information' THEN 'R'
                                       WHEN 'Unknown/Other' THEN 'UN' WHEN 'Unknown' THEN 'UN' ELSE 'N' END
    WHEN 'race' THEN CASE name WHEN 'American Indian or Alaska Native' THEN '01' WHEN 'Asian' THEN '02'
                               WHEN 'Black or African-American' THEN '03'
                               WHEN 'Native Hawaiian and Other Pacific Islander' THEN '04'
                               WHEN 'White or Caucasian' THEN '05' WHEN 'More Than One Race' THEN '06'
                               WHEN 'Patient Refused' THEN '07'
                               WHEN 'I choose not to provide this information' THEN '07'
                               WHEN 'Unknown' THEN 'UN' WHEN 'Unknown/Other' THEN 'UN' WHEN 'Other' THEN 'OT'
                               ELSE 'NI' END
    ELSE CASE name WHEN 'Quit' THEN '03' WHEN 'Passive' THEN '04' WHEN 'Never' THEN '02' WHEN 'Not Asked' THEN 'NI'
                   WHEN 'Yes' THEN '01' ELSE 'NI' END
  END AS cdm_value
FROM m
