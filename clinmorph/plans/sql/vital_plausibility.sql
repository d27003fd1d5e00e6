-- Visits per implausible or incomplete vital-sign rule.
WITH v AS (
  SELECT weight, bp_systolic, bp_diastolic, bmi, NULLIF(height, '') AS height,
         regexp_full_match(regexp_replace(NULLIF(height, ''), '^\s+|\s+$', '', 'g'),
                           '([0-9]+)'' *([0-9]+(\.[0-9]+)?)?"?') AS readable
  FROM visit
),
counts AS (
  SELECT 'zero_weight' AS rule, COUNT(*) FILTER (WHERE weight = 0) AS visits FROM v
  UNION ALL SELECT 'bp_inverted', COUNT(*) FILTER (WHERE bp_systolic < bp_diastolic) FROM v
  UNION ALL SELECT 'bp_partial', COUNT(*) FILTER (WHERE (bp_systolic IS NULL) <> (bp_diastolic IS NULL)) FROM v
  UNION ALL SELECT 'height_unreadable', COUNT(*) FILTER (WHERE height IS NOT NULL AND NOT readable) FROM v
  UNION ALL SELECT 'bmi_without_weight', COUNT(*) FILTER (WHERE bmi IS NOT NULL AND weight IS NULL) FROM v
)
SELECT rule, visits FROM counts WHERE visits > 0
