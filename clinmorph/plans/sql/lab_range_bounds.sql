-- Value and comparison modifier of every distinct pair of lab reference bounds.
WITH b AS (
  SELECT DISTINCT NULLIF(reference_low, '') AS reference_low, NULLIF(reference_high, '') AS reference_high
  FROM lab_component
)
SELECT reference_low, reference_high,
  NULLIF(trim(replace(replace(regexp_replace(reference_low, '[<>]', '', 'g'), 'OR', ''), '=', ''), ' '), '')
    AS norm_range_low,
  CASE WHEN contains(reference_low, '> OR =') OR contains(reference_low, '>=') THEN 'GE'
       WHEN contains(reference_low, '< OR =') OR contains(reference_low, '<=') THEN 'LE'
       WHEN contains(reference_low, '<') THEN 'LT'
       WHEN contains(reference_low, '>') THEN 'GT'
       ELSE 'EQ' END AS norm_modifier_low,
  CASE reference_high WHEN '>60' THEN '60' WHEN '>=60' THEN '60' WHEN '>9Immune' THEN '9' WHEN '<2.2' THEN '2.2'
       WHEN '<=60' THEN '60' WHEN '<100' THEN '100' WHEN '<=100' THEN '100' ELSE reference_high END
    AS norm_range_high,
  CASE WHEN reference_high IS NULL THEN 'NO'
       ELSE CASE reference_high WHEN '>60' THEN 'GT' WHEN '>=60' THEN 'GE' WHEN '>9Immune' THEN 'LT'
                 WHEN '<2.2' THEN 'LT' WHEN '<=60' THEN 'LE' WHEN '<100' THEN 'LT' WHEN '<=100' THEN 'LE'
                 ELSE 'LE' END END AS norm_modifier_high
FROM b
