-- Standard spelling of every distinct lab unit text; the first matching rule alone applies.
WITH u AS (SELECT DISTINCT NULLIF(reference_unit, '') AS reference_unit FROM lab_component)
SELECT reference_unit,
  CASE WHEN contains(reference_unit, 'cells') THEN replace(reference_unit, 'cells', 'cell')
       WHEN contains(reference_unit, 'Thousand') THEN replace(reference_unit, 'Thousand', 'K')
       WHEN contains(reference_unit, 'Units') THEN replace(reference_unit, 'Units', 'U')
       WHEN contains(reference_unit, 'MCG') THEN replace(reference_unit, 'MCG', 'UG')
       ELSE reference_unit END AS result_unit
FROM u
