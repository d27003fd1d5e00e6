-- One row per loaded encounter and tobacco history row, numbered by keyed digest.
WITH ${research_keys},
body AS (SELECT * FROM vital_body)
SELECT 100000 + row_number() OVER (ORDER BY sha256('${secret}:vitalid:' || concat_ws('␟',
         COALESCE('v' || CAST(patid AS VARCHAR), '␀'),
         COALESCE('v' || CAST(encounterid AS VARCHAR), '␀'),
         COALESCE('v' || CAST(measure_date AS VARCHAR), '␀'),
         COALESCE('v' || measure_time, '␀'),
         COALESCE('v' || vital_source, '␀'),
         COALESCE('v' || CAST(ht AS VARCHAR), '␀'),
         COALESCE('v' || CAST(wt AS VARCHAR), '␀'),
         COALESCE('v' || CAST(diastolic AS VARCHAR), '␀'),
         COALESCE('v' || CAST(systolic AS VARCHAR), '␀'),
         COALESCE('v' || CAST(original_bmi AS VARCHAR), '␀'),
         COALESCE('v' || bp_position, '␀'),
         COALESCE('v' || smoking, '␀'),
         COALESCE('v' || tobacco, '␀'),
         COALESCE('v' || tobacco_type, '␀'),
         COALESCE('v' || raw_diastolic, '␀'),
         COALESCE('v' || raw_systolic, '␀'),
         COALESCE('v' || raw_bp_position, '␀'),
         COALESCE('v' || raw_smoking, '␀'),
         COALESCE('v' || raw_tobacco, '␀'))),
       patid NULLS FIRST, encounterid NULLS FIRST, measure_date NULLS FIRST, measure_time NULLS FIRST, vital_source NULLS FIRST, ht NULLS FIRST, wt NULLS FIRST, diastolic NULLS FIRST, systolic NULLS FIRST, original_bmi NULLS FIRST, bp_position NULLS FIRST, smoking NULLS FIRST, tobacco NULLS FIRST, tobacco_type NULLS FIRST, raw_diastolic NULLS FIRST, raw_systolic NULLS FIRST, raw_bp_position NULLS FIRST, raw_smoking NULLS FIRST, raw_tobacco NULLS FIRST) - 1 AS vitalid,
       *
FROM body
