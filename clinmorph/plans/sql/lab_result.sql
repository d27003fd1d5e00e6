-- Final, interpretable results of mapped lab tests on loaded encounters, numbered by keyed digest.
WITH ${research_keys},
body AS (SELECT * FROM lab_body)
SELECT 10000000 + row_number() OVER (ORDER BY sha256('${secret}:lab_result_cm_id:' || concat_ws('␟',
         COALESCE('v' || CAST(patid AS VARCHAR), '␀'),
         COALESCE('v' || CAST(encounterid AS VARCHAR), '␀'),
         COALESCE('v' || lab_name, '␀'),
         COALESCE('v' || specimen_source, '␀'),
         COALESCE('v' || lab_loinc, '␀'),
         COALESCE('v' || priority, '␀'),
         COALESCE('v' || result_loc, '␀'),
         COALESCE('v' || lab_px, '␀'),
         COALESCE('v' || lab_px_type, '␀'),
         COALESCE('v' || CAST(lab_order_date AS VARCHAR), '␀'),
         COALESCE('v' || CAST(specimen_date AS VARCHAR), '␀'),
         COALESCE('v' || specimen_time, '␀'),
         COALESCE('v' || CAST(result_date AS VARCHAR), '␀'),
         COALESCE('v' || result_time, '␀'),
         COALESCE('v' || result_qual, '␀'),
         COALESCE('v' || result_num, '␀'),
         COALESCE('v' || result_modifier, '␀'),
         COALESCE('v' || result_unit, '␀'),
         COALESCE('v' || norm_range_low, '␀'),
         COALESCE('v' || norm_modifier_low, '␀'),
         COALESCE('v' || norm_range_high, '␀'),
         COALESCE('v' || norm_modifier_high, '␀'),
         COALESCE('v' || abn_ind, '␀'))),
       patid NULLS FIRST, encounterid NULLS FIRST, lab_name NULLS FIRST, specimen_source NULLS FIRST, lab_loinc NULLS FIRST, priority NULLS FIRST, result_loc NULLS FIRST, lab_px NULLS FIRST, lab_px_type NULLS FIRST, lab_order_date NULLS FIRST, specimen_date NULLS FIRST, specimen_time NULLS FIRST, result_date NULLS FIRST, result_time NULLS FIRST, result_qual NULLS FIRST, result_num NULLS FIRST, result_modifier NULLS FIRST, result_unit NULLS FIRST, norm_range_low NULLS FIRST, norm_modifier_low NULLS FIRST, norm_range_high NULLS FIRST, norm_modifier_high NULLS FIRST, abn_ind NULLS FIRST) - 1 AS lab_result_cm_id,
       *
FROM body
