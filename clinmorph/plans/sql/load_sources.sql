-- Row count and empty text cells (read as NULL) of every raw table.
SELECT 'patient' AS table_name, COUNT(*) AS row_count, COUNT(*) FILTER (WHERE pat_id = '') AS empty_strings FROM patient
UNION ALL
SELECT 'patient_race' AS table_name, COUNT(*) AS row_count, COUNT(*) FILTER (WHERE pat_id = '') AS empty_strings FROM patient_race
UNION ALL
SELECT 'visit' AS table_name, COUNT(*) AS row_count, COUNT(*) FILTER (WHERE pat_id = '') + COUNT(*) FILTER (WHERE visit_provider_id = '') + COUNT(*) FILTER (WHERE height = '') AS empty_strings FROM visit
UNION ALL
SELECT 'visit_dx' AS table_name, COUNT(*) AS row_count, COUNT(*) FILTER (WHERE icd9_code = '') AS empty_strings FROM visit_dx
UNION ALL
SELECT 'social_history' AS table_name, COUNT(*) AS row_count, COUNT(*) FILTER (WHERE cigarettes_yn = '') + COUNT(*) FILTER (WHERE pipes_yn = '') + COUNT(*) FILTER (WHERE cigars_yn = '') + COUNT(*) FILTER (WHERE snuff_yn = '') + COUNT(*) FILTER (WHERE chew_yn = '') AS empty_strings FROM social_history
UNION ALL
SELECT 'charge_txn' AS table_name, COUNT(*) AS row_count, COUNT(*) FILTER (WHERE feed = '') + COUNT(*) FILTER (WHERE charge_slip_number = '') + COUNT(*) FILTER (WHERE int_pat_id = '') + COUNT(*) FILTER (WHERE cpt_code = '') AS empty_strings FROM charge_txn
UNION ALL
SELECT 'med_order' AS table_name, COUNT(*) AS row_count, 0 AS empty_strings FROM med_order
UNION ALL
SELECT 'med_order_link' AS table_name, COUNT(*) AS row_count, 0 AS empty_strings FROM med_order_link
UNION ALL
SELECT 'lab_order' AS table_name, COUNT(*) AS row_count, 0 AS empty_strings FROM lab_order
UNION ALL
SELECT 'lab_component' AS table_name, COUNT(*) AS row_count, COUNT(*) FILTER (WHERE ord_value = '') + COUNT(*) FILTER (WHERE reference_unit = '') + COUNT(*) FILTER (WHERE reference_low = '') + COUNT(*) FILTER (WHERE reference_high = '') AS empty_strings FROM lab_component
UNION ALL
SELECT 'problem' AS table_name, COUNT(*) AS row_count, COUNT(*) FILTER (WHERE pat_id = '') + COUNT(*) FILTER (WHERE icd9_code = '') AS empty_strings FROM problem
UNION ALL
SELECT 'code_map' AS table_name, COUNT(*) AS row_count, COUNT(*) FILTER (WHERE domain = '') + COUNT(*) FILTER (WHERE code = '') + COUNT(*) FILTER (WHERE name = '') + COUNT(*) FILTER (WHERE cdm_code = '') AS empty_strings FROM code_map
