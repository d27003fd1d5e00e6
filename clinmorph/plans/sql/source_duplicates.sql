-- Rows, distinct rows (NULL equal to NULL, empty text as NULL) and repeated rows per raw table.
WITH c AS (
  SELECT 'patient' AS table_name, (SELECT COUNT(*) FROM patient) AS row_count,
       (SELECT COUNT(*) FROM (SELECT DISTINCT NULLIF(pat_id, '') AS pat_id, birth_date, death_date, sex_c, ethnic_group_c FROM patient)) AS distinct_rows
  UNION ALL
  SELECT 'patient_race' AS table_name, (SELECT COUNT(*) FROM patient_race) AS row_count,
       (SELECT COUNT(*) FROM (SELECT DISTINCT NULLIF(pat_id, '') AS pat_id, patient_race_c FROM patient_race)) AS distinct_rows
  UNION ALL
  SELECT 'visit' AS table_name, (SELECT COUNT(*) FROM visit) AS row_count,
       (SELECT COUNT(*) FROM (SELECT DISTINCT pat_enc_csn_id, NULLIF(pat_id, '') AS pat_id, contact_date, checkin_time, NULLIF(visit_provider_id, '') AS visit_provider_id, enc_type_c, NULLIF(height, '') AS height, weight, bp_systolic, bp_diastolic, bmi FROM visit)) AS distinct_rows
  UNION ALL
  SELECT 'visit_dx' AS table_name, (SELECT COUNT(*) FROM visit_dx) AS row_count,
       (SELECT COUNT(*) FROM (SELECT DISTINCT pat_enc_csn_id, NULLIF(icd9_code, '') AS icd9_code FROM visit_dx)) AS distinct_rows
  UNION ALL
  SELECT 'social_history' AS table_name, (SELECT COUNT(*) FROM social_history) AS row_count,
       (SELECT COUNT(*) FROM (SELECT DISTINCT pat_enc_csn_id, tobacco_user_c, NULLIF(cigarettes_yn, '') AS cigarettes_yn, NULLIF(pipes_yn, '') AS pipes_yn, NULLIF(cigars_yn, '') AS cigars_yn, NULLIF(snuff_yn, '') AS snuff_yn, NULLIF(chew_yn, '') AS chew_yn FROM social_history)) AS distinct_rows
  UNION ALL
  SELECT 'charge_txn' AS table_name, (SELECT COUNT(*) FROM charge_txn) AS row_count,
       (SELECT COUNT(*) FROM (SELECT DISTINCT NULLIF(feed, '') AS feed, pat_enc_csn_id, NULLIF(charge_slip_number, '') AS charge_slip_number, NULLIF(int_pat_id, '') AS int_pat_id, NULLIF(cpt_code, '') AS cpt_code, orig_service_date, tx_type_c FROM charge_txn)) AS distinct_rows
  UNION ALL
  SELECT 'med_order' AS table_name, (SELECT COUNT(*) FROM med_order) AS row_count,
       (SELECT COUNT(*) FROM (SELECT DISTINCT order_med_id, pat_enc_csn_id, medication_id, hv_discr_freq_id, ordering_date, order_start_time, start_date, order_inst, order_end_time, med_dis_disp_qty, refills FROM med_order)) AS distinct_rows
  UNION ALL
  SELECT 'med_order_link' AS table_name, (SELECT COUNT(*) FROM med_order_link) AS row_count,
       (SELECT COUNT(*) FROM (SELECT DISTINCT order_med_id FROM med_order_link)) AS distinct_rows
  UNION ALL
  SELECT 'lab_order' AS table_name, (SELECT COUNT(*) FROM lab_order) AS row_count,
       (SELECT COUNT(*) FROM (SELECT DISTINCT order_proc_id, pat_enc_csn_id, order_type_c, ordering_date FROM lab_order)) AS distinct_rows
  UNION ALL
  SELECT 'lab_component' AS table_name, (SELECT COUNT(*) FROM lab_component) AS row_count,
       (SELECT COUNT(*) FROM (SELECT DISTINCT order_proc_id, component_id, result_status_c, result_date, comp_obs_inst_tm, ord_num_value, NULLIF(ord_value, '') AS ord_value, NULLIF(reference_unit, '') AS reference_unit, NULLIF(reference_low, '') AS reference_low, NULLIF(reference_high, '') AS reference_high, result_flag_c, update_date FROM lab_component)) AS distinct_rows
  UNION ALL
  SELECT 'problem' AS table_name, (SELECT COUNT(*) FROM problem) AS row_count,
       (SELECT COUNT(*) FROM (SELECT DISTINCT problem_list_id, NULLIF(pat_id, '') AS pat_id, problem_ept_csn, noted_date, resolved_date, problem_status_c, NULLIF(icd9_code, '') AS icd9_code FROM problem)) AS distinct_rows
  UNION ALL
  SELECT 'code_map' AS table_name, (SELECT COUNT(*) FROM code_map) AS row_count,
       (SELECT COUNT(*) FROM (SELECT DISTINCT NULLIF(domain, '') AS domain, NULLIF(code, '') AS code, NULLIF(name, '') AS name, NULLIF(cdm_code, '') AS cdm_code FROM code_map)) AS distinct_rows
)
SELECT table_name, row_count, distinct_rows, row_count - distinct_rows AS repeated_rows FROM c
