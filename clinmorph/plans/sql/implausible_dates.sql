-- Timestamps in the future, before 1900, or earlier than their partner, per table and column.
WITH r AS (
  SELECT 'patient' AS table_name, 'birth_date' AS column_name, 'future' AS rule, COUNT(*) FILTER (WHERE birth_date >= TIMESTAMP '2026-01-01 00:00:00') AS rows FROM patient
  UNION ALL
  SELECT 'patient', 'birth_date', 'before_1900', COUNT(*) FILTER (WHERE birth_date < TIMESTAMP '1900-01-01 00:00:00') FROM patient
  UNION ALL
  SELECT 'patient' AS table_name, 'death_date' AS column_name, 'future' AS rule, COUNT(*) FILTER (WHERE death_date >= TIMESTAMP '2026-01-01 00:00:00') AS rows FROM patient
  UNION ALL
  SELECT 'patient', 'death_date', 'before_1900', COUNT(*) FILTER (WHERE death_date < TIMESTAMP '1900-01-01 00:00:00') FROM patient
  UNION ALL
  SELECT 'visit' AS table_name, 'contact_date' AS column_name, 'future' AS rule, COUNT(*) FILTER (WHERE contact_date >= TIMESTAMP '2026-01-01 00:00:00') AS rows FROM visit
  UNION ALL
  SELECT 'visit', 'contact_date', 'before_1900', COUNT(*) FILTER (WHERE contact_date < TIMESTAMP '1900-01-01 00:00:00') FROM visit
  UNION ALL
  SELECT 'visit' AS table_name, 'checkin_time' AS column_name, 'future' AS rule, COUNT(*) FILTER (WHERE checkin_time >= TIMESTAMP '2026-01-01 00:00:00') AS rows FROM visit
  UNION ALL
  SELECT 'visit', 'checkin_time', 'before_1900', COUNT(*) FILTER (WHERE checkin_time < TIMESTAMP '1900-01-01 00:00:00') FROM visit
  UNION ALL
  SELECT 'charge_txn' AS table_name, 'orig_service_date' AS column_name, 'future' AS rule, COUNT(*) FILTER (WHERE orig_service_date >= TIMESTAMP '2026-01-01 00:00:00') AS rows FROM charge_txn
  UNION ALL
  SELECT 'charge_txn', 'orig_service_date', 'before_1900', COUNT(*) FILTER (WHERE orig_service_date < TIMESTAMP '1900-01-01 00:00:00') FROM charge_txn
  UNION ALL
  SELECT 'med_order' AS table_name, 'ordering_date' AS column_name, 'future' AS rule, COUNT(*) FILTER (WHERE ordering_date >= TIMESTAMP '2026-01-01 00:00:00') AS rows FROM med_order
  UNION ALL
  SELECT 'med_order', 'ordering_date', 'before_1900', COUNT(*) FILTER (WHERE ordering_date < TIMESTAMP '1900-01-01 00:00:00') FROM med_order
  UNION ALL
  SELECT 'med_order' AS table_name, 'order_start_time' AS column_name, 'future' AS rule, COUNT(*) FILTER (WHERE order_start_time >= TIMESTAMP '2026-01-01 00:00:00') AS rows FROM med_order
  UNION ALL
  SELECT 'med_order', 'order_start_time', 'before_1900', COUNT(*) FILTER (WHERE order_start_time < TIMESTAMP '1900-01-01 00:00:00') FROM med_order
  UNION ALL
  SELECT 'med_order' AS table_name, 'start_date' AS column_name, 'future' AS rule, COUNT(*) FILTER (WHERE start_date >= TIMESTAMP '2026-01-01 00:00:00') AS rows FROM med_order
  UNION ALL
  SELECT 'med_order', 'start_date', 'before_1900', COUNT(*) FILTER (WHERE start_date < TIMESTAMP '1900-01-01 00:00:00') FROM med_order
  UNION ALL
  SELECT 'med_order' AS table_name, 'order_inst' AS column_name, 'future' AS rule, COUNT(*) FILTER (WHERE order_inst >= TIMESTAMP '2026-01-01 00:00:00') AS rows FROM med_order
  UNION ALL
  SELECT 'med_order', 'order_inst', 'before_1900', COUNT(*) FILTER (WHERE order_inst < TIMESTAMP '1900-01-01 00:00:00') FROM med_order
  UNION ALL
  SELECT 'med_order' AS table_name, 'order_end_time' AS column_name, 'future' AS rule, COUNT(*) FILTER (WHERE order_end_time >= TIMESTAMP '2026-01-01 00:00:00') AS rows FROM med_order
  UNION ALL
  SELECT 'med_order', 'order_end_time', 'before_1900', COUNT(*) FILTER (WHERE order_end_time < TIMESTAMP '1900-01-01 00:00:00') FROM med_order
  UNION ALL
  SELECT 'lab_order' AS table_name, 'ordering_date' AS column_name, 'future' AS rule, COUNT(*) FILTER (WHERE ordering_date >= TIMESTAMP '2026-01-01 00:00:00') AS rows FROM lab_order
  UNION ALL
  SELECT 'lab_order', 'ordering_date', 'before_1900', COUNT(*) FILTER (WHERE ordering_date < TIMESTAMP '1900-01-01 00:00:00') FROM lab_order
  UNION ALL
  SELECT 'lab_component' AS table_name, 'result_date' AS column_name, 'future' AS rule, COUNT(*) FILTER (WHERE result_date >= TIMESTAMP '2026-01-01 00:00:00') AS rows FROM lab_component
  UNION ALL
  SELECT 'lab_component', 'result_date', 'before_1900', COUNT(*) FILTER (WHERE result_date < TIMESTAMP '1900-01-01 00:00:00') FROM lab_component
  UNION ALL
  SELECT 'lab_component' AS table_name, 'comp_obs_inst_tm' AS column_name, 'future' AS rule, COUNT(*) FILTER (WHERE comp_obs_inst_tm >= TIMESTAMP '2026-01-01 00:00:00') AS rows FROM lab_component
  UNION ALL
  SELECT 'lab_component', 'comp_obs_inst_tm', 'before_1900', COUNT(*) FILTER (WHERE comp_obs_inst_tm < TIMESTAMP '1900-01-01 00:00:00') FROM lab_component
  UNION ALL
  SELECT 'lab_component' AS table_name, 'update_date' AS column_name, 'future' AS rule, COUNT(*) FILTER (WHERE update_date >= TIMESTAMP '2026-01-01 00:00:00') AS rows FROM lab_component
  UNION ALL
  SELECT 'lab_component', 'update_date', 'before_1900', COUNT(*) FILTER (WHERE update_date < TIMESTAMP '1900-01-01 00:00:00') FROM lab_component
  UNION ALL
  SELECT 'problem' AS table_name, 'noted_date' AS column_name, 'future' AS rule, COUNT(*) FILTER (WHERE noted_date >= TIMESTAMP '2026-01-01 00:00:00') AS rows FROM problem
  UNION ALL
  SELECT 'problem', 'noted_date', 'before_1900', COUNT(*) FILTER (WHERE noted_date < TIMESTAMP '1900-01-01 00:00:00') FROM problem
  UNION ALL
  SELECT 'problem' AS table_name, 'resolved_date' AS column_name, 'future' AS rule, COUNT(*) FILTER (WHERE resolved_date >= TIMESTAMP '2026-01-01 00:00:00') AS rows FROM problem
  UNION ALL
  SELECT 'problem', 'resolved_date', 'before_1900', COUNT(*) FILTER (WHERE resolved_date < TIMESTAMP '1900-01-01 00:00:00') FROM problem
  UNION ALL
  SELECT 'patient', 'death_date', 'reversed', COUNT(*) FILTER (WHERE death_date < birth_date) FROM patient
  UNION ALL
  SELECT 'problem', 'resolved_date', 'reversed', COUNT(*) FILTER (WHERE resolved_date < noted_date) FROM problem
  UNION ALL
  SELECT 'med_order', 'order_end_time', 'reversed', COUNT(*) FILTER (WHERE order_end_time < order_start_time) FROM med_order
  UNION ALL
  SELECT 'visit', 'contact_date', 'reversed', COUNT(*) FILTER (WHERE contact_date < checkin_time) FROM visit
  UNION ALL
  SELECT 'visit', 'contact_date', 'reversed', COUNT(*) FILTER (WHERE v.contact_date < p.birth_date) FROM visit v JOIN patient p ON NULLIF(p.pat_id, '') = NULLIF(v.pat_id, '')
  UNION ALL
  SELECT 'lab_component', 'result_date', 'reversed', COUNT(*) FILTER (WHERE c.result_date < o.ordering_date) FROM lab_component c JOIN lab_order o ON o.order_proc_id = c.order_proc_id
)
SELECT table_name, column_name, rule, SUM(rows) AS rows FROM r GROUP BY ALL HAVING SUM(rows) > 0
