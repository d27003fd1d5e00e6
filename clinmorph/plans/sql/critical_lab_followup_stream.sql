-- Critical lab results whose test was not repeated within 24 hours, for the same patient and under another order.
WITH result AS (
  SELECT c.order_proc_id, c.component_id, NULLIF(v.pat_id, '') AS pat_id, c.result_date, c.result_flag_c
  FROM lab_component c LEFT JOIN lab_order o ON o.order_proc_id = c.order_proc_id LEFT JOIN visit v ON v.pat_enc_csn_id = o.pat_enc_csn_id
  WHERE c.result_status_c = 3 AND c.result_date IS NOT NULL),
critical AS (SELECT order_proc_id, component_id, pat_id, MIN(result_date) AS critical_time FROM result WHERE result_flag_c IN (6, 7) GROUP BY ALL)
SELECT * FROM critical a
WHERE critical_time + INTERVAL 24 HOUR <= (SELECT MAX(update_date) FROM lab_component)
  AND NOT EXISTS (SELECT 1 FROM result r WHERE r.pat_id = a.pat_id AND r.component_id = a.component_id AND r.order_proc_id <> a.order_proc_id
                    AND r.result_date > a.critical_time AND r.result_date <= a.critical_time + INTERVAL 24 HOUR)
