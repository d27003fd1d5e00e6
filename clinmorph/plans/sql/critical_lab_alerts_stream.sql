-- One alert per order component with a final critical result: its visit, first update and flag at that update.
WITH q AS (
  SELECT order_proc_id, component_id, update_date, result_flag_c FROM lab_component
  WHERE result_status_c = 3 AND result_flag_c IN (6, 7)
),
f AS (SELECT order_proc_id, component_id, MIN(update_date) AS first_update_date FROM q GROUP BY ALL),
g AS (
  SELECT f.order_proc_id, f.component_id, f.first_update_date, MAX(q.result_flag_c) AS flag
  FROM f JOIN q ON q.order_proc_id = f.order_proc_id AND q.component_id = f.component_id
                AND q.update_date = f.first_update_date
  GROUP BY ALL
)
SELECT g.order_proc_id, g.component_id,
       (SELECT MIN(o.pat_enc_csn_id) FROM lab_order o WHERE o.order_proc_id = g.order_proc_id) AS pat_enc_csn_id,
       g.first_update_date, g.flag
FROM g
