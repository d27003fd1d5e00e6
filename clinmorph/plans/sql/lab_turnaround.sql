-- Hours from lab order to final result per component, on source times.
WITH h AS (
  SELECT c.component_id, (epoch_us(c.result_date) - epoch_us(o.ordering_date)) / 3.6e9 AS hours
  FROM lab_component c JOIN lab_order o ON o.order_proc_id = c.order_proc_id
  WHERE c.result_status_c = 3 AND c.result_date IS NOT NULL AND o.ordering_date IS NOT NULL
)
SELECT component_id, COUNT(*) AS results, AVG(hours) AS mean_hours, MAX(hours) AS max_hours,
       AVG(CASE WHEN hours > 24 THEN 1.0 ELSE 0.0 END) AS over_24h
FROM h GROUP BY component_id
