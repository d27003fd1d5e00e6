-- Latest version of each order component; ties broken by status, number, text, then the other columns.
WITH c AS (
  SELECT order_proc_id, component_id, result_status_c, result_date, comp_obs_inst_tm, ord_num_value,
         NULLIF(ord_value, '') AS ord_value, NULLIF(reference_unit, '') AS reference_unit,
         NULLIF(reference_low, '') AS reference_low, NULLIF(reference_high, '') AS reference_high,
         result_flag_c, update_date
  FROM lab_component
),
r AS (
  SELECT *, row_number() OVER (PARTITION BY order_proc_id, component_id
    ORDER BY update_date DESC NULLS LAST, result_status_c DESC NULLS LAST, ord_num_value DESC NULLS LAST,
             ord_value DESC NULLS LAST, result_date DESC NULLS LAST, comp_obs_inst_tm DESC NULLS LAST,
             reference_unit DESC NULLS LAST, reference_low DESC NULLS LAST, reference_high DESC NULLS LAST,
             result_flag_c DESC NULLS LAST) AS rn
  FROM c
)
SELECT order_proc_id, component_id, result_status_c, result_date, comp_obs_inst_tm, ord_num_value, ord_value,
       reference_unit, reference_low, reference_high, result_flag_c, update_date
FROM r WHERE rn = 1
