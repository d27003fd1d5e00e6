-- Lab component rows left out of the research lab table, by the first rule each fails.
WITH ${research_keys},
tests AS (SELECT DISTINCT code FROM cm WHERE domain = 'lab_test'),
r AS (
  SELECT c.*, o.order_proc_id AS o_id, o.order_type_c, o.pat_enc_csn_id,
         upper(NULLIF(c.ord_value, '')) IN ('BORDERLINE', 'POSITIVE', 'NEGATIVE', 'UNDETERMINED') AS word_ok
  FROM lab_component c LEFT JOIN lab_order o ON o.order_proc_id = c.order_proc_id
),
reasons AS (
  SELECT CASE
    WHEN result_status_c IS NULL OR result_status_c <> 3 THEN 'not_final'
    WHEN o_id IS NULL THEN 'no_order'
    WHEN order_type_c IS NULL OR order_type_c NOT IN (7, 61) THEN 'wrong_order_type'
    WHEN NOT EXISTS (SELECT 1 FROM tests t WHERE t.code = CAST(r.component_id AS VARCHAR)) THEN 'unmapped_test'
    WHEN NOT EXISTS (SELECT 1 FROM hub h WHERE h.pat_enc_csn_id = r.pat_enc_csn_id) THEN 'no_encounter'
    WHEN NOT (ord_num_value IS NOT NULL AND (ord_num_value <> 9999999 OR COALESCE(word_ok, FALSE))) THEN 'not_usable'
  END AS reason
  FROM r
)
SELECT reason, COUNT(*) AS rows FROM reasons WHERE reason IS NOT NULL GROUP BY reason
