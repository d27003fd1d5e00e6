-- Qualitative result, numeric text and usability of every distinct raw lab result.
WITH p AS (SELECT DISTINCT ord_num_value, NULLIF(ord_value, '') AS ord_value FROM lab_component)
SELECT ord_num_value, ord_value,
  CASE WHEN ord_num_value = 9999999 AND upper(ord_value) IN ('BORDERLINE', 'POSITIVE', 'NEGATIVE', 'UNDETERMINED')
         THEN upper(ord_value)
       WHEN ord_num_value = 9999999 THEN 'UN' ELSE 'NI' END AS result_qual,
  CASE WHEN ord_num_value = 9999999 THEN NULL
       ELSE regexp_replace(regexp_replace(CAST(ord_num_value AS VARCHAR), '(\.[0-9]*?)0+$', '\1'), '\.$', '') END
    AS result_num,
  ord_num_value IS NOT NULL AND (ord_num_value <> 9999999
    OR COALESCE(upper(ord_value) IN ('BORDERLINE', 'POSITIVE', 'NEGATIVE', 'UNDETERMINED'), FALSE)) AS usable
FROM p
