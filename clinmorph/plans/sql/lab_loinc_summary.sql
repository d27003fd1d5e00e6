-- Result counts, numeric range and mean, and abnormal rows per lab test code.
WITH ${research_keys}
SELECT lab_loinc, COUNT(*) AS results, COUNT(result_num) AS numeric_results,
       MIN(CAST(result_num AS DOUBLE)) AS min_value, MAX(CAST(result_num AS DOUBLE)) AS max_value,
       AVG(CAST(result_num AS DOUBLE)) AS mean_value, COUNT(*) FILTER (WHERE abn_ind <> 'NI') AS abnormal
FROM lab_body GROUP BY lab_loinc
