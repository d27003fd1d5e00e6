-- Research lab results per test code, result date and result hour.
WITH ${research_keys}
SELECT lab_loinc, result_date, CAST(substr(result_time, 1, 2) AS INTEGER) AS result_hour, COUNT(*) AS results
FROM lab_body GROUP BY ALL
