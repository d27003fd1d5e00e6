-- Monthly procedure rows, distinct codes and patients per code type.
WITH ${research_keys},
p AS (SELECT * FROM proc_facility UNION ALL SELECT * FROM proc_professional)
SELECT px_type, CAST(date_trunc('month', admit_date) AS DATE) AS admit_month, COUNT(*) AS rows,
       COUNT(DISTINCT px) AS distinct_codes, COUNT(DISTINCT patid) AS patients
FROM p GROUP BY ALL
