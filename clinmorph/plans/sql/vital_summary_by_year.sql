-- Yearly means of height, weight and blood pressure in the research vital table.
WITH ${research_keys}
SELECT CAST(year(measure_date) AS INTEGER) AS measure_year, COUNT(*) AS rows, COUNT(DISTINCT patid) AS patients,
       AVG(ht) AS mean_ht, AVG(wt) AS mean_wt, AVG(systolic) AS mean_systolic, AVG(diastolic) AS mean_diastolic
FROM vital_body GROUP BY ALL
