-- Encounters and distinct patients per encounter type and shifted admission year.
WITH ${research_keys}
SELECT enc_type, CAST(year(admit_date) AS INTEGER) AS admit_year, COUNT(*) AS encounters,
       COUNT(DISTINCT patid) AS patients
FROM encounter GROUP BY ALL
