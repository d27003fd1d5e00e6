-- Largest number of prescriptions active on one day per patient, and the first such day.
WITH ${research_keys},
a AS (SELECT patid, start_date, end_date FROM rx_body
      WHERE start_date IS NOT NULL AND end_date IS NOT NULL AND end_date >= start_date),
e AS (SELECT patid, start_date AS day, 1 AS d FROM a UNION ALL SELECT patid, end_date + 1, -1 FROM a),
s AS (SELECT patid, day, SUM(d) AS d FROM e GROUP BY ALL),
r AS (SELECT patid, day, SUM(d) OVER (PARTITION BY patid ORDER BY day) AS active FROM s)
SELECT patid, MAX(active) AS max_active, arg_min(day, (-active, day)) AS first_peak_date FROM r GROUP BY patid
