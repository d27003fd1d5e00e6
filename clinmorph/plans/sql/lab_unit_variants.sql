-- Lab test codes reported in more than one unit, with the dominant unit and its share.
WITH ${research_keys},
u AS (SELECT lab_loinc, result_unit, COUNT(*) AS n FROM lab_body WHERE result_unit IS NOT NULL GROUP BY ALL),
r AS (SELECT *, row_number() OVER (PARTITION BY lab_loinc ORDER BY n DESC, result_unit) AS rk,
             COUNT(*) OVER (PARTITION BY lab_loinc) AS units, SUM(n) OVER (PARTITION BY lab_loinc) AS total FROM u)
SELECT lab_loinc, units, result_unit AS top_unit, n / total AS top_share FROM r WHERE rk = 1 AND units >= 2
