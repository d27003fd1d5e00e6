-- First and last numeric lab result per patient and test code, and their change.
WITH ${research_keys},
v AS (SELECT patid, lab_loinc, specimen_date, COALESCE(specimen_time, '') AS t, CAST(result_num AS DOUBLE) AS x
      FROM lab_body WHERE result_num IS NOT NULL AND specimen_date IS NOT NULL),
g AS (SELECT patid, lab_loinc, COUNT(*) AS n, MIN(specimen_date) AS first_date, MAX(specimen_date) AS last_date,
             MIN((specimen_date, t)) AS first_at, MAX((specimen_date, t)) AS last_at
      FROM v GROUP BY patid, lab_loinc HAVING COUNT(*) >= 2)
SELECT g.patid, g.lab_loinc, g.n, g.first_date,
       (SELECT MIN(x) FROM v WHERE v.patid = g.patid AND v.lab_loinc IS NOT DISTINCT FROM g.lab_loinc
          AND (v.specimen_date, v.t) = g.first_at) AS first_value,
       g.last_date,
       (SELECT MAX(x) FROM v WHERE v.patid = g.patid AND v.lab_loinc IS NOT DISTINCT FROM g.lab_loinc
          AND (v.specimen_date, v.t) = g.last_at) AS last_value,
       (SELECT MAX(x) FROM v WHERE v.patid = g.patid AND v.lab_loinc IS NOT DISTINCT FROM g.lab_loinc
          AND (v.specimen_date, v.t) = g.last_at)
       - (SELECT MIN(x) FROM v WHERE v.patid = g.patid AND v.lab_loinc IS NOT DISTINCT FROM g.lab_loinc
          AND (v.specimen_date, v.t) = g.first_at) AS change
FROM g
