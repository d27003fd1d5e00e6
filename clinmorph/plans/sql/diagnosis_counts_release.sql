-- Patients per diagnosis category, sex and decade of birth; counts below 11 are neither shown nor can be worked out.
WITH people AS (
  SELECT patid, MIN(sex) AS sex, CAST(year(MIN(birth_date)) // 10 * 10 AS INTEGER) AS decade
  FROM ${rows of demographic} GROUP BY patid
),
held AS (
  SELECT DISTINCT d.patid, substr(upper(trim(d.dx)), 1, 3) AS category, p.sex, p.decade
  FROM ${rows of diagnosis} d JOIN people p ON p.patid = d.patid
  WHERE length(substr(upper(trim(d.dx)), 1, 3)) = 3
),
top AS (SELECT category, COUNT(*) AS patients FROM held GROUP BY ALL HAVING COUNT(*) >= 11),
by_sex AS (SELECT category, sex, COUNT(*) AS patients FROM held WHERE category IN (SELECT category FROM top) GROUP BY ALL),
sexes AS (
  SELECT * FROM by_sex r WHERE patients >= 11 AND (
    NOT EXISTS (SELECT 1 FROM by_sex s WHERE s.category = r.category AND s.patients < 11)
    OR (SELECT COUNT(*) >= 2 AND SUM(s.patients) >= 11 FROM by_sex s WHERE s.category = r.category
        AND (s.patients < r.patients OR (s.patients = r.patients AND COALESCE(s.sex, '') < COALESCE(r.sex, '')))))
),
by_decade AS (
  SELECT h.category, h.sex, h.decade, COUNT(*) AS patients
  FROM held h JOIN sexes s ON s.category = h.category AND s.sex IS NOT DISTINCT FROM h.sex GROUP BY ALL
),
decades AS (
  SELECT * FROM by_decade r WHERE patients >= 11 AND (
    NOT EXISTS (SELECT 1 FROM by_decade s WHERE s.category = r.category AND COALESCE(s.sex, '') = COALESCE(r.sex, '')
                AND s.patients < 11)
    OR (SELECT COUNT(*) >= 2 AND SUM(s.patients) >= 11 FROM by_decade s
        WHERE s.category = r.category AND COALESCE(s.sex, '') = COALESCE(r.sex, '')
          AND (s.patients < r.patients OR (s.patients = r.patients AND COALESCE(s.decade, -1) < COALESCE(r.decade, -1)))))
)
SELECT 1 AS level, category, NULL::VARCHAR AS sex, NULL::INTEGER AS decade, patients FROM top
UNION ALL SELECT 2, category, sex, NULL, patients FROM sexes
UNION ALL SELECT 3, category, sex, decade, patients FROM decades
