-- Product-limit survival after the first diagnosis of each three-character category.
WITH dx AS (SELECT patid, substring(upper(trim(dx)), 1, 3) AS category, MIN(admit_date) AS entered FROM ${rows of diagnosis}
            WHERE length(substring(upper(trim(dx)), 1, 3)) = 3 AND admit_date IS NOT NULL GROUP BY ALL),
seen AS (SELECT patid, MAX(admit_date) AS seen FROM ${rows of encounter} GROUP BY patid),
t AS (SELECT category, dx.patid, death_date IS NOT NULL AS dead, COALESCE(death_date, seen) - entered AS day
      FROM dx LEFT JOIN seen ON seen.patid = dx.patid LEFT JOIN ${rows of death} d ON d.patid = dx.patid),
s AS (SELECT category, day, (SELECT COUNT(*) FROM t o WHERE o.category = t.category AND o.day >= t.day) AS at_risk, COUNT(*) AS deaths
      FROM t WHERE dead AND day >= 0 GROUP BY category, day)
SELECT category, day, at_risk, deaths,
       product(1 - deaths / at_risk) OVER (PARTITION BY category ORDER BY day ROWS UNBOUNDED PRECEDING) AS survival
FROM s
