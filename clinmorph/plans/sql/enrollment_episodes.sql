-- Episodes of care split at gaps of more than 365 days between admissions.
WITH ${research_keys},
e AS (
  SELECT patid, admit_date, discharge_date,
         lag(admit_date) OVER (PARTITION BY patid ORDER BY admit_date, encounterid) AS prev_date
  FROM encounter WHERE admit_date IS NOT NULL
),
n AS (
  SELECT *, SUM(CASE WHEN prev_date IS NULL OR date_diff('day', prev_date, admit_date) > 365 THEN 1 ELSE 0 END)
              OVER (PARTITION BY patid ORDER BY admit_date ROWS BETWEEN UNBOUNDED PRECEDING AND CURRENT ROW)
              AS episode_no
  FROM e
)
SELECT patid, CAST(episode_no AS INTEGER) AS episode_no, MIN(admit_date) AS start_date,
       COALESCE(MAX(discharge_date), MAX(admit_date)) AS end_date, COUNT(*) AS encounters
FROM n GROUP BY patid, episode_no
