-- Previous encounter of the same patient and the days since it.
WITH ${research_keys},
o AS (
  SELECT encounterid, patid, admit_date,
         lag(encounterid) OVER w AS prev_encounterid, lag(admit_date) OVER w AS prev_date
  FROM encounter
  WINDOW w AS (PARTITION BY patid ORDER BY admit_date NULLS FIRST, admit_time NULLS FIRST, encounterid)
)
SELECT encounterid, patid, admit_date, prev_encounterid,
       CAST(date_diff('day', prev_date, admit_date) AS INTEGER) AS days_since_prev
FROM o
