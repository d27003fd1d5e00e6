-- Next inpatient admission 1 to 30 days after each inpatient encounter.
WITH ${research_keys},
ip AS (SELECT encounterid, patid, admit_date FROM encounter WHERE enc_type IN ('IP', 'EI') AND admit_date IS NOT NULL),
nxt AS (
  SELECT i.encounterid, MIN(j.admit_date) AS next_day
  FROM ip i JOIN ip j ON j.patid = i.patid AND j.admit_date > i.admit_date
  GROUP BY i.encounterid
),
pick AS (
  SELECT i.encounterid, n.next_day, (SELECT MIN(j.encounterid) FROM ip j WHERE j.patid = i.patid
                                     AND j.admit_date = n.next_day) AS next_id
  FROM ip i LEFT JOIN nxt n USING (encounterid)
)
SELECT i.encounterid, i.patid, i.admit_date,
       CASE WHEN date_diff('day', i.admit_date, p.next_day) <= 30 THEN p.next_id END AS readmit_encounterid,
       CAST(CASE WHEN date_diff('day', i.admit_date, p.next_day) <= 30
                 THEN date_diff('day', i.admit_date, p.next_day) END AS INTEGER) AS days_to_readmit
FROM ip i JOIN pick p USING (encounterid)
