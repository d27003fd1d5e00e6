-- Patients observed for more than 30 days between first admission and last discharge.
WITH ${research_keys}
SELECT patid, MIN(admit_date) AS enr_start_date, MAX(discharge_date) AS enr_end_date, 'Y' AS chart, 'A' AS enr_basis
FROM encounter GROUP BY patid
HAVING date_diff('day', MIN(admit_date), MAX(discharge_date)) > 30
