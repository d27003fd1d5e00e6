-- Patients with visits on a calendar day after their recorded death.
SELECT p.pat_id, CAST(p.death_date AS DATE) AS death_date, COUNT(*) AS visits_after,
       MAX(CAST(v.contact_date AS DATE)) AS last_contact_date
FROM patient p JOIN visit v ON v.pat_id = p.pat_id
WHERE p.death_date IS NOT NULL AND v.contact_date IS NOT NULL
  AND CAST(v.contact_date AS DATE) > CAST(p.death_date AS DATE)
GROUP BY p.pat_id, CAST(p.death_date AS DATE)
