-- For patients with a 250 diagnosis: the most frequent lab test within 90 days after the first diagnosis.
WITH ${research_keys},
d AS (SELECT h.patid, h.admit_date FROM visit_dx x JOIN hub h ON h.pat_enc_csn_id = x.pat_enc_csn_id
      WHERE starts_with(NULLIF(x.icd9_code, ''), '250')),
cohort AS (SELECT patid, MIN(admit_date) AS first_dx_date FROM d GROUP BY patid),
top AS (SELECT lab_loinc FROM lab_body WHERE lab_loinc IS NOT NULL GROUP BY lab_loinc
        ORDER BY COUNT(*) DESC, lab_loinc LIMIT 1),
l AS (SELECT patid, specimen_date FROM lab_body WHERE lab_loinc = (SELECT lab_loinc FROM top)),
hits AS (SELECT c.patid, l.specimen_date FROM cohort c JOIN l ON l.patid = c.patid
         WHERE l.specimen_date BETWEEN c.first_dx_date AND c.first_dx_date + 90)
SELECT c.patid, c.first_dx_date, COUNT(h.specimen_date) AS followups, MIN(h.specimen_date) AS first_followup_date
FROM cohort c LEFT JOIN hits h ON h.patid = c.patid GROUP BY c.patid, c.first_dx_date
