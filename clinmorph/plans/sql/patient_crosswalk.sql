-- Research patient ID and date offset per source patient.
WITH ${research_keys}
SELECT patid_ide, patid, date_shift FROM xw_patient
