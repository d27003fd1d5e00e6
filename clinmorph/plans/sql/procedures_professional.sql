-- Every valid professional charge of a loaded encounter, without de-duplication.
WITH ${research_keys}
SELECT * FROM proc_professional
