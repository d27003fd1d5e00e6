-- Distinct valid facility charge lines per visit, code and service date, excluding conflicting slips.
WITH ${research_keys}
SELECT * FROM proc_facility
