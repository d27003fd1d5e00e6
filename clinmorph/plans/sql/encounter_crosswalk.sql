-- Dense research encounter ID per visit.
WITH ${research_keys}
SELECT encounterid_ide, encounterid FROM xw_encounter
