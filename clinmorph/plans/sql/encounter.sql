-- Research encounter table.
WITH ${research_keys}
SELECT * FROM encounter
