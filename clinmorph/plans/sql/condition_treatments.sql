-- Patients who take a drug while they have a condition, and those who began it then.
WITH ${research_keys},
c AS (SELECT patid, condition, report_date AS a, COALESCE(resolve_date, DATE '9999-12-31') AS b FROM ${rows of condition} WHERE report_date IS NOT NULL),
r AS (SELECT patid, rxnorm_cui, start_date AS a, COALESCE(end_date, DATE '9999-12-31') AS b FROM rx_body WHERE start_date IS NOT NULL)
SELECT condition, rxnorm_cui, COUNT(DISTINCT c.patid) AS patients, COUNT(DISTINCT CASE WHEN r.a >= c.a THEN c.patid END) AS started
FROM c JOIN r ON c.patid = r.patid AND c.a <= c.b AND r.a <= r.b AND r.a <= c.b AND c.a <= r.b
GROUP BY condition, rxnorm_cui
