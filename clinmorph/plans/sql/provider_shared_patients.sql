-- Pairs of providers who have seen at least three of the same patients.
WITH ${research_keys},
seen AS (SELECT DISTINCT patid, providerid FROM encounter)
SELECT a.providerid AS providerid_a, b.providerid AS providerid_b, COUNT(*) AS shared_patients
FROM seen a JOIN seen b ON a.patid = b.patid AND a.providerid < b.providerid
GROUP BY ALL HAVING COUNT(*) >= 3
