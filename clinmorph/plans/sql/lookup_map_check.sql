-- Codes of single-valued code maps that map to more than one row.
SELECT domain, NULLIF(code, '') AS code, COUNT(*) AS n_rows
FROM code_map
WHERE domain IN ('sex', 'ethnic_group', 'race', 'tobacco_user', 'enc_type', 'frequency')
GROUP BY domain, NULLIF(code, '')
HAVING COUNT(*) > 1
