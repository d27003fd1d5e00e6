-- Shape label of every distinct billing code.
WITH c AS (SELECT DISTINCT NULLIF(cpt_code, '') AS cpt_code FROM charge_txn)
SELECT cpt_code,
  CASE WHEN regexp_full_match(cpt_code, '[0-9]{5}') THEN 'C1'
       WHEN regexp_full_match(cpt_code, '\+?[0-9]{4}[A-Z]') THEN 'C2'
       WHEN regexp_full_match(cpt_code, '[A-V][0-9]{4}') THEN 'HC'
       ELSE 'ERROR' END AS px_type
FROM c
