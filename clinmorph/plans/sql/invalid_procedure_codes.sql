-- Billing codes that fit no procedure code shape, per feed, with their row and charge counts.
WITH c AS (SELECT feed, NULLIF(cpt_code, '') AS cpt_code, tx_type_c FROM charge_txn)
SELECT feed, cpt_code, COUNT(*) AS rows, COUNT(*) FILTER (WHERE tx_type_c = 1) AS charge_rows
FROM c
WHERE NOT COALESCE(regexp_full_match(cpt_code, '[0-9]{5}') OR regexp_full_match(cpt_code, '\+?[0-9]{4}[A-Z]')
                   OR regexp_full_match(cpt_code, '[A-V][0-9]{4}'), FALSE)
GROUP BY feed, cpt_code
