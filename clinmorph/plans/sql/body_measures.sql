-- Height text in feet and inches as inches; weight in ounces as pounds.
WITH v AS (
  SELECT pat_enc_csn_id, weight,
         regexp_replace(height, '^\s+|\s+$', '', 'g') AS h
  FROM visit
)
SELECT pat_enc_csn_id,
       CASE WHEN regexp_full_match(h, '([0-9]+)'' *([0-9]+(\.[0-9]+)?)?"?')
            THEN 12.0 * CAST(regexp_extract(h, '^([0-9]+)''', 1) AS DOUBLE)
                 + COALESCE(TRY_CAST(NULLIF(regexp_extract(h, '^[0-9]+'' *([0-9]+(\.[0-9]+)?)', 1), '') AS DOUBLE), 0.0)
       END AS ht,
       CAST(weight AS DOUBLE) / 16.0 AS wt
FROM v
