-- Every diagnosis line of a loaded encounter, numbered by keyed digest of the row.
WITH ${research_keys},
body AS (
  SELECT h.patid, h.encounterid, h.enc_type, h.admit_date, h.providerid, NULLIF(d.icd9_code, '') AS dx,
         '09' AS dx_type, 'OT' AS dx_source, 'X' AS pdx, NULL::VARCHAR AS raw_dx, NULL::VARCHAR AS raw_dx_type,
         NULL::VARCHAR AS raw_dx_source, NULL::VARCHAR AS raw_pdx
  FROM visit_dx d JOIN hub h ON h.pat_enc_csn_id = d.pat_enc_csn_id
)
SELECT 39712445 + row_number() OVER (ORDER BY sha256('${secret}:diagnosisid:' || concat_ws('␟',
         COALESCE('v' || CAST(patid AS VARCHAR), '␀'), COALESCE('v' || CAST(encounterid AS VARCHAR), '␀'),
         COALESCE('v' || enc_type, '␀'), COALESCE('v' || CAST(admit_date AS VARCHAR), '␀'),
         COALESCE('v' || CAST(providerid AS VARCHAR), '␀'), COALESCE('v' || dx, '␀'),
         'v09', 'vOT', 'vX', '␀', '␀', '␀', '␀')),
       patid, encounterid, enc_type NULLS FIRST, admit_date NULLS FIRST, providerid, dx NULLS FIRST) - 1
         AS diagnosisid,
       *
FROM body
