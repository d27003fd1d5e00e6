-- Facility and professional procedure rows, numbered once across both feeds.
WITH ${research_keys},
body AS (SELECT * FROM proc_facility UNION ALL SELECT * FROM proc_professional)
SELECT 10000000 + row_number() OVER (ORDER BY sha256('${secret}:proceduresid:' || concat_ws('␟',
         COALESCE('v' || CAST(patid AS VARCHAR), '␀'),
         COALESCE('v' || CAST(encounterid AS VARCHAR), '␀'),
         COALESCE('v' || enc_type, '␀'),
         COALESCE('v' || CAST(admit_date AS VARCHAR), '␀'),
         COALESCE('v' || CAST(providerid AS VARCHAR), '␀'),
         COALESCE('v' || CAST(px_date AS VARCHAR), '␀'),
         COALESCE('v' || px, '␀'),
         COALESCE('v' || px_type, '␀'),
         COALESCE('v' || px_source, '␀'),
         COALESCE('v' || raw_px, '␀'),
         COALESCE('v' || raw_px_type, '␀'))),
       patid NULLS FIRST, encounterid NULLS FIRST, enc_type NULLS FIRST, admit_date NULLS FIRST, providerid NULLS FIRST, px_date NULLS FIRST, px NULLS FIRST, px_type NULLS FIRST, px_source NULLS FIRST, raw_px NULLS FIRST, raw_px_type NULLS FIRST) - 1 AS proceduresid,
       *
FROM body
