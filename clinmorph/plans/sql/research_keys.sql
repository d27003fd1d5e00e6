-- Shared definitions: crosswalks, the encounter table and the encounter hub.
-- Keyed numbers are the first 15 hex digits of SHA-256('secret:tag:v' || key).
xw_patient AS (
  SELECT patid_ide, 999999 + rnk * stride + jit % stride AS patid, date_shift
  FROM (
    SELECT pat_id AS patid_ide,
           row_number() OVER (ORDER BY sha256('${secret}:patid:v' || pat_id), pat_id) - 1 AS rnk,
           (9999999999 - 999999) // COUNT(*) OVER () AS stride,
           ('0x' || substr(sha256('${secret}:jitter:v' || pat_id), 1, 15))::BIGINT AS jit,
           CAST(-(1 + ('0x' || substr(sha256('${secret}:shift:v' || pat_id), 1, 15))::BIGINT % 364) AS INTEGER)
             AS date_shift
    FROM (SELECT NULLIF(pat_id, '') AS pat_id FROM patient)
    WHERE pat_id IS NOT NULL
  )
),
xw_encounter AS (
  SELECT pat_enc_csn_id AS encounterid_ide,
         9999999 + row_number() OVER (ORDER BY sha256('${secret}:encounterid:v' || CAST(pat_enc_csn_id AS VARCHAR)),
                                      pat_enc_csn_id) - 1 AS encounterid
  FROM visit WHERE pat_enc_csn_id IS NOT NULL
),
xw_provider AS (
  SELECT providerid_ide,
         10000 + row_number() OVER (ORDER BY sha256('${secret}:providerid:' || COALESCE('v' || providerid_ide, '␀')),
                                    providerid_ide NULLS FIRST) - 1 AS providerid
  FROM (SELECT DISTINCT NULLIF(visit_provider_id, '') AS providerid_ide FROM visit)
),
cm AS (
  SELECT domain, NULLIF(code, '') AS code, NULLIF(name, '') AS name, NULLIF(cdm_code, '') AS cdm_code FROM code_map
),
enc_type_map AS (SELECT code, MIN(cdm_code) AS cdm_code FROM cm WHERE domain = 'enc_type' GROUP BY code),
encounter AS (
  SELECT e.encounterid, p.patid,
         CAST(v.contact_date AS DATE) + p.date_shift AS admit_date,
         COALESCE(strftime(v.checkin_time, '%H:%M'), '00:00') AS admit_time,
         CAST(v.contact_date AS DATE) + p.date_shift AS discharge_date,
         strftime(v.contact_date, '%H:%M') AS discharge_time,
         pr.providerid, m.cdm_code AS enc_type, '${site_id}' AS facilityid,
         'NI' AS discharge_disposition, 'NI' AS discharge_status, NULL::VARCHAR AS drg, 'NI' AS drg_type,
         'NI' AS admitting_source, NULL::VARCHAR AS raw_siteid, NULL::VARCHAR AS raw_enc_type,
         NULL::VARCHAR AS raw_discharge_disposition, NULL::VARCHAR AS raw_discharge_status,
         NULL::VARCHAR AS raw_drg_type, NULL::VARCHAR AS raw_admitting_source
  FROM visit v
  JOIN xw_patient p ON p.patid_ide = NULLIF(v.pat_id, '')
  JOIN xw_provider pr ON pr.providerid_ide = NULLIF(v.visit_provider_id, '')
  JOIN xw_encounter e ON e.encounterid_ide = v.pat_enc_csn_id
  LEFT JOIN enc_type_map m ON m.code IS NOT DISTINCT FROM CAST(v.enc_type_c AS VARCHAR)
),
hub AS (
  SELECT x.encounterid_ide AS pat_enc_csn_id, e.encounterid, e.patid, e.enc_type, e.admit_date, e.admit_time,
         e.providerid, p.date_shift
  FROM encounter e JOIN xw_encounter x USING (encounterid) JOIN xw_patient p USING (patid)
)
,
charges AS (
  SELECT feed, pat_enc_csn_id, NULLIF(charge_slip_number, '') AS slip, NULLIF(int_pat_id, '') AS owner,
         NULLIF(cpt_code, '') AS cpt_code, orig_service_date, tx_type_c,
         CASE WHEN regexp_full_match(NULLIF(cpt_code, ''), '[0-9]{5}') THEN 'C1'
              WHEN regexp_full_match(NULLIF(cpt_code, ''), '\+?[0-9]{4}[A-Z]') THEN 'C2'
              WHEN regexp_full_match(NULLIF(cpt_code, ''), '[A-V][0-9]{4}') THEN 'HC'
              ELSE 'ERROR' END AS px_type
  FROM charge_txn
),
bad_slips AS (
  SELECT slip FROM (SELECT DISTINCT slip, owner FROM charges WHERE feed = 'HB' AND slip IS NOT NULL)
  GROUP BY slip HAVING COUNT(*) > 1
),
proc_facility AS (
  SELECT h.patid, h.encounterid, h.enc_type, h.admit_date, h.providerid, h.admit_date AS px_date, d.cpt_code AS px,
         d.px_type, 'BI' AS px_source, NULL::VARCHAR AS raw_px, NULL::VARCHAR AS raw_px_type
  FROM (SELECT DISTINCT c.pat_enc_csn_id, c.cpt_code, c.orig_service_date, c.px_type FROM charges c
        WHERE c.feed = 'HB' AND c.cpt_code IS NOT NULL AND c.slip IS NOT NULL
          AND NOT EXISTS (SELECT 1 FROM bad_slips b WHERE b.slip = c.slip)) d
  JOIN hub h ON h.pat_enc_csn_id = d.pat_enc_csn_id
  WHERE d.px_type <> 'ERROR'
),
proc_professional AS (
  SELECT h.patid, h.encounterid, h.enc_type, h.admit_date, h.providerid, h.admit_date AS px_date, c.cpt_code AS px,
         c.px_type, 'BI' AS px_source, NULL::VARCHAR AS raw_px, NULL::VARCHAR AS raw_px_type
  FROM charges c JOIN hub h ON h.pat_enc_csn_id = c.pat_enc_csn_id
  WHERE c.feed = 'PB' AND c.tx_type_c = 1 AND c.px_type <> 'ERROR'
),
rx_body AS (
  SELECT h.patid, h.encounterid, h.providerid,
         CAST(m.ordering_date AS DATE) + h.date_shift AS order_date,
         strftime(m.ordering_date, '%H:%M') AS order_time,
         CAST(COALESCE(m.order_start_time, m.start_date, m.order_inst, m.ordering_date) AS DATE) + h.date_shift
           AS start_date,
         CAST(m.order_end_time AS DATE) + h.date_shift AS end_date,
         m.med_dis_disp_qty AS rx_quantity, m.refills AS rx_refills, NULL::INTEGER AS rx_days_supply,
         COALESCE(f.cdm_code, 'NI') AS rx_frequency, 'NI' AS rx_basis, d.cdm_code AS rxnorm_cui,
         NULL::VARCHAR AS raw_rx_med_name, NULL::VARCHAR AS raw_rx_frequency, NULL::VARCHAR AS raw_rxnorm_cui
  FROM med_order m
  JOIN hub h ON h.pat_enc_csn_id = m.pat_enc_csn_id
  LEFT JOIN cm d ON d.domain = 'medication' AND d.code = CAST(m.medication_id AS VARCHAR)
  LEFT JOIN cm f ON f.domain = 'frequency' AND f.code = CAST(m.hv_discr_freq_id AS VARCHAR)
  WHERE m.order_med_id IN (SELECT order_med_id FROM med_order_link)
),
lab_rows AS (
  SELECT c.*, NULLIF(c.ord_value, '') AS txt, NULLIF(c.reference_unit, '') AS unit,
         NULLIF(c.reference_low, '') AS low, NULLIF(c.reference_high, '') AS high,
         o.pat_enc_csn_id, o.order_type_c, o.ordering_date, t.name AS lab_name, t.cdm_code AS lab_loinc,
         upper(NULLIF(c.ord_value, '')) IN ('BORDERLINE', 'POSITIVE', 'NEGATIVE', 'UNDETERMINED') AS word_ok
  FROM lab_component c
  JOIN lab_order o ON o.order_proc_id = c.order_proc_id
  JOIN cm t ON t.domain = 'lab_test' AND t.code = CAST(c.component_id AS VARCHAR)
  WHERE c.result_status_c = 3 AND o.order_type_c IN (7, 61)
),
lab_body AS (
  SELECT h.patid, h.encounterid, l.lab_name, 'NI' AS specimen_source, l.lab_loinc, 'NI' AS priority,
         'NI' AS result_loc, NULL::VARCHAR AS lab_px, 'LC' AS lab_px_type,
         CAST(l.ordering_date AS DATE) + h.date_shift AS lab_order_date,
         CAST(COALESCE(l.comp_obs_inst_tm, l.result_date) AS DATE) + h.date_shift AS specimen_date,
         strftime(COALESCE(l.comp_obs_inst_tm, l.result_date), '%H:%M') AS specimen_time,
         CAST(l.result_date AS DATE) + h.date_shift AS result_date,
         strftime(l.result_date, '%H:%M') AS result_time,
         CASE WHEN l.ord_num_value = 9999999 AND COALESCE(l.word_ok, FALSE) THEN upper(l.txt)
              WHEN l.ord_num_value = 9999999 THEN 'UN' ELSE 'NI' END AS result_qual,
         CASE WHEN l.ord_num_value = 9999999 THEN NULL
              ELSE regexp_replace(regexp_replace(CAST(l.ord_num_value AS VARCHAR), '(\.[0-9]*?)0+$', '\1'),
                                  '\.$', '') END AS result_num,
         'NI' AS result_modifier,
         CASE WHEN contains(l.unit, 'cells') THEN replace(l.unit, 'cells', 'cell')
              WHEN contains(l.unit, 'Thousand') THEN replace(l.unit, 'Thousand', 'K')
              WHEN contains(l.unit, 'Units') THEN replace(l.unit, 'Units', 'U')
              WHEN contains(l.unit, 'MCG') THEN replace(l.unit, 'MCG', 'UG')
              ELSE l.unit END AS result_unit,
         NULLIF(trim(replace(replace(regexp_replace(l.low, '[<>]', '', 'g'), 'OR', ''), '=', ''), ' '), '')
           AS norm_range_low,
         CASE WHEN contains(l.low, '> OR =') OR contains(l.low, '>=') THEN 'GE'
              WHEN contains(l.low, '< OR =') OR contains(l.low, '<=') THEN 'LE'
              WHEN contains(l.low, '<') THEN 'LT' WHEN contains(l.low, '>') THEN 'GT' ELSE 'EQ' END
           AS norm_modifier_low,
         CASE l.high WHEN '>60' THEN '60' WHEN '>=60' THEN '60' WHEN '>9Immune' THEN '9' WHEN '<2.2' THEN '2.2'
              WHEN '<=60' THEN '60' WHEN '<100' THEN '100' WHEN '<=100' THEN '100' ELSE l.high END
           AS norm_range_high,
         CASE WHEN l.high IS NULL THEN 'NO'
              ELSE CASE l.high WHEN '>60' THEN 'GT' WHEN '>=60' THEN 'GE' WHEN '>9Immune' THEN 'LT'
                        WHEN '<2.2' THEN 'LT' WHEN '<=60' THEN 'LE' WHEN '<100' THEN 'LT' WHEN '<=100' THEN 'LE'
                        ELSE 'LE' END END AS norm_modifier_high,
         CASE l.result_flag_c WHEN 2 THEN 'AB' WHEN 3 THEN 'CR' WHEN 4 THEN 'AL' WHEN 5 THEN 'AH' WHEN 6 THEN 'CL'
              WHEN 7 THEN 'CH' ELSE 'NI' END AS abn_ind
  FROM lab_rows l JOIN hub h ON h.pat_enc_csn_id = l.pat_enc_csn_id
  WHERE l.ord_num_value IS NOT NULL AND (l.ord_num_value <> 9999999 OR COALESCE(l.word_ok, FALSE))
),
tob AS (
  SELECT s.pat_enc_csn_id, n.name,
         COALESCE(NULLIF(s.cigarettes_yn, '') = 'Y' OR NULLIF(s.pipes_yn, '') = 'Y'
                  OR NULLIF(s.cigars_yn, '') = 'Y', FALSE) AS smoked,
         COALESCE(NULLIF(s.snuff_yn, '') = 'Y' OR NULLIF(s.chew_yn, '') = 'Y', FALSE) AS smokeless
  FROM social_history s LEFT JOIN cm n ON n.domain = 'tobacco_user' AND n.code = CAST(s.tobacco_user_c AS VARCHAR)
),
vital_body AS (
  SELECT h.patid, h.encounterid, h.admit_date AS measure_date, h.admit_time AS measure_time, 'HC' AS vital_source,
         CASE WHEN regexp_full_match(regexp_replace(v.height, '^\s+|\s+$', '', 'g'),
                                     '([0-9]+)'' *([0-9]+(\.[0-9]+)?)?"?')
              THEN 12.0 * CAST(regexp_extract(regexp_replace(v.height, '^\s+|\s+$', '', 'g'), '^([0-9]+)''', 1)
                               AS DOUBLE)
                   + COALESCE(TRY_CAST(NULLIF(regexp_extract(regexp_replace(v.height, '^\s+|\s+$', '', 'g'),
                                                             '^[0-9]+'' *([0-9]+(\.[0-9]+)?)', 1), '') AS DOUBLE),
                              0.0) END AS ht,
         CAST(v.weight AS DOUBLE) / 16.0 AS wt, v.bp_diastolic AS diastolic, v.bp_systolic AS systolic,
         v.bmi AS original_bmi, 'NI' AS bp_position,
         CASE WHEN COALESCE(t.smoked, FALSE)
              THEN CASE t.name WHEN 'Quit' THEN '03' WHEN 'Passive' THEN 'OT' WHEN 'Never' THEN '04'
                               WHEN 'Not Asked' THEN 'NI' WHEN 'Yes' THEN '05' END
              ELSE '04' END AS smoking,
         CASE t.name WHEN 'Quit' THEN '03' WHEN 'Passive' THEN '04' WHEN 'Never' THEN '02' WHEN 'Not Asked' THEN 'NI'
                     WHEN 'Yes' THEN '01' ELSE 'NI' END AS tobacco,
         CASE WHEN COALESCE(t.smoked, FALSE) THEN '01' WHEN COALESCE(t.smokeless, FALSE) THEN '02' ELSE '04' END
           AS tobacco_type,
         NULL::VARCHAR AS raw_diastolic, NULL::VARCHAR AS raw_systolic, NULL::VARCHAR AS raw_bp_position,
         NULL::VARCHAR AS raw_smoking, NULL::VARCHAR AS raw_tobacco
  FROM hub h JOIN visit v ON v.pat_enc_csn_id = h.pat_enc_csn_id
  LEFT JOIN tob t ON t.pat_enc_csn_id = h.pat_enc_csn_id
)
