-- Total, NULL and dangling references between raw tables.
SELECT 'visit_dx' AS child_table, 'pat_enc_csn_id' AS child_column, 'visit' AS parent_table, COUNT(*) AS total_rows,
       COUNT(*) FILTER (WHERE ref IS NULL) AS null_rows,
       COUNT(*) FILTER (WHERE ref IS NOT NULL AND NOT EXISTS (SELECT 1 FROM visit p WHERE p.pat_enc_csn_id = ref)) AS orphan_rows
FROM (SELECT pat_enc_csn_id AS ref FROM visit_dx)
UNION ALL
SELECT 'social_history' AS child_table, 'pat_enc_csn_id' AS child_column, 'visit' AS parent_table, COUNT(*) AS total_rows,
       COUNT(*) FILTER (WHERE ref IS NULL) AS null_rows,
       COUNT(*) FILTER (WHERE ref IS NOT NULL AND NOT EXISTS (SELECT 1 FROM visit p WHERE p.pat_enc_csn_id = ref)) AS orphan_rows
FROM (SELECT pat_enc_csn_id AS ref FROM social_history)
UNION ALL
SELECT 'charge_txn' AS child_table, 'pat_enc_csn_id' AS child_column, 'visit' AS parent_table, COUNT(*) AS total_rows,
       COUNT(*) FILTER (WHERE ref IS NULL) AS null_rows,
       COUNT(*) FILTER (WHERE ref IS NOT NULL AND NOT EXISTS (SELECT 1 FROM visit p WHERE p.pat_enc_csn_id = ref)) AS orphan_rows
FROM (SELECT pat_enc_csn_id AS ref FROM charge_txn)
UNION ALL
SELECT 'med_order' AS child_table, 'pat_enc_csn_id' AS child_column, 'visit' AS parent_table, COUNT(*) AS total_rows,
       COUNT(*) FILTER (WHERE ref IS NULL) AS null_rows,
       COUNT(*) FILTER (WHERE ref IS NOT NULL AND NOT EXISTS (SELECT 1 FROM visit p WHERE p.pat_enc_csn_id = ref)) AS orphan_rows
FROM (SELECT pat_enc_csn_id AS ref FROM med_order)
UNION ALL
SELECT 'lab_order' AS child_table, 'pat_enc_csn_id' AS child_column, 'visit' AS parent_table, COUNT(*) AS total_rows,
       COUNT(*) FILTER (WHERE ref IS NULL) AS null_rows,
       COUNT(*) FILTER (WHERE ref IS NOT NULL AND NOT EXISTS (SELECT 1 FROM visit p WHERE p.pat_enc_csn_id = ref)) AS orphan_rows
FROM (SELECT pat_enc_csn_id AS ref FROM lab_order)
UNION ALL
SELECT 'problem' AS child_table, 'problem_ept_csn' AS child_column, 'visit' AS parent_table, COUNT(*) AS total_rows,
       COUNT(*) FILTER (WHERE ref IS NULL) AS null_rows,
       COUNT(*) FILTER (WHERE ref IS NOT NULL AND NOT EXISTS (SELECT 1 FROM visit p WHERE p.pat_enc_csn_id = ref)) AS orphan_rows
FROM (SELECT problem_ept_csn AS ref FROM problem)
UNION ALL
SELECT 'lab_component' AS child_table, 'order_proc_id' AS child_column, 'lab_order' AS parent_table, COUNT(*) AS total_rows,
       COUNT(*) FILTER (WHERE ref IS NULL) AS null_rows,
       COUNT(*) FILTER (WHERE ref IS NOT NULL AND NOT EXISTS (SELECT 1 FROM lab_order p WHERE p.order_proc_id = ref)) AS orphan_rows
FROM (SELECT order_proc_id AS ref FROM lab_component)
UNION ALL
SELECT 'med_order_link' AS child_table, 'order_med_id' AS child_column, 'med_order' AS parent_table, COUNT(*) AS total_rows,
       COUNT(*) FILTER (WHERE ref IS NULL) AS null_rows,
       COUNT(*) FILTER (WHERE ref IS NOT NULL AND NOT EXISTS (SELECT 1 FROM med_order p WHERE p.order_med_id = ref)) AS orphan_rows
FROM (SELECT order_med_id AS ref FROM med_order_link)
UNION ALL
SELECT 'patient_race' AS child_table, 'pat_id' AS child_column, 'patient' AS parent_table, COUNT(*) AS total_rows,
       COUNT(*) FILTER (WHERE ref IS NULL) AS null_rows,
       COUNT(*) FILTER (WHERE ref IS NOT NULL AND NOT EXISTS (SELECT 1 FROM patient p WHERE NULLIF(p.pat_id, '') = ref)) AS orphan_rows
FROM (SELECT NULLIF(pat_id, '') AS ref FROM patient_race)
UNION ALL
SELECT 'visit' AS child_table, 'pat_id' AS child_column, 'patient' AS parent_table, COUNT(*) AS total_rows,
       COUNT(*) FILTER (WHERE ref IS NULL) AS null_rows,
       COUNT(*) FILTER (WHERE ref IS NOT NULL AND NOT EXISTS (SELECT 1 FROM patient p WHERE NULLIF(p.pat_id, '') = ref)) AS orphan_rows
FROM (SELECT NULLIF(pat_id, '') AS ref FROM visit)
UNION ALL
SELECT 'problem' AS child_table, 'pat_id' AS child_column, 'patient' AS parent_table, COUNT(*) AS total_rows,
       COUNT(*) FILTER (WHERE ref IS NULL) AS null_rows,
       COUNT(*) FILTER (WHERE ref IS NOT NULL AND NOT EXISTS (SELECT 1 FROM patient p WHERE NULLIF(p.pat_id, '') = ref)) AS orphan_rows
FROM (SELECT NULLIF(pat_id, '') AS ref FROM problem)
UNION ALL
SELECT 'charge_txn' AS child_table, 'int_pat_id' AS child_column, 'patient' AS parent_table, COUNT(*) AS total_rows,
       COUNT(*) FILTER (WHERE ref IS NULL) AS null_rows,
       COUNT(*) FILTER (WHERE ref IS NOT NULL AND NOT EXISTS (SELECT 1 FROM patient p WHERE NULLIF(p.pat_id, '') = ref)) AS orphan_rows
FROM (SELECT NULLIF(int_pat_id, '') AS ref FROM charge_txn)
