-- Patient identifiers linked directly or through chains by shared facility charge slips.
WITH RECURSIVE
owners AS (
  SELECT DISTINCT NULLIF(charge_slip_number, '') AS slip, NULLIF(int_pat_id, '') AS pat_id FROM charge_txn
  WHERE feed = 'HB' AND NULLIF(charge_slip_number, '') IS NOT NULL AND NULLIF(int_pat_id, '') IS NOT NULL
),
edges AS (
  SELECT DISTINCT a.pat_id AS src, b.pat_id AS dst FROM owners a JOIN owners b ON a.slip = b.slip
  WHERE a.pat_id <> b.pat_id
),
reach(src, dst) AS (
  SELECT src, dst FROM edges
  UNION
  SELECT r.src, e.dst FROM reach r JOIN edges e ON e.src = r.dst
),
groups AS (SELECT src AS pat_id, LEAST(src, MIN(dst)) AS cluster_id FROM reach GROUP BY src)
SELECT pat_id, cluster_id, COUNT(*) OVER (PARTITION BY cluster_id) AS cluster_size FROM groups
