-- Facility charge slips with more than one distinct owner, a missing owner counting as one.
WITH owners AS (
  SELECT DISTINCT NULLIF(charge_slip_number, '') AS charge_slip_number, NULLIF(int_pat_id, '') AS owner
  FROM charge_txn
  WHERE feed = 'HB' AND NULLIF(charge_slip_number, '') IS NOT NULL
)
SELECT charge_slip_number, COUNT(*) AS n_owners FROM owners GROUP BY charge_slip_number HAVING COUNT(*) > 1
