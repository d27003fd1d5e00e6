-- Yearly prescriptions with a drug concept, an unmapped frequency and a missing start date.
WITH ${research_keys}
SELECT CAST(year(order_date) AS INTEGER) AS order_year, COUNT(*) AS rows, COUNT(DISTINCT patid) AS patients,
       COUNT(rxnorm_cui) AS with_rxnorm, COUNT(*) FILTER (WHERE rx_frequency = 'NI') AS frequency_ni,
       COUNT(*) FILTER (WHERE start_date IS NULL) AS null_start
FROM rx_body GROUP BY ALL
