-- Linked medication orders of loaded encounters, one row per drug concept, numbered by keyed digest.
WITH ${research_keys},
body AS (SELECT * FROM rx_body)
SELECT 25376761 + row_number() OVER (ORDER BY sha256('${secret}:prescribingid:' || concat_ws('␟',
         COALESCE('v' || CAST(patid AS VARCHAR), '␀'),
         COALESCE('v' || CAST(encounterid AS VARCHAR), '␀'),
         COALESCE('v' || CAST(providerid AS VARCHAR), '␀'),
         COALESCE('v' || CAST(order_date AS VARCHAR), '␀'),
         COALESCE('v' || order_time, '␀'),
         COALESCE('v' || CAST(start_date AS VARCHAR), '␀'),
         COALESCE('v' || CAST(end_date AS VARCHAR), '␀'),
         COALESCE('v' || CAST(rx_quantity AS VARCHAR), '␀'),
         COALESCE('v' || CAST(rx_refills AS VARCHAR), '␀'),
         COALESCE('v' || CAST(rx_days_supply AS VARCHAR), '␀'),
         COALESCE('v' || rx_frequency, '␀'),
         COALESCE('v' || rx_basis, '␀'),
         COALESCE('v' || rxnorm_cui, '␀'),
         COALESCE('v' || raw_rx_med_name, '␀'),
         COALESCE('v' || raw_rx_frequency, '␀'),
         COALESCE('v' || raw_rxnorm_cui, '␀'))),
       patid NULLS FIRST, encounterid NULLS FIRST, providerid NULLS FIRST, order_date NULLS FIRST, order_time NULLS FIRST, start_date NULLS FIRST, end_date NULLS FIRST, rx_quantity NULLS FIRST, rx_refills NULLS FIRST, rx_days_supply NULLS FIRST, rx_frequency NULLS FIRST, rx_basis NULLS FIRST, rxnorm_cui NULLS FIRST, raw_rx_med_name NULLS FIRST, raw_rx_frequency NULLS FIRST, raw_rxnorm_cui NULLS FIRST) - 1 AS prescribingid,
       *
FROM body
