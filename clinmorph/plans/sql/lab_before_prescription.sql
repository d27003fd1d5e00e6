-- For every prescription, the patient's latest numeric result of each lab test when it was ordered.
WITH rx AS (SELECT prescribingid, patid, order_date, order_date + CAST(order_time AS TIME) AS at FROM ${rows of prescribing}),
lab AS (SELECT patid, lab_loinc, result_date, result_date + CAST(result_time AS TIME) AS at, MAX(CAST(result_num AS DOUBLE)) AS value
        FROM ${rows of lab_result} WHERE result_num IS NOT NULL GROUP BY ALL),
known AS (SELECT prescribingid, lab_loinc, value, order_date - result_date AS days_before,
                 row_number() OVER (PARTITION BY prescribingid, lab_loinc ORDER BY lab.at DESC) AS place
          FROM rx JOIN lab ON rx.patid = lab.patid AND lab.at <= rx.at)
SELECT prescribingid, lab_loinc, value, days_before FROM known WHERE place = 1
