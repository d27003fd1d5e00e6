-- A correct load violates none of the de-identification checks.
SELECT check_name, CAST(0 AS BIGINT) AS violations
FROM (VALUES ('source_key_in_output'), ('crosswalk_not_one_to_one'), ('patient_missing_from_crosswalk'),
             ('date_not_shifted'), ('id_out_of_range')) AS t(check_name)
