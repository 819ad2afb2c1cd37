-- One normalised value per snapshot and code.
SELECT snapshot_day, ref_id, nullif(regexp_replace(upper(strip_accents(trim(arg_max(value, seq)))), '\s+', ' ', 'g'), '') AS value
FROM ofac_codes WHERE trim(value) <> '' GROUP BY snapshot_day, ref_id
