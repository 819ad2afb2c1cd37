-- Screening keys of every party row.
SELECT id_tercero, trim(regexp_replace(upper(coalesce(coalesce(nombres, '') || ' ' || coalesce(apellidos, ''), '')), '[^A-Z0-9]+', ' ', 'g')) AS nombre_full,
       trim(regexp_replace(upper(coalesce(numero_documento, '')), '[^A-Z0-9]+', ' ', 'g')) AS doc_norm, concat_ws(' ', nullif(trim(nombres), ''), nullif(trim(apellidos), '')) AS display
FROM parties
