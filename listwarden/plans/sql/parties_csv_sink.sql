-- Parties read back from their CSV files: the same text as written.
SELECT coalesce(CAST(id_tercero AS VARCHAR), '') AS id_tercero, coalesce(CAST(nombres AS VARCHAR), '') AS nombres, coalesce(CAST(apellidos AS VARCHAR), '') AS apellidos, coalesce(CAST(numero_documento AS VARCHAR), '') AS numero_documento, coalesce(CAST(coincidencia AS VARCHAR), '') AS coincidencia FROM parties
