-- Parties as all-text columns, NULL as ''.
SELECT coalesce(CAST(id_tercero AS VARCHAR), '') AS id_tercero, coalesce(CAST(tipo_sujeto AS VARCHAR), '') AS tipo_sujeto, coalesce(CAST(nombres AS VARCHAR), '') AS nombres, coalesce(CAST(apellidos AS VARCHAR), '') AS apellidos, coalesce(CAST(fecha_nacimiento AS VARCHAR), '') AS fecha_nacimiento, coalesce(CAST(nacionalidad AS VARCHAR), '') AS nacionalidad, coalesce(CAST(numero_documento AS VARCHAR), '') AS numero_documento, coalesce(CAST(tipo_documento AS VARCHAR), '') AS tipo_documento, coalesce(CAST(pais_residencia AS VARCHAR), '') AS pais_residencia, coalesce(CAST(coincidencia AS VARCHAR), '') AS coincidencia FROM parties
