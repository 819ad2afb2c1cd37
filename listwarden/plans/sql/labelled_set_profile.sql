-- Rows, parties, missing and placeholder documents per type and label.
SELECT tipo_sujeto, coincidencia, count(*) AS n_rows, count(DISTINCT id_tercero) AS n_parties,
       count(*) FILTER (WHERE numero_documento IS NULL OR trim(numero_documento) = '') AS n_no_doc,
       count(*) FILTER (WHERE trim(numero_documento) = '0') AS n_hot_doc
FROM parties GROUP BY tipo_sujeto, coincidencia
