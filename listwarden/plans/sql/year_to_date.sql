-- First-of-year date of each plausible integer action year.
SELECT id, anio_actuacion,
       CASE WHEN regexp_full_match(trim(anio_actuacion), '[0-9]+') AND try_cast(trim(anio_actuacion) AS INTEGER) BETWEEN 1900 AND 2100
            THEN lpad(CAST(CAST(trim(anio_actuacion) AS INTEGER) AS VARCHAR), 4, '0') || '-01-01' END AS iso_date
FROM fgn_rows
