-- Birth date of each UN individual from its first birth element.
SELECT snapshot_day, dataid,
       CASE WHEN birth[1].date IS NOT NULL AND trim(birth[1].date) <> '' THEN birth[1].date
            WHEN regexp_full_match(birth[1].year, '[0-9]+') THEN birth[1].year || '-01-01' END AS fecha_nacimiento
FROM un_subjects WHERE record_tag = 'INDIVIDUAL'
